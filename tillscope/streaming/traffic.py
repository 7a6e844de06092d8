"""Streaming traffic metrics per source over a 24-hour sliding window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
)

from tillscope.domain import PURCHASE
from tillscope.functions.clock import time_bucket_index, time_bucket_start
from tillscope.functions.labels import all_not_null, is_true
from tillscope.operators.joins import union_all
from tillscope.preparation.events import has_event_type
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import (
    ALLOWED_DELAY,
    StreamingJob,
    update_running_totals,
    is_batch_pending,
    is_on_time,
    quarantine_rows,
)

_SLIDE_DURATION = timedelta(hours=6)
_SLIDES_PER_WINDOW = 4

# Measured in time buckets before the latest one: the maximum age of an on-time event, and the
# maximum age of an event that can still share a window with an on-time event.
_OPEN_SLOTS = ALLOWED_DELAY // _SLIDE_DURATION
_RETAINED_SLOTS = _OPEN_SLOTS + _SLIDES_PER_WINDOW - 1

_TRAFFIC_KEY = ["window_start", "traffic_source"]


class SourceTraffic(StreamingJob):
    """Counts distinct events, sessions and purchases per source in 24-hour windows sliding by 6 hours.

    Each batch is deduplicated against the last two days of events. These are stored in a table
    because Spark's state store would need one entry per event per window.
    Batches must arrive in `received_at` order; events for closed windows are quarantined.
    """

    name = "source_traffic"

    def __init__(self, warehouse: Warehouse, sessions: DataFrame):
        super().__init__(warehouse)
        self.sessions = sessions.select("session_id", "traffic_source")
        self.recent = warehouse.table("recent_traffic_events")
        self.windows = warehouse.table("source_traffic")
        self.out_of_turn = warehouse.quarantine(self.name)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(is_on_time() & all_not_null("session_id")).select(
            "event_id",
            "session_id",
            time_bucket_index("event_timestamp", _SLIDE_DURATION).alias("slot"),
            is_true(has_event_type(PURCHASE)).alias("is_purchase"),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.recent, batch_id):
            return
        self.recent.create(batch_df.schema)
        previous_max_bucket = self.recent.progress.get("newest_slot", 0)
        is_open = col("slot") >= previous_max_bucket - _OPEN_SLOTS
        existing_events = self.recent.read()
        incoming_events = batch_df.filter(is_open)
        quarantine_rows(self.out_of_turn, batch_df.filter(~is_open), batch_id)
        if is_batch_pending(self.windows, batch_id):
            update_running_totals(
                self.windows,
                self._additions(incoming_events, existing_events),
                _TRAFFIC_KEY,
                batch_id,
            )
        max_bucket = batch_df.agg(
            greatest(F.max("slot"), lit(previous_max_bucket))
        ).first()[0]
        retained_events = union_all([existing_events, incoming_events]).filter(
            col("slot") >= max_bucket - _RETAINED_SLOTS
        )
        self.recent.replace(
            retained_events.distinct(), batch=batch_id, newest_slot=max_bucket
        )

    def result(self) -> DataFrame:
        return self.windows.read()

    def _additions(
        self, incoming_events: DataFrame, existing_events: DataFrame
    ) -> DataFrame:
        """Return count deltas per window and source, excluding events and sessions already counted."""
        was_counted = bool_or("counted").alias("counted")
        is_new = col("counted").isNull()

        def sum_column(name: str) -> Column:
            return F.sum(name).alias(name)

        window_start_buckets = sequence(
            col("slot") - (_SLIDES_PER_WINDOW - 1), col("slot")
        )
        return (
            union_all(
                [incoming_events, existing_events.withColumn("counted", lit(True))]
            )
            .groupBy(*incoming_events.columns)
            .agg(was_counted)
            .groupBy("session_id", "slot")
            .agg(
                count_if(is_new).alias("events"),
                count_if(is_new & col("is_purchase")).alias("purchases"),
                was_counted,
            )
            .repartition("session_id")
            .join(self.sessions, "session_id")
            .withColumn("window_start", explode(window_start_buckets))
            .groupBy("session_id", *_TRAFFIC_KEY)
            .agg(sum_column("events"), sum_column("purchases"), was_counted)
            .groupBy(*_TRAFFIC_KEY)
            .agg(
                sum_column("events"),
                count_if(is_new).alias("sessions"),
                sum_column("purchases"),
            )
            .withColumn(
                "window_start", time_bucket_start("window_start", _SLIDE_DURATION)
            )
        )
