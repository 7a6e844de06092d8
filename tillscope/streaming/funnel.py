"""Streaming funnel with exact distinct counts per event-time hour.

Streaming aggregations do not support exact distinct counts. This job instead expands each event
into (hour, session, stage) rows, deduplicates them, and counts the first occurrences.
A watermark lets Spark evict an hour's state once no more on-time events can arrive for it, which
requires batches to arrive in `received_at` order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillscope.functions.clock import (
    time_bucket_event_time,
    time_bucket_index,
    time_bucket_start,
)
from tillscope.functions.labels import all_not_null
from tillscope.funnels.stages import event_flags, gated_stages
from tillscope.operators.joins import join_to_stream
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import (
    ALLOWED_DELAY,
    StreamingJob,
    update_running_totals,
    is_on_time,
)

_NUM_SALT_BUCKETS = 64


def deduplicate_with_salting(
    stream_df: DataFrame, bucket_width: timedelta
) -> DataFrame:
    """Deduplicate a stream on all columns except `event_id`, which is dropped.

    The watermark is based on the time bucket in `slot`. A first pass is salted by `event_id` to
    spread duplicates across tasks, so that a hot key cannot overload a single task.
    """
    salt = pmod(xxhash64("event_id"), lit(_NUM_SALT_BUCKETS))
    return (
        stream_df.withColumns(
            {"_start": time_bucket_event_time("slot", bucket_width), "_salt": salt}
        )
        .drop("event_id")
        .withWatermark(
            "_start", f"{(bucket_width + ALLOWED_DELAY).total_seconds():.0f} seconds"
        )
        .dropDuplicates()
        .drop("_salt")
        .dropDuplicates()
        .drop("_start")
    )


class HourlyFunnel(StreamingJob):
    """Computes the gated funnel per hourly tumbling window from on-time events of known products."""

    name = "hourly_funnel"
    period = timedelta(hours=1)

    def __init__(self, warehouse: Warehouse, products: DataFrame):
        super().__init__(warehouse)
        self.products = products.select("product_id", "requires_ffl")
        self.hours = warehouse.table("hourly_funnel")

    def transform(self, events: DataFrame) -> DataFrame:
        flagged_events = events.filter(is_on_time()).withColumns(event_flags())
        # An unmatched stage yields a null-stage row, so the event's hour still appears in the output.
        stage_exprs = [
            when(condition, stage) for stage, condition in gated_stages().items()
        ]
        session_stages = (
            join_to_stream(flagged_events, self.products, "product_id")
            .withColumn("slot", time_bucket_index("event_timestamp", self.period))
            .select(
                "event_id",
                "slot",
                "session_id",
                explode(array(*stage_exprs)).alias("stage"),
            )
            .withColumn("session_id", when(all_not_null("stage"), col("session_id")))
        )
        return deduplicate_with_salting(session_stages, self.period)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = [
            count_if((col("stage") == stage) & all_not_null("session_id")).alias(stage)
            for stage in gated_stages()
        ]
        deltas = batch_df.groupBy(
            time_bucket_start("slot", self.period).alias("hour_start")
        ).agg(*count_exprs)
        update_running_totals(self.hours, deltas, ["hour_start"], batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()
