"""Exactly-once ingestion of the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillscope.functions.clock import timestamp_literal
from tillscope.operators.joins import union_all
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import (
    ALLOWED_DELAY,
    StreamingJob,
    arrival_delay,
    is_batch_pending,
    is_on_time,
)


class EventIngest(StreamingJob):
    """Writes on-time events to one table, and `late` and `bad_time` events to another.

    A watermark would silently drop events that the collector delivers out of order, so events are
    deduplicated against the stored tables instead. Duplicates share the same `received_at`, so
    files older than the batch's earliest `received_at` can be skipped.
    """

    name = "event_ingest"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.on_time = warehouse.table("events_on_time")
        self.set_apart = warehouse.table("events_set_apart")

    def transform(self, events: DataFrame) -> DataFrame:
        arrival_status = (
            when(is_on_time(), "on_time")
            .when(arrival_delay() > lit(ALLOWED_DELAY), "late")
            .otherwise("bad_time")
        )
        return events.withColumn("lane", arrival_status)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        min_received_at = batch_df.agg(F.min("received_at").cast("string")).first()[0]
        on_time_predicate = col("lane") == "on_time"
        for table, predicate in (
            (self.on_time, on_time_predicate),
            (self.set_apart, ~on_time_predicate),
        ):
            if is_batch_pending(table, batch_id):
                table.create(batch_df.schema)
                existing_events = table.read().filter(
                    col("received_at") >= timestamp_literal(min_received_at)
                )
                new_events = (
                    batch_df.filter(predicate)
                    .distinct()
                    .join(existing_events, "event_id", "left_anti")
                )
                table.append(new_events, batch=batch_id)

    def result(self) -> DataFrame:
        return union_all([self.on_time.read(), self.set_apart.read()])
