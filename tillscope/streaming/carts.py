"""Abandoned cart alerts for products that are neither purchased nor removed within a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, stack

from tillscope.domain import ADD, PURCHASE, REMOVE
from tillscope.functions.clock import timestamp_literal, time_bucket_index
from tillscope.functions.labels import all_not_null, is_true
from tillscope.operators.joins import salted_lookup_join
from tillscope.preparation.events import has_event_type
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import (
    ALLOWED_DELAY,
    StreamingJob,
    is_batch_pending,
    is_on_time,
    quarantine_rows,
)

_CART_KEY = ["session_id", "product_id"]


def find_abandoned_cart_adds(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Return cart adds with no purchase or removal for the same cart key within `timeout`.

    Events are grouped into time buckets of length `timeout`. Each add is compared only with the
    last purchase or removal in its own bucket and the first in the next, regardless of how many
    events the cart has.
    """
    ts = col("event_timestamp")
    bucket = time_bucket_index(ts, timeout)
    bucket_rows = stack(lit(2), bucket, ts, lit(None), bucket - 1, lit(None), ts)
    resolutions = (
        events.filter(has_event_type(PURCHASE, REMOVE))
        .select(*_CART_KEY, bucket_rows.alias("slot", "in_slot", "in_next"))
        .groupBy(*_CART_KEY, "slot")
        .agg(
            F.max("in_slot").alias("last_in_slot"),
            F.min("in_next").alias("first_in_next"),
        )
    )
    is_resolved = (col("last_in_slot") >= ts) | (
        col("first_in_next") <= ts + lit(timeout)
    )
    adds = events.filter(has_event_type(ADD)).distinct().withColumn("slot", bucket)
    joined = salted_lookup_join(adds, resolutions, [*_CART_KEY, "slot"], by="event_id")
    return joined.filter(~is_true(is_resolved)).select(*events.columns)


class CartTimeoutAlerter(StreamingJob):
    """Emits an alert for a cart add once no on-time purchase or removal can still resolve it.

    Alerts are never retracted, so the job waits for the allowed delay as well as the timeout. Until
    then the add is buffered in a state table that retains about a day of cart events. Batches must
    arrive in `received_at` order; events that arrive after their cart's outcome was finalized are
    quarantined.
    """

    name = "cart_timeouts"

    def __init__(
        self, warehouse: Warehouse, timeout: timedelta = timedelta(minutes=30)
    ):
        super().__init__(warehouse)
        self.timeout = timeout
        self.recent = warehouse.table("recent_cart_events")
        self.alerts = warehouse.table("cart_alerts")
        self.out_of_turn = warehouse.quarantine(self.name)

    def transform(self, events: DataFrame) -> DataFrame:
        return events.filter(
            has_event_type(ADD, PURCHASE, REMOVE)
            & all_not_null(*_CART_KEY)
            & is_on_time()
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.recent, batch_id):
            return
        if self.alerts.progress.get("finished"):
            raise RuntimeError(
                "the input was declared finished, so no more events can be taken"
            )
        self.recent.create(batch.schema)
        prev_watermark = self.recent.progress.get("clock")
        watermark = batch.agg(
            greatest(F.max("received_at"), timestamp_literal(prev_watermark)).cast(
                "string"
            )
        ).first()[0]
        buffered = self.recent.read().unionByName(
            batch.filter(~self._decided_by(prev_watermark))
        )
        quarantine_rows(
            self.out_of_turn, batch.filter(self._decided_by(prev_watermark)), batch_id
        )
        if is_batch_pending(self.alerts, batch_id):
            expired_adds = find_abandoned_cart_adds(buffered, self.timeout).filter(
                self._decided_by(watermark)
            )
            self.alerts.append(self._as_alerts(expired_adds), batch=batch_id)
        self.recent.replace(
            buffered.filter(~self._decided_by(watermark)),
            batch=batch_id,
            clock=watermark,
        )

    def finish(self) -> None:
        """Mark the input as finished and flush alerts for the remaining unresolved adds."""
        if not self.alerts.progress.get("finished"):
            pending_adds = find_abandoned_cart_adds(self.recent.read(), self.timeout)
            self.alerts.append(self._as_alerts(pending_adds), finished=True)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _decided_by(self, watermark: str | None) -> Column:
        deadline = col("event_timestamp") + lit(self.timeout + ALLOWED_DELAY)
        return is_true(deadline < timestamp_literal(watermark))

    def _as_alerts(self, adds: DataFrame) -> DataFrame:
        due_at = (col("event_timestamp") + lit(self.timeout)).alias("due_at")
        return adds.select("event_id", "session_id", "user_id", "product_id", due_at)
