"""Real-time conversion rate per experiment variant, computed from the session and order streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillscope.experiments.conversion import with_conversion_rate
from tillscope.functions.numbers import zero_if_null
from tillscope.operators.batches import key_range_predicate
from tillscope.operators.joins import union_all
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import (
    StreamingJob,
    update_running_totals,
    is_batch_pending,
)

_VARIANT_KEY = ["experiment_name", "variant"]


class ExperimentMonitor(StreamingJob):
    """Counts sessions and their orders per variant, regardless of which arrives first.

    An order can arrive arbitrarily long after its session, so a stream-stream join would need
    unbounded state. Per-session arrivals are stored in a table instead, and each micro-batch
    updates the totals with the deltas for the sessions it contains.
    """

    name = "experiment_monitor"

    def __init__(self, warehouse: Warehouse, assignments: DataFrame):
        super().__init__(warehouse)
        self.assignments = assignments.select("user_id", *_VARIANT_KEY)
        self.arrivals = warehouse.table("experiment_monitor_arrivals")
        self.arms = warehouse.table("experiment_arms")

    def transform(self, sessions: DataFrame, orders: DataFrame) -> DataFrame:
        return union_all(
            [
                sessions.select("session_id", "user_id", lit(1).alias("sessions")),
                orders.select("session_id", lit(1).alias("orders")),
            ]
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.arrivals, batch_id):
            session_counts = batch_df.groupBy("session_id").agg(
                F.max("user_id").alias("user_id"),
                count("sessions").alias("sessions"),
                count("orders").alias("orders"),
            )
            batch_arrivals = session_counts.withColumn("batch", lit(batch_id))
            self.arrivals.append(
                batch_arrivals.sortWithinPartitions("session_id"), batch=batch_id
            )
        if is_batch_pending(self.arms, batch_id):
            deltas = self._changes_per_user(batch_id).join(self.assignments, "user_id")
            update_running_totals(
                self.arms,
                deltas.select(*_VARIANT_KEY, "sessions", "orders"),
                _VARIANT_KEY,
                batch_id,
            )

    def result(self) -> DataFrame:
        return with_conversion_rate(self.arms.read())

    def _changes_per_user(self, batch_id: int) -> DataFrame:
        """Return the batch's session and order count deltas per user.

        A session that arrives in this batch contributes all of its orders so far. A session that
        arrived earlier contributes only its new orders.
        """
        arrivals = self.arrivals.read()
        is_new = col("batch") == batch_id
        is_new_session = bool_or(is_new & (col("sessions") > 0))
        new_order_count = zero_if_null(F.sum(when(is_new, col("orders"))))
        batch_arrivals = arrivals.filter(is_new)
        return (
            arrivals.filter(key_range_predicate(batch_arrivals, "session_id"))
            .join(batch_arrivals, "session_id", "left_semi")
            .groupBy("session_id")
            .agg(
                F.max("user_id").alias("user_id"),
                is_new_session.cast("long").alias("sessions"),
                when(is_new_session, F.sum("orders"))
                .otherwise(new_order_count)
                .alias("orders"),
            )
            .groupBy("user_id")
            .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
        )
