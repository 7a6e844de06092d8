"""Streaming order jobs: purchase-to-order matching and profit per channel."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from tillscope.channels.acquisition import (
    CHANNEL_COLUMN,
    compute_channel_cac,
    with_profit,
)
from tillscope.domain import PURCHASE
from tillscope.functions.clock import time_bucket_index
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import to_money_total, zero_if_null
from tillscope.operators.batches import key_range_predicate
from tillscope.operators.joins import salted_lookup_join, union_all
from tillscope.operators.ordered import with_window_measures, following, previous
from tillscope.plans.merge import CurrentOrders
from tillscope.preparation.events import has_event_type
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.job import StreamingJob, is_batch_pending, cached

_PURCHASE_COLUMNS = ["event_id", "session_id", "event_timestamp"]
_ORDER_COLUMNS = ["order_id", "session_id", "order_timestamp", "revenue"]


def match_nearest_orders(
    purchases: DataFrame, orders: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add the `order_id` and `revenue` of the nearest same-session order to each distinct purchase.

    This is a nearest as-of join, so only the orders immediately before and after a purchase are
    compared. Ties are broken by lowest `order_id`, and orders beyond `tolerance` do not match.
    """
    deduplicated_orders = (
        orders.filter(all_not_null("session_id", "order_timestamp"))
        .groupBy("session_id", col("order_timestamp").alias("event_timestamp"))
        .agg(
            F.min("order_id").alias("order_id"),
            min_by("revenue", "order_id").alias("revenue"),
        )
        .withColumn("offer", struct("event_timestamp", "order_id", "revenue"))
    )
    adjacent_orders = {"earlier": previous("offer"), "later": following("offer")}
    timeline = with_window_measures(
        union_all([purchases.select(*_PURCHASE_COLUMNS), deduplicated_orders]),
        ["session_id"],
        ["event_timestamp", "event_id"],
        adjacent_orders,
    )
    candidates = []
    for order in map(col, adjacent_orders):
        time_diff = F.abs(order["event_timestamp"] - col("event_timestamp"))
        candidate = struct(
            time_diff.alias("distance"), order["order_id"], order["revenue"]
        )
        candidates.append(when(time_diff <= lit(tolerance), candidate))
    matches = timeline.filter(all_not_null("event_id")).withColumn(
        "best", least(*candidates)
    )
    return matches.select(*_PURCHASE_COLUMNS, "best.order_id", "best.revenue")


class PurchaseOrderMatcher(StreamingJob):
    """Matches each purchase event to its nearest booked order, regardless of how late either arrives.

    Each batch matches its new purchases and rematches stored purchases near one of its new orders.
    """

    name = "purchase_order_match"

    def __init__(
        self, warehouse: Warehouse, tolerance: timedelta = timedelta(minutes=10)
    ):
        super().__init__(warehouse)
        self.tolerance = tolerance
        self.orders = warehouse.table("matchable_orders")
        self.matches = warehouse.keyed_table("purchase_matches", ["event_id"])

    def transform(self, events: DataFrame, orders: DataFrame) -> DataFrame:
        purchases = events.filter(has_event_type(PURCHASE)).select(*_PURCHASE_COLUMNS)
        return union_all([purchases, orders.select(*_ORDER_COLUMNS)])

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        new_orders = batch_df.filter(all_not_null("order_id")).select(*_ORDER_COLUMNS)
        if is_batch_pending(self.orders, batch_id):
            self.orders.append(
                new_orders.sortWithinPartitions("session_id"), batch=batch_id
            )
        if not is_batch_pending(self.matches, batch_id):
            return
        purchases = batch_df.filter(all_not_null("event_id"))
        if self.matches.exists():
            existing_matches = self.matches.read()
            affected_purchases = self._near(
                existing_matches, "event_timestamp", new_orders, "order_timestamp"
            )
            purchases = union_all([purchases, affected_purchases])
        with cached(
            purchases.select(*_PURCHASE_COLUMNS).distinct()
        ) as pending_purchases:
            candidate_orders = self._near(
                self.orders.read(),
                "order_timestamp",
                pending_purchases,
                "event_timestamp",
            )
            with cached(candidate_orders) as orders:
                self.matches.upsert(
                    match_nearest_orders(pending_purchases, orders, self.tolerance),
                    batch=batch_id,
                )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _near(
        self,
        left: DataFrame,
        left_time_column: str,
        right: DataFrame,
        right_time_column: str,
    ) -> DataFrame:
        """Return `left` rows with a same-session `right` row in the same or an adjacent time bucket."""
        bucket = time_bucket_index(right_time_column, self.tolerance)
        lookup_keys = right.select(
            "session_id", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        )
        bucketed_left = left.filter(
            key_range_predicate(right, "session_id")
        ).withColumns(
            {
                "slot": time_bucket_index(left_time_column, self.tolerance),
                "row": struct(*left.columns),
            }
        )
        matches = salted_lookup_join(
            bucketed_left,
            lookup_keys.distinct(),
            ["session_id", "slot"],
            "row",
            "left_semi",
        )
        return matches.select(*left.columns)


class ChannelProfit(StreamingJob):
    """Incrementally updates each budgeted channel's orders, revenue and profit from order changes.

    Each batch retracts its orders' previous versions from the totals and adds the new versions.
    """

    name = "channel_profit"

    def __init__(self, warehouse: Warehouse, users: DataFrame):
        super().__init__(warehouse)
        self.users = users
        self.orders = CurrentOrders(
            Warehouse(warehouse.spark, warehouse.path("channel_orders"))
        )
        self.channels = warehouse.table("channel_profit")

    def start_from(self, orders: DataFrame, budget: DataFrame) -> None:
        """Initialize the tables from the initial order snapshot, unless they already exist."""
        self.orders.start_from(orders)
        if not self.channels.exists():
            channel_costs = compute_channel_cac(self.users, budget).select(
                CHANNEL_COLUMN, "cost"
            )
            initial_orders = self.orders.table.read().withColumn("sign", lit(1))
            self.channels.replace(self._adjusted(channel_costs, initial_orders))

    def transform(self, order_feed: DataFrame) -> DataFrame:
        return order_feed.filter(all_not_null("order_id"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_pending(self.orders.table, batch_id):
            return
        with cached(self.orders.revisions(batch_df)) as revisions:
            # Commit the totals first, so a retry can still read the order versions to retract.
            if is_batch_pending(self.channels, batch_id):
                signed_orders = union_all(
                    revisions.select(f"{version}.*", lit(sign).alias("sign"))
                    for version, sign in (("before", -1), ("after", 1))
                )
                self.channels.replace(
                    self._adjusted(self.channels.read(), signed_orders), batch=batch_id
                )
            self.orders.table.upsert(revisions.select("after.*"), batch=batch_id)

    def result(self) -> DataFrame:
        return self.channels.read().drop("priced_orders")

    def _adjusted(self, channels: DataFrame, signed_orders: DataFrame) -> DataFrame:
        """Return the channel totals after adding (`sign` = 1) or retracting (`sign` = -1) orders."""
        metric_columns = ("orders", "priced_orders", "total_revenue")
        sign = col("sign")
        deltas = (
            signed_orders.groupBy("user_id")
            .agg(
                F.sum(sign).alias("orders"),
                F.sum(when(all_not_null("revenue"), sign)).alias("priced_orders"),
                to_money_total(F.sum(sign * col("revenue"))).alias("total_revenue"),
            )
            .join(self.users, "user_id")
            .select(CHANNEL_COLUMN, *metric_columns)
        )
        totals = (
            union_all([channels, deltas])
            .groupBy(CHANNEL_COLUMN)
            .agg(
                F.max("cost").alias("cost"),
                *[zero_if_null(F.sum(c)).alias(c) for c in metric_columns],
            )
            .filter(all_not_null("cost"))
            .withColumn(
                "total_revenue",
                when(col("priced_orders") > 0, to_money_total("total_revenue")),
            )
        )
        return with_profit(totals)
