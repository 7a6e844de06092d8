"""Merge change feeds into stored tables.

Each feed row is a complete new version of a record. The version with the latest `changed_at` is
kept. Nulls sort first, and ties are broken by the highest `feed_id`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillscope.functions.labels import all_not_null, first_matching_label, is_one_of
from tillscope.operators.batches import compute_batch_limits, key_range_predicate
from tillscope.operators.ranking import last_per_key
from tillscope.plans.load import REJECT_REASON_COLUMN
from tillscope.preparation.conform import conform_catalog, with_signup_date
from tillscope.sources import schemas
from tillscope.sources.stored import StoredTable
from tillscope.sources.warehouse import Warehouse

VERSION_COLUMNS = ("changed_at", "feed_id")


def upsert_users(warehouse: Warehouse, user_feed: DataFrame) -> None:
    """Atomically apply the feed's inserts, updates and deletes to the users table."""
    reject_reason = first_matching_label(
        {
            "null_key": col("user_id").isNull(),
            "unknown_change": ~is_one_of("change_type", ["upsert", "delete"]),
        }
    )
    valid_rows = _quarantine_rejected_rows(
        user_feed.withColumn(REJECT_REASON_COLUMN, reject_reason),
        warehouse.quarantine("user_feed"),
    )
    latest_rows = with_signup_date(
        last_per_key(valid_rows, ["user_id"], VERSION_COLUMNS)
    )
    upserts = latest_rows.filter(col("change_type") == "upsert")
    _replace_changed_rows(
        warehouse.table(schemas.USERS),
        ["user_id"],
        changed=valid_rows,
        new_rows=upserts,
    )


def upsert_catalog(warehouse: Warehouse, catalog_feed: DataFrame) -> None:
    """Atomically upsert each product's latest valid feed row into the products table."""
    valid_rows = _quarantine_rejected_rows(
        conform_catalog(catalog_feed), warehouse.quarantine("catalog_feed")
    )
    latest_rows = last_per_key(valid_rows, ["product_id"], VERSION_COLUMNS)
    _replace_changed_rows(
        warehouse.table(schemas.PRODUCTS),
        ["product_id"],
        changed=valid_rows,
        new_rows=latest_rows,
    )


def upsert_orders(warehouse: Warehouse, order_feed: DataFrame) -> None:
    """Atomically upsert each order's latest feed row into the orders table."""
    reject_reason = when(col("order_id").isNull(), "null_key")
    valid_rows = _quarantine_rejected_rows(
        order_feed.withColumn(REJECT_REASON_COLUMN, reject_reason),
        warehouse.quarantine("order_feed"),
    )
    latest_rows = last_per_key(valid_rows, ["order_id"], VERSION_COLUMNS)
    _replace_changed_rows(
        warehouse.table(schemas.ORDERS),
        ["order_id"],
        changed=valid_rows,
        new_rows=latest_rows,
    )


def _quarantine_rejected_rows(feed: DataFrame, quarantine: StoredTable) -> DataFrame:
    """Quarantine feed rows that have a reject reason and return the valid rows."""
    quarantine.append_missing(
        feed.filter(all_not_null(REJECT_REASON_COLUMN)).distinct(), ["feed_id"]
    )
    return feed.filter(col(REJECT_REASON_COLUMN).isNull()).drop(REJECT_REASON_COLUMN)


def _replace_changed_rows(
    table: StoredTable,
    key_columns: Sequence[str],
    changed: DataFrame,
    new_rows: DataFrame,
) -> None:
    unchanged_rows = table.read().join(
        changed.select(*key_columns).distinct(), list(key_columns), "left_anti"
    )
    table.replace(
        unchanged_rows.unionByName(new_rows.select(*unchanged_rows.columns)),
        **table.progress,
    )


class CurrentOrders:
    """Maintain the latest version of each order from changes that may arrive out of order.

    Each row stores its version, so a stale change cannot overwrite a newer one and replaying a
    batch is idempotent. A batch writes only the orders it contains.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.keyed_table("current_orders", ["order_id"])
        self.quarantine = warehouse.quarantine("current_orders")

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table from the original orders if it does not exist."""
        if not self.table.exists():
            feed_schema = schemas.FEEDS["order_feed"]
            null_versions = {
                name: lit(None).cast(feed_schema[name].dataType)
                for name in VERSION_COLUMNS
            }
            self.table.replace(orders.withColumns(null_versions))

    def revisions(self, changes: DataFrame) -> DataFrame:
        """Return the `before` (null if new) and `after` row images for each order in `changes`."""
        target = self.table.read().filter(key_range_predicate(changes, "order_id"))
        row_struct = struct(*target.columns)
        latest_changes = last_per_key(
            changes.filter(all_not_null("order_id")), ["order_id"], VERSION_COLUMNS
        )
        joined = latest_changes.select("order_id", row_struct.alias("offer")).join(
            target.select("order_id", row_struct.alias("before")), "order_id", "left"
        )
        old_version, new_version = (
            struct(*[col(struct_name)[name].alias(name) for name in VERSION_COLUMNS])
            for struct_name in ("before", "offer")
        )
        after = when(new_version > old_version, col("offer")).otherwise(col("before"))
        return joined.select("before", after.alias("after"))

    def merge(self, changes: DataFrame, **progress: object) -> None:
        """Merge one batch of changes, quarantining rows with a null `order_id`."""
        reject_reason = when(col("order_id").isNull(), "null_key")
        valid_rows = _quarantine_rejected_rows(
            changes.withColumn(REJECT_REASON_COLUMN, reject_reason), self.quarantine
        )
        self.table.upsert(self.revisions(valid_rows).select("after.*"), **progress)

    def merge_feed(self, order_feed: DataFrame, num_batches: int = 3) -> None:
        """Merge a feed in batches by ascending `feed_id`, resuming from the last checkpoint."""
        for upper_bound in compute_batch_limits(
            self._unmerged(order_feed), "feed_id", num_batches
        ):
            batch = self._unmerged(order_feed).filter(col("feed_id") <= upper_bound)
            self.merge(batch, merged_through=upper_bound)

    def _unmerged(self, order_feed: DataFrame) -> DataFrame:
        watermark = self.table.progress.get("merged_through")
        return (
            order_feed
            if watermark is None
            else order_feed.filter(col("feed_id") > watermark)
        )
