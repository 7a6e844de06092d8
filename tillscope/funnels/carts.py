"""Cart abandonment and recovery analysis."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, lit, struct, when

from tillscope.domain import ADD, PURCHASE
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import to_money_total
from tillscope.funnels.stages import aggregate_stage_flags
from tillscope.operators.joins import union_all
from tillscope.operators.ordered import with_window_measures, following
from tillscope.operators.ranking import top_k
from tillscope.operators.sizing import materialize_in_small_tasks
from tillscope.preparation.events import has_event_type

_CART_ITEM_KEYS = ["session_id", "product_id"]


def _filter_cart_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null(*_CART_ITEM_KEYS) & has_event_type(ADD, PURCHASE))


def get_top_abandoned_products(
    events: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products by abandoned cart value for each product type."""
    abandonment_stats = materialize_in_small_tasks(
        aggregate_stage_flags(_filter_cart_events(events), *_CART_ITEM_KEYS)
        .filter("added")
        .groupBy("product_id")
        .agg(count("*").alias("carts"), count_if(~col("purchased")).alias("lost_carts"))
        .join(products, "product_id")
        .withColumn("lost_value", to_money_total(col("lost_carts") * col("price")))
        .filter(col("lost_value") > 0)
    )
    return top_k(
        abandonment_stats, ["product_type"], [desc("lost_value"), "product_id"], k
    ).select(
        "product_type", "position", "product_id", "carts", "lost_carts", "lost_value"
    )


def abandoned_carts(
    events: DataFrame, recovery_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return cart items that were added but not purchased in the same session.

    `recovered_at` is set if the user purchased the product within `recovery_window`. Abandoned items
    and purchases are unioned and ordered by time per user and product, so each item is matched only
    to the next purchase.
    """
    event_time = col("event_timestamp")
    timestamped_add = when(
        has_event_type(ADD) & event_time.isNotNull(),
        struct(event_time.alias("at"), "event_id", "user_id"),
    )
    abandoned_items = (
        _filter_cart_events(events)
        .groupBy(*_CART_ITEM_KEYS)
        .agg(
            F.min(timestamped_add).alias("first_add"),
            bool_or(has_event_type(PURCHASE)).alias("purchased"),
        )
        .filter(all_not_null("first_add") & ~col("purchased"))
        .select(*_CART_ITEM_KEYS, "first_add.user_id", "first_add.at")
    )
    purchases = (
        events.filter(
            has_event_type(PURCHASE)
            & all_not_null("user_id", "product_id", "event_timestamp")
        )
        .select("user_id", "product_id", event_time.alias("at"))
        .distinct()
        .withColumn("bought_at", col("at"))
    )
    # On timestamp ties, cart items sort before purchases because their `bought_at` is null.
    timeline = with_window_measures(
        union_all([abandoned_items, purchases]),
        ["user_id", "product_id"],
        ["at", "bought_at", "session_id"],
        {"next_purchase": following("bought_at")},
    )
    is_recovered = col("next_purchase") - col("at") <= lit(recovery_window)
    return timeline.filter(col("bought_at").isNull()).select(
        *_CART_ITEM_KEYS,
        "user_id",
        col("at").alias("added_at"),
        when(is_recovered, col("next_purchase")).alias("recovered_at"),
    )
