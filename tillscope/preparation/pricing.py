"""Point-in-time pricing for purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tillscope.domain import PURCHASE
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import round_to_cents
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ordered import with_window_measures, previous
from tillscope.preparation.events import deduplicate_events

_AMOUNT_COLUMNS = ("price", "cost")
_MAX_AMOUNT = 99_999_999.99


def sales_facts(
    events: DataFrame, products: DataFrame, catalog_feed: DataFrame
) -> DataFrame:
    """Return each purchase with its `price`, `cost` and `margin` from an as-of join to the catalog.

    `feed_id` identifies the latest catalog change at or before the purchase. Changes with a null
    timestamp or an invalid amount are ignored. If no change matches, amounts come from `products`.
    """
    columns = ["user_id", "product_id", "event_timestamp"]
    price_in_range, cost_in_range = (
        col(name).between(0, _MAX_AMOUNT) for name in _AMOUNT_COLUMNS
    )
    valid_changes = catalog_feed.filter(
        all_not_null("product_id", "changed_at") & price_in_range & cost_in_range
    )
    price_history = valid_changes.select(
        "product_id",
        "feed_id",
        col("changed_at").alias("event_timestamp"),
        struct(
            "feed_id", *[round_to_cents(name).alias(name) for name in _AMOUNT_COLUMNS]
        ).alias("offer"),
    )
    timeline = with_window_measures(
        union_all(
            [deduplicate_events(events, *columns, of_type=PURCHASE), price_history]
        ),
        ["product_id"],
        ["event_timestamp", "event_id", "feed_id"],
        {"terms": previous("offer")},
    )
    sales = lookup_join(
        timeline.filter(all_not_null("event_id")), products, ["product_id"]
    )
    amounts = [
        coalesce(col("terms")[name], name).alias(name) for name in _AMOUNT_COLUMNS
    ]
    return sales.select("event_id", *columns, "terms.feed_id", *amounts).withColumn(
        "margin", col("price") - col("cost")
    )
