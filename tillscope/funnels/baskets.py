"""Market basket analysis of products added to the same cart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from tillscope.domain import ADD
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import as_double, zero_if_null, safe_divide
from tillscope.operators.joins import lookup_join, salted_lookup_join
from tillscope.operators.ranking import top_k
from tillscope.preparation.events import has_event_type
from tillscope.sources.folders import materialize


def get_top_co_carted_products(
    events: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Return each product's top `k` co-occurring products, requiring at least two shared carts.

    A cart is the set of known products added in one session, regardless of later removal or purchase.
    `confidence` is the fraction of the product's carts that contain the partner product, and `lift`
    divides that by the partner's support (its share of all carts).
    """
    add_events = events.filter(has_event_type(ADD) & all_not_null("session_id"))
    distinct_adds = add_events.select("session_id", "product_id").distinct()
    cart_items = materialize(
        lookup_join(distinct_adds, products, ["product_id"], "left_semi")
    )
    cart_sizes = materialize(
        cart_items.groupBy("session_id").agg(count("*").alias("size"))
    )
    product_stats = materialize(
        lookup_join(cart_items, cart_sizes, ["session_id"])
        .groupBy("product_id")
        .agg(
            count("*").alias("carts"),
            F.max(struct("size", "session_id"))["session_id"].alias("largest"),
        )
    )
    pair_counts = _count_product_pairs(cart_items, product_stats.drop("carts")).filter(
        col("together") >= 2
    )
    top_pairs = top_k(pair_counts, ["product_id"], [desc("together"), "partner_id"], k)
    for side in ("product", "partner"):
        cart_counts = product_stats.drop("largest").toDF(f"{side}_id", f"{side}_carts")
        top_pairs = lookup_join(top_pairs, cart_counts, [f"{side}_id"])
    lift_denominator = as_double("product_carts") * col("partner_carts")
    return top_pairs.select(
        "product_id",
        "position",
        "partner_id",
        "together",
        "product_carts",
        "partner_carts",
        safe_divide("together", "product_carts").alias("confidence"),
        safe_divide(as_double("together") * cart_sizes.count(), lift_denominator).alias(
            "lift"
        ),
    )


def _count_product_pairs(cart_items: DataFrame, largest_carts: DataFrame) -> DataFrame:
    """Count co-occurrences (`together`) for each candidate pair that could share at least two carts.

    Any such pair must also occur outside the product's largest cart, so that cart is excluded from
    pair generation and counted with a lookup. This avoids a join explosion when a crawler adds the
    whole catalogue to one cart.
    """
    partner_items = cart_items.withColumnRenamed("product_id", "partner_id")
    items_outside_largest = lookup_join(
        cart_items, largest_carts, ["product_id"]
    ).filter("session_id <> largest")
    partial_counts = (
        salted_lookup_join(
            items_outside_largest,
            partner_items,
            ["session_id"],
            by="product_id",
            how="inner",
        )
        .filter(col("product_id") != col("partner_id"))
        .groupBy("product_id", "partner_id", col("largest").alias("session_id"))
        .count()
    )
    cart_membership = partner_items.withColumn("in_largest", lit(1))
    return lookup_join(
        partial_counts, cart_membership, ["session_id", "partner_id"]
    ).select(
        "product_id",
        "partner_id",
        (col("count") + zero_if_null("in_largest")).alias("together"),
    )
