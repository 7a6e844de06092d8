"""Sales analyses per channel: margins, top products and daily revenue anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, stddev_samp, when

from tillscope.channels.acquisition import CHANNEL_COLUMN
from tillscope.channels.spend import deduplicate_spend
from tillscope.domain import PURCHASE
from tillscope.functions.clock import date_of
from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import (
    to_money_total,
    money_sum,
    zero_if_null,
    safe_divide,
)
from tillscope.operators.calendar import build_date_spine
from tillscope.operators.joins import join_null_safe, union_all
from tillscope.operators.ranking import top_k
from tillscope.preparation.events import deduplicate_events


def aggregate_product_sales(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate `purchases`, `buyers` and `list_revenue` per channel and priced product."""
    return (
        deduplicate_events(events, "user_id", "product_id", of_type=PURCHASE)
        .groupBy("user_id", "product_id")
        .count()
        .join(users, "user_id")
        .groupBy(CHANNEL_COLUMN, "product_id")
        .agg(F.sum("count").alias("purchases"), count("*").alias("buyers"))
        .join(products.filter(all_not_null("price")), "product_id")
        .withColumn("list_revenue", to_money_total(col("purchases") * col("price")))
    )


def get_top_products(
    events: DataFrame, users: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each channel's top `k` products by `list_revenue`, with their share of its total."""
    sales = aggregate_product_sales(events, users, products)
    channel_totals = sales.groupBy(CHANNEL_COLUMN).agg(
        F.sum("list_revenue").alias("total")
    )
    top_products = top_k(
        sales, [CHANNEL_COLUMN], [desc("list_revenue"), "product_id"], k
    )
    return join_null_safe(top_products, channel_totals, [CHANNEL_COLUMN]).select(
        CHANNEL_COLUMN,
        "position",
        "product_id",
        "purchases",
        "buyers",
        "list_revenue",
        safe_divide("list_revenue", "total").alias("share"),
    )


def margin(
    events: DataFrame, users: DataFrame, products: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Compute each channel's profit after cost of goods and marketing, and its return on spend."""
    sales = aggregate_product_sales(
        events, users, products.filter(all_not_null("cost"))
    ).select(
        col(CHANNEL_COLUMN).alias("channel"),
        "purchases",
        "list_revenue",
        to_money_total(col("purchases") * col("cost")).alias("goods_cost"),
    )
    spend = deduplicate_spend(ad_spend).select(
        "channel", col("cost").alias("marketing_cost")
    )
    net_margin = to_money_total(
        col("list_revenue") - col("goods_cost") - col("marketing_cost")
    )
    return (
        union_all([sales, spend])
        .filter(all_not_null("channel"))
        .groupBy("channel")
        .agg(
            zero_if_null(F.sum("purchases")).alias("purchases"),
            *[
                money_sum(c).alias(c)
                for c in ("list_revenue", "goods_cost", "marketing_cost")
            ],
        )
        .withColumn("net_margin", net_margin)
        .withColumn("return_on_spend", safe_divide("list_revenue", "marketing_cost"))
    )


def aggregate_daily_revenue(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Sum `revenue` per channel and `order_date`, omitting dates with no orders."""
    return (
        orders.filter(all_not_null("order_timestamp"))
        .groupBy("user_id", date_of("order_timestamp").alias("order_date"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(users, "user_id")
        .groupBy(CHANNEL_COLUMN, "order_date")
        .agg(money_sum("revenue").alias("revenue"))
    )


def detect_revenue_anomalies(
    orders: DataFrame,
    users: DataFrame,
    baseline_days: int = 28,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Flag anomalies in each channel's daily revenue by z-score against a trailing baseline.

    Days with no orders are included as zero revenue.
    """
    daily_revenue = aggregate_daily_revenue(orders, users)
    baseline_window = (
        Window.partitionBy(CHANNEL_COLUMN)
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_baseline = count("*").over(baseline_window) == baseline_days
    return (
        union_all(
            [
                daily_revenue,
                build_date_spine(daily_revenue, CHANNEL_COLUMN, "order_date"),
            ]
        )
        .groupBy(CHANNEL_COLUMN, "order_date")
        .agg(money_sum("revenue").alias("revenue"))
        .withColumns(
            {
                "baseline_mean": when(
                    has_baseline,
                    safe_divide(
                        F.sum("revenue").over(baseline_window), lit(baseline_days)
                    ),
                ),
                "baseline_std": when(
                    has_baseline, stddev_samp("revenue").over(baseline_window)
                ),
            }
        )
        .withColumn(
            "z_score",
            safe_divide(col("revenue") - col("baseline_mean"), "baseline_std"),
        )
        .withColumn("anomalous", is_true(F.abs("z_score") > z_threshold))
    )
