"""Deduplicated marketing spend and monthly customer acquisition cost (CAC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, count, count_distinct, lag, when

from tillscope.channels.acquisition import CHANNEL_COLUMN, with_cac_rank
from tillscope.functions.clock import month_start
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import money_sum, safe_divide
from tillscope.operators.joins import union_all

# Deduplication key: exports overlap, so rows matching on these columns are the same spend line.
_SPEND_LINE_COLUMNS = ["campaign_id", "spend_date", "channel", "cost"]


def deduplicate_spend(ad_spend: DataFrame) -> DataFrame:
    """Return the distinct spend lines across all exports."""
    return ad_spend.select(*_SPEND_LINE_COLUMNS).distinct()


def union_exports(*exports: DataFrame) -> DataFrame:
    """Union and deduplicate exports, adding `n_rows` and `n_exports` counts per spend line."""
    return (
        union_all(exports)
        .groupBy(*_SPEND_LINE_COLUMNS)
        .agg(
            count("*").alias("n_rows"), count_distinct("export_name").alias("n_exports")
        )
    )


def aggregate_monthly_spend(ad_spend: DataFrame) -> DataFrame:
    """Sum deduplicated `cost` by `month` and `channel`, skipping rows where any of them is null."""
    return (
        deduplicate_spend(ad_spend)
        .filter(all_not_null("spend_date", "channel", "cost"))
        .groupBy(month_start("spend_date").alias("month"), "channel")
        .agg(money_sum("cost").alias("cost"))
    )


def compute_monthly_cac(ad_spend: DataFrame, users: DataFrame) -> DataFrame:
    """Compute spend per signup by channel and month, with its rank and previous month's value."""
    signups = users.groupBy(
        month_start("signup_date").alias("month"), col(CHANNEL_COLUMN).alias("channel")
    ).agg(count("*").alias("users"))
    # Divide in whole cents so that equal ratios produce identical doubles and tie in the ranking.
    cac = safe_divide(col("cost") * 100, col("users") * 100)
    monthly_cac = (
        aggregate_monthly_spend(ad_spend)
        .join(signups, ["month", "channel"])
        .withColumn("cac", cac)
    )
    channel_window = Window.partitionBy("channel").orderBy("month")
    is_consecutive_month = add_months(lag("month").over(channel_window), 1) == col(
        "month"
    )
    previous_cac = when(is_consecutive_month, lag("cac").over(channel_window))
    return with_cac_rank(monthly_cac, "month").withColumn("previous_cac", previous_cac)
