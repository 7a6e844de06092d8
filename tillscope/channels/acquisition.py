"""Customer acquisition cost (CAC), revenue and profit per channel, based on a budget.

Every user is attributed to their signup channel, whether or not they made a purchase. So are all
of their orders, regardless of order status or the session's traffic source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    dense_rank,
    max_by,
    min_by,
    struct,
    when,
)

from tillscope.domain import CHANNEL_BUDGET
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import AMOUNT_TOTAL_TYPE, as_double, safe_divide
from tillscope.sources.extracts import create_literal_table

CHANNEL_COLUMN = "acquisition_channel"


def create_budget_df(
    spark: SparkSession, costs: Mapping[str, int] | str | None = None
) -> DataFrame:
    """Create a budget DataFrame with `channel` and `cost` columns.

    `costs` is a mapping or a string such as `email=450,social=900`, and defaults to
    `CHANNEL_BUDGET`. Any DataFrame with the same schema can also be used as a budget.
    """
    if costs is None:
        costs = CHANNEL_BUDGET
    elif isinstance(costs, str):
        entries = [entry.partition("=") for entry in costs.split(",")]
        if not all(cost.strip().isdecimal() for _, _, cost in entries):
            raise ValueError(f"a budget reads like email=450,social=900, not {costs!r}")
        costs = {channel.strip(): int(cost) for channel, _, cost in entries}
    rows = [{"channel": channel, "cost": cost} for channel, cost in costs.items()]
    return create_literal_table(spark, rows, "channel string, cost bigint")


def count_users_by_channel(users: DataFrame) -> DataFrame:
    """Count the `users` acquired through each channel."""
    return users.groupBy(CHANNEL_COLUMN).agg(count("*").alias("users"))


def sum_revenue_by_channel(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the `total_revenue` of each channel with at least one order."""
    return (
        orders.groupBy("user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(users, "user_id")
        .groupBy(CHANNEL_COLUMN)
        .agg(F.sum("revenue").cast(AMOUNT_TOTAL_TYPE).alias("total_revenue"))
    )


def compute_channel_cac(users: DataFrame, budget: DataFrame) -> DataFrame:
    """Compute the cost per acquired user for each channel that has both a budget and users."""
    return (
        budget.select(col("channel").alias(CHANNEL_COLUMN), "cost")
        .join(count_users_by_channel(users), CHANNEL_COLUMN)
        .withColumn("cac", safe_divide("cost", "users"))
    )


def with_cac_rank(channels: DataFrame, *partition_cols: str) -> DataFrame:
    """Add `cac_rank`, the dense rank by ascending CAC, given one row per budgeted channel."""
    cac_window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_last("cac"))
    rank = when(all_not_null("cac"), dense_rank().over(cac_window))
    return channels.withColumn("cac_rank", rank.cast("long"))


def with_profit(channels: DataFrame) -> DataFrame:
    """Add `profit`, revenue minus marketing cost. Null revenue gives a null profit, not a loss."""
    profit = col("total_revenue") - col("cost")
    return channels.withColumn("profit", profit.cast(AMOUNT_TOTAL_TYPE))


def sort_by_cac_rank(channels: DataFrame) -> DataFrame:
    """Sort channels by ascending CAC rank, breaking ties by name."""
    return channels.orderBy(asc_nulls_last("cac_rank"), CHANNEL_COLUMN)


def build_channel_report(
    users: DataFrame, orders: DataFrame, budget: DataFrame
) -> DataFrame:
    """Return cost, users, CAC, rank, revenue and profit per channel, sorted by rank."""
    channels = compute_channel_cac(users, budget).join(
        sum_revenue_by_channel(users, orders), CHANNEL_COLUMN, "left"
    )
    columns = [
        CHANNEL_COLUMN,
        "cost",
        "users",
        "cac",
        "cac_rank",
        "total_revenue",
        "profit",
    ]
    return sort_by_cac_rank(with_profit(with_cac_rank(channels)).select(*columns))


def build_channel_highlights(report: DataFrame) -> DataFrame:
    """Return the channels with the best and worst CAC and the highest profit and revenue.

    `report` is the output of `build_channel_report`.
    """

    def select_channel_by(metric: str, agg_func=min_by, sign: int = 1) -> Column:
        sort_key = when(
            all_not_null(metric), struct(col(metric) * sign, CHANNEL_COLUMN)
        )
        return agg_func(
            struct(CHANNEL_COLUMN, as_double(metric).alias("value")), sort_key
        )

    highlights = report.agg(
        select_channel_by("cac").alias("best_cac"),
        select_channel_by("cac", max_by).alias("worst_cac"),
        select_channel_by("profit", sign=-1).alias("top_profit"),
        select_channel_by("total_revenue", sign=-1).alias("top_revenue"),
    )
    return (
        highlights.unpivot([], None, "highlight", "winner")
        .filter(all_not_null("winner"))
        .select("highlight", "winner.*")
    )
