"""Mix/rate decomposition of changes in the overall conversion rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, count, lit, stack

from tillscope.experiments.outcomes import with_order_count
from tillscope.functions.clock import month_start
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import zero_if_null, safe_divide, sum_where


def decompose_conversion_change(
    sessions: DataFrame, orders: DataFrame, dimension: str = "traffic_source"
) -> DataFrame:
    """Decompose the month-over-month change in orders per session by a session dimension.

    `mix_effect` comes from the change in a segment's `share` of sessions, and `rate_effect` from
    the change in its conversion `rate`. Summed over a month's rows, they equal the total change.
    """
    month = month_start("session_start").alias("month")
    comparison_periods = stack(
        lit(2), "month", lit(False), add_months("month", 1), lit(True)
    )
    counts = (
        with_order_count(sessions.filter(all_not_null("session_start")), orders)
        .groupBy(month, dimension)
        .agg(count("*").alias("sessions"), F.sum("orders").alias("orders"))
        .select(
            dimension,
            "sessions",
            "orders",
            comparison_periods.alias("month", "is_previous"),
        )
    )

    def aggregate_share_and_rate(prefix: str, in_period: Column) -> list[Column]:
        session_count = sum_where(in_period, "sessions")
        share = safe_divide(
            session_count, F.sum(session_count).over(Window.partitionBy("month"))
        )
        rate = safe_divide(sum_where(in_period, "orders"), session_count)
        return [share.alias(f"{prefix}share"), rate.alias(f"{prefix}rate")]

    is_previous = col("is_previous")
    comparison = (
        counts.groupBy("month", dimension)
        .agg(
            *aggregate_share_and_rate("", ~is_previous),
            *aggregate_share_and_rate("previous_", is_previous),
        )
        .filter(all_not_null("share", "previous_share"))
    )
    share, rate, previous_share, previous_rate = map(col, comparison.columns[2:])
    mean_rate = coalesce((rate + previous_rate) / 2, rate, previous_rate)
    return comparison.withColumns(
        {
            "mix_effect": (share - previous_share) * mean_rate,
            "rate_effect": zero_if_null(
                (rate - previous_rate) * (share + previous_share) / 2
            ),
        }
    )
