"""Cohort analyses of users grouped by acquisition channel and signup month or week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    lag,
    lit,
    product,
    stack,
    struct,
)

from tillscope.channels.acquisition import CHANNEL_COLUMN
from tillscope.channels.spend import aggregate_monthly_spend
from tillscope.functions.clock import (
    date_of,
    month_start,
    calendar_months_between,
    week_start,
)
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import to_money_total, money_sum, safe_divide
from tillscope.operators.joins import join_null_safe


def compute_cohort_payback(
    users: DataFrame, orders: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Compute each monthly cohort's revenue by age and whether it has paid back its ad spend."""
    cohort_keys = [CHANNEL_COLUMN, "cohort_month"]
    cohort_users = users.filter(all_not_null(CHANNEL_COLUMN, "signup_date")).withColumn(
        "cohort_month", month_start("signup_date")
    )
    cohort_sizes = cohort_users.groupBy(*cohort_keys).agg(count("*").alias("users"))
    cohort_costs = aggregate_monthly_spend(ad_spend).withColumnsRenamed(
        {"channel": CHANNEL_COLUMN, "month": "cohort_month"}
    )
    age_months = greatest(
        calendar_months_between("cohort_month", "order_month"), lit(0)
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("age_months")
    return (
        orders.filter(all_not_null("order_timestamp"))
        .groupBy("user_id", month_start("order_timestamp").alias("order_month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(cohort_users, "user_id")
        .groupBy(*cohort_keys, age_months.alias("age_months"))
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn(
            "cumulative_revenue",
            to_money_total(F.sum("revenue").over(cumulative_window)),
        )
        .join(cohort_sizes, cohort_keys)
        .join(cohort_costs, cohort_keys, "left")
        .select(
            *cohort_keys,
            "age_months",
            "users",
            "revenue",
            "cumulative_revenue",
            safe_divide("cumulative_revenue", "users").alias("value_per_user"),
            "cost",
            (col("cumulative_revenue") >= col("cost")).alias("paid_back"),
        )
    )


def retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each weekly cohort's retention, counting weeks from each user's own signup date."""
    cohort_keys = [CHANNEL_COLUMN, "cohort_week"]
    cohort_users = users.filter(all_not_null("signup_date")).withColumn(
        "cohort_week", week_start("signup_date")
    )
    cohort_sizes = cohort_users.groupBy(*cohort_keys).agg(count("*").alias("users"))
    days_since_signup = datediff("session_date", "signup_date")
    weekly_active_users = (
        sessions.select("user_id", date_of("session_start").alias("session_date"))
        .distinct()
        .join(cohort_users, "user_id")
        .filter(days_since_signup >= 0)
        .groupBy(
            *cohort_keys, floor(days_since_signup / 7).cast("int").alias("week_number")
        )
        .agg(count_distinct("user_id").alias("active_users"))
    )
    return join_null_safe(weekly_active_users, cohort_sizes, cohort_keys).select(
        *cohort_keys,
        "week_number",
        "users",
        "active_users",
        safe_divide("active_users", "users").alias("retention"),
    )


def estimate_time_to_first_order(
    users: DataFrame,
    orders: DataFrame,
    log_start: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Estimate `ordered_share`, the share of a channel's users who order by each `day` after signup.

    A naive share would treat recent, right-censored signups as non-buyers. This is the Kaplan-Meier
    estimate with delayed entry: a user is at risk (`waiting`) only from `log_start` to `as_of`, and
    until their first order. Orders placed before signup count on day 0, and only days with a first
    order are returned.

    The two dates default to the bounds of the date range with the most orders and no gap longer
    than four weeks, so that outlier order dates do not affect them.
    """
    order_date = date_of("order_timestamp")
    default_range = (
        _find_busiest_date_range(orders) if None in (log_start, as_of) else (None, None)
    )
    start, end = (
        lit(bound).cast("date")
        for bound in (log_start or default_range[0], as_of or default_range[1])
    )

    def days_since_signup(date: Column) -> Column:
        return greatest(datediff(date, "signup_date"), lit(0))

    observed_orders = orders.filter(order_date <= end)
    first_orders = observed_orders.groupBy("user_id").agg(
        F.min(order_date).alias("first_order")
    )
    exit_date = coalesce("first_order", end)
    has_ordered = col("first_order").isNotNull()
    # The risk set is a reverse cumulative sum: +1 on a user's exit day, -1 on the day before entry.
    risk_set_deltas = stack(
        lit(2),
        days_since_signup(exit_date),
        lit(1),
        has_ordered,
        days_since_signup(start) - 1,
        lit(-1),
        lit(False),
    )
    daily_counts = (
        users.filter(col("signup_date") <= end)
        .join(first_orders, "user_id", "left")
        .filter(exit_date >= start)
        .select(CHANNEL_COLUMN, risk_set_deltas.alias("day", "change", "ordered"))
        .groupBy(CHANNEL_COLUMN, "day")
        .agg(F.sum("change").alias("change"), count_if("ordered").alias("first_orders"))
    )
    channel_window = Window.partitionBy(CHANNEL_COLUMN)
    survival_probability = product(1 - safe_divide("first_orders", "waiting")).over(
        channel_window.orderBy("day")
    )
    return (
        daily_counts.withColumn(
            "waiting", F.sum("change").over(channel_window.orderBy(desc("day")))
        )
        .filter(col("first_orders") > 0)
        .select(CHANNEL_COLUMN, "day", "waiting", "first_orders")
        .withColumn("ordered_share", 1 - survival_probability)
    )


def _find_busiest_date_range(
    orders: DataFrame, max_gap_days: int = 28
) -> tuple[str | None, str | None]:
    """Return the bounds of the date range with the most orders and no gap over `max_gap_days`."""
    daily_counts = (
        orders.groupBy(date_of("order_timestamp").alias("day"))
        .count()
        .filter(all_not_null("day"))
    )
    date_window = Window.orderBy("day")
    busiest_range = (
        daily_counts.withColumn("gap", datediff("day", lag("day").over(date_window)))
        .withColumn("stretch", count_if(col("gap") > max_gap_days).over(date_window))
        .groupBy("stretch")
        .agg(
            F.sum("count").alias("orders"),
            F.min("day").alias("a"),
            F.max("day").alias("z"),
        )
        .agg(F.max(struct("orders", "a", "z")).alias("best"))
    )
    return tuple(busiest_range.selectExpr("string(best.a)", "string(best.z)").first())
