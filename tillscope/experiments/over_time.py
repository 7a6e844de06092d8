"""Experiment results over time, by calendar day and by time since assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, exp, floor, least, lit, sqrt

from tillscope.domain import ALPHA
from tillscope.experiments.conversion import ARM_COUNT_COLUMNS, with_z_test
from tillscope.experiments.outcomes import (
    ARMS,
    CONTROL_CONVERSION,
    TREATMENT_CONVERSION,
    aggregate_daily_exposure,
    in_arm,
    aggregate_per_arm,
    pivot_variants,
)
from tillscope.functions.inference import is_significant
from tillscope.functions.numbers import as_double, zero_if_null, safe_divide


def compute_daily_trend(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute cumulative counts, lift and p-value per experiment and day, unadjusted for peeking."""
    group_keys = ["experiment_name", "session_date"]
    daily_counts = pivot_variants(
        aggregate_daily_exposure(assignments.filter(in_arm(*ARMS)), sessions, orders),
        group_keys,
    )
    cumulative_window = Window.partitionBy("experiment_name").orderBy("session_date")
    cumulative = daily_counts.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ARM_COUNT_COLUMNS}
    )
    return with_z_test(cumulative).select(
        *group_keys, *ARM_COUNT_COLUMNS, "lift", "p_value"
    )


def run_sequential_test(
    assignments: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    typical_effect: float = 0.01,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute `sequential_p` per experiment and day, an always-valid p-value safe to check daily.

    Uses the mixture sequential probability ratio test (mSPRT; Johari et al., 2017). It is most
    sensitive to conversion differences near `typical_effect`, but valid for any value of it.
    The variance is clustered by user, since users are the randomisation unit.
    """
    daily_exposure = aggregate_daily_exposure(
        assignments.filter(in_arm(*ARMS)), sessions, orders
    )
    trend = with_z_test(_cumulative_moments(daily_exposure))
    variance = sum(map(_clustered_variance, ARMS))
    variance_ratio = safe_divide(variance + typical_effect**2, variance)
    z_squared = safe_divide(
        (TREATMENT_CONVERSION.rate - CONTROL_CONVERSION.rate) ** 2, variance
    )
    inverse_likelihood_ratio = sqrt(variance_ratio) * exp(
        -z_squared / 2 * (1 - 1 / variance_ratio)
    )
    cumulative_window = Window.partitionBy("experiment_name").orderBy("session_date")
    sequential_p = least(
        F.min(inverse_likelihood_ratio).over(cumulative_window), lit(1.0)
    )
    return trend.select(
        "experiment_name",
        "session_date",
        "lift",
        "p_value",
        sequential_p.alias("sequential_p"),
    ).withColumn("can_stop", is_significant("sequential_p", alpha))


def _cumulative_moments(daily_exposure: DataFrame) -> DataFrame:
    """Sum users' running totals, their squares and cross products per experiment, day and arm."""
    group_keys = ["experiment_name", "session_date"]
    user_window = Window.partitionBy("experiment_name", "user_id").orderBy(
        "session_date"
    )
    sessions = col("total_sessions")
    orders = col("total_orders")
    previous_sessions = sessions - col("sessions")
    previous_orders = orders - col("orders")
    increments = {
        "users": (previous_sessions == 0).cast("long"),
        "sessions": col("sessions"),
        "orders": col("orders"),
        "sessions_squared": sessions**2 - previous_sessions**2,
        "orders_squared": orders**2 - previous_orders**2,
        "products": sessions * orders - previous_sessions * previous_orders,
    }
    running_totals = {
        f"total_{n}": as_double(F.sum(n).over(user_window))
        for n in ("sessions", "orders")
    }
    agg_exprs = [
        column
        for name, value in increments.items()
        for column in aggregate_per_arm(name, F.sum, value)
    ]
    daily = (
        daily_exposure.withColumns(running_totals).groupBy(*group_keys).agg(*agg_exprs)
    )
    cumulative_window = Window.partitionBy("experiment_name").orderBy("session_date")
    return daily.withColumns(
        {
            n: zero_if_null(F.sum(n).over(cumulative_window))
            for n in daily.drop(*group_keys).columns
        }
    )


def _clustered_variance(arm: str) -> Column:
    """Return the delta-method variance of an arm's orders per session."""
    moment_names = "users sessions orders sessions_squared orders_squared products"
    users, sessions, orders, sessions_sq, orders_sq, cross_products = (
        as_double(f"{arm}_{name}") for name in moment_names.split()
    )
    scaled_residual_ss = F.abs(
        orders_sq * sessions**2
        - 2 * cross_products * sessions * orders
        + sessions_sq * orders**2
    )
    return safe_divide(users * scaled_residual_ss, (users - 1) * sessions**4)


def compute_weekly_effect(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute counts, lift and p-value per week since each user's assignment, from week 0."""
    group_keys = ["experiment_name", "week_number"]
    week_number = floor(datediff("session_date", "assignment_date") / 7).cast("int")
    daily_exposure = aggregate_daily_exposure(
        assignments.filter(in_arm(*ARMS)), sessions, orders
    )
    weekly_counts = pivot_variants(
        daily_exposure.withColumn("week_number", week_number), group_keys
    )
    return with_z_test(weekly_counts).select(
        *group_keys, *ARM_COUNT_COLUMNS, "lift", "p_value"
    )
