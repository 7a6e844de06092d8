"""Outcome metrics for assigned users, the inputs to every experiment analysis.

Sessions and orders are pre-aggregated per user, or per user and day, before joining to assignments,
so high-volume accounts such as shared logins do not skew the join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, when

from tillscope.domain import CONTROL, TREATMENT
from tillscope.functions.clock import date_of
from tillscope.functions.inference import Proportion
from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import money_sum, zero_if_null, sum_where

ARMS = (CONTROL, TREATMENT)

CONTROL_CONVERSION = Proportion("control_orders", "control_sessions")
TREATMENT_CONVERSION = Proportion("treatment_orders", "treatment_sessions")


def in_arm(*variants: str) -> Column:
    """Return a predicate matching assignments to any of the given variants."""
    return col("variant").isin(*variants)


def aggregate_per_arm(
    name: str, agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Return per-arm aggregates of `value`, aliased as `control_<name>` and `treatment_<name>`."""
    return [agg_func(when(in_arm(arm), value)).alias(f"{arm}_{name}") for arm in ARMS]


def pivot_variants(
    counts: DataFrame,
    group_keys: Sequence[str] = (),
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Pivot summed `sessions` and `orders` into control and treatment columns per `group_keys`."""
    return counts.groupBy(*group_keys).agg(
        *[
            sum_where(in_arm(variant), measure).alias(f"{arm}_{measure}")
            for arm, variant in zip(ARMS, (control, treatment))
            for measure in ("sessions", "orders")
        ]
    )


def with_order_count(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `orders`, the number of orders in each session regardless of order status."""
    order_counts = orders.groupBy("session_id").agg(count("*").alias("orders"))
    return sessions.join(order_counts, "session_id", "left").withColumn(
        "orders", zero_if_null("orders")
    )


def aggregate_user_activity(
    sessions: DataFrame, orders: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count `sessions` and their `orders` per user and any `extra_keys`."""
    return (
        with_order_count(sessions.filter(all_not_null("user_id")), orders)
        .groupBy("user_id", *extra_keys)
        .agg(count("*").alias("sessions"), F.sum("orders").alias("orders"))
    )


def aggregate_daily_exposure(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count `sessions` and `orders` per assignment and `session_date`, on or after assignment."""
    daily_activity = aggregate_user_activity(
        sessions, orders, date_of("session_start").alias("session_date")
    )
    is_exposed = col("session_date") >= col("assignment_date")
    return assignments.join(daily_activity, "user_id").filter(is_exposed)


def build_exposure_profiles(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count exposed `users` per arm for each combination of `sessions` and `orders` totals.

    This is sufficient for user-level conversion tests and has far fewer rows than there are users.
    """
    return (
        aggregate_daily_exposure(assignments.filter(in_arm(*ARMS)), sessions, orders)
        .groupBy("experiment_name", "variant", "user_id")
        .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
        .groupBy("experiment_name", "variant", "sessions", "orders")
        .agg(count("*").alias("users"))
    )


def aggregate_daily_orders(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate `orders` and `revenue` per assignment and `day` (offset from the assignment date).

    An assignment whose user has no orders keeps one row, with nulls.
    """
    daily_orders = orders.groupBy(
        "user_id", date_of("order_timestamp").alias("order_date")
    ).agg(count("*").alias("orders"), money_sum("revenue").alias("revenue"))
    day_offset = datediff("order_date", "assignment_date")
    return assignments.join(daily_orders, "user_id", "left").withColumn(
        "day", day_offset
    )


def with_post_assignment_spend(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each assignment's total `orders` and `revenue` on or after the assignment date."""
    is_post_assignment = col("day") >= 0
    return (
        aggregate_daily_orders(assignments, orders)
        .groupBy("experiment_name", "variant", "user_id")
        .agg(
            *[
                sum_where(is_post_assignment, measure).alias(measure)
                for measure in ("orders", "revenue")
            ]
        )
    )


def with_bought_flag(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `bought`: whether the user placed an order on or after the assignment date."""
    last_order_dates = orders.groupBy("user_id").agg(
        F.max(date_of("order_timestamp")).alias("_last_order")
    )
    bought = is_true(col("_last_order") >= col("assignment_date"))
    joined = assignments.join(last_order_dates, "user_id", "left")
    return joined.withColumn("bought", bought).drop("_last_order")
