"""Experiment design: sample size estimation and variant assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from tillscope.domain import DEFAULT_ASSIGNMENT_DATE, DEFAULT_EXPERIMENT
from tillscope.experiments.outcomes import ARMS
from tillscope.functions.distributions import Z_95, Z_POWER_80
from tillscope.functions.labels import assign_arm_by_hash
from tillscope.functions.numbers import safe_divide


def assign_variants(
    users: DataFrame,
    experiment: str = DEFAULT_EXPERIMENT,
    variants: Sequence[str] = ARMS,
    date: str = DEFAULT_ASSIGNMENT_DATE,
) -> DataFrame:
    """Assign users to arms uniformly by hash, deterministically and independently of other users."""
    return users.select(
        "user_id",
        lit(experiment).alias("experiment_name"),
        assign_arm_by_hash(lit(experiment), col("user_id"), variants).alias("variant"),
        lit(date).cast("date").alias("assignment_date"),
    )


def compute_sample_size(
    users: DataFrame, orders: DataFrame, lift_percents: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Compute users per arm to detect each lift in a channel's buyer rate (5% alpha, 80% power)."""
    buyers = orders.select("user_id", lit(True).alias("is_buyer")).distinct()
    channel_counts = (
        users.join(buyers, "user_id", "left")
        .groupBy("acquisition_channel")
        .agg(count("*").alias("users"), count("is_buyer").alias("buyers"))
    )
    baseline_rate = safe_divide("buyers", "users")
    target_rate = safe_divide(
        col("buyers") * (100 + col("lift_percent")), col("users") * 100
    )
    variance = baseline_rate * (1 - baseline_rate) + target_rate * (1 - target_rate)
    sample_size = safe_divide(
        (Z_95 + Z_POWER_80) ** 2 * variance, F.pow(target_rate - baseline_rate, 2)
    )
    return channel_counts.withColumn(
        "lift_percent", explode(lit(list(lift_percents)))
    ).select(
        "acquisition_channel",
        "lift_percent",
        "users",
        "buyers",
        baseline_rate.alias("baseline_rate"),
        when(target_rate <= 1, sample_size).alias("users_per_arm"),
    )
