"""Experiment analysis jobs that run on the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.domain import DEFAULT_ASSIGNMENT_DATE, DEFAULT_EXPERIMENT
from tillscope.experiments import (
    bayesian,
    bootstrap,
    conversion,
    diagnostics,
    over_time,
    planning,
    user_level,
)
from tillscope.experiments.outcomes import ARMS
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse


def experiment_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
) -> DataFrame:
    """Build a single-row A/B report: both arms' conversion rates, lift, z-test and significance.

    The report is written under `output`, along with each variant's sessions, orders and rate.
    If `experiment` is omitted, all experiments are pooled.
    """
    warehouse = Warehouse(spark, output)
    variant_metrics = warehouse.store(
        "reports/variants", variant_conversion(spark, data_dir, experiment)
    )
    return warehouse.store(
        "reports/experiment", conversion.compare_variants(variant_metrics)
    )


def variant_conversion(
    spark: SparkSession, data_dir: str, experiment: str | None = None
) -> DataFrame:
    """Compute sessions, orders and conversion rate per variant."""
    extracts = Extracts(spark, data_dir)
    counts = conversion.count_by_variant(
        extracts.sessions, extracts.assignments, extracts.orders, experiment
    )
    return conversion.with_conversion_rate(counts)


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each treatment arm with its control, with confidence intervals and Holm correction."""
    extracts = Extracts(spark, data_dir)
    return conversion.build_scorecard(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def experiment_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute experiment lift by state, device and channel, with false discovery rate control."""
    extracts = Extracts(spark, data_dir)
    return conversion.compute_lift_by_segment(
        extracts.assignments, extracts.users, extracts.sessions, extracts.orders
    )


def experiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's cumulative counts, lift and p-value by day."""
    extracts = Extracts(spark, data_dir)
    return over_time.compute_daily_trend(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def experiment_sequential_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sequential p-values that remain valid under early stopping."""
    extracts = Extracts(spark, data_dir)
    return over_time.run_sequential_test(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def experiment_effect_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's lift by week since assignment, to detect novelty effects."""
    extracts = Extracts(spark, data_dir)
    return over_time.compute_weekly_effect(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def experiment_clustered_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders per session between arms, with standard errors clustered by user."""
    extracts = Extracts(spark, data_dir)
    return user_level.run_clustered_test(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def experiment_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms on buyer rate, orders and revenue per assigned user."""
    extracts = Extracts(spark, data_dir)
    return user_level.compare_user_metrics(extracts.assignments, extracts.orders)


def experiment_adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each experiment's revenue effect, CUPED-adjusted for pre-assignment spend."""
    extracts = Extracts(spark, data_dir)
    return user_level.compute_cuped_revenue_effect(
        extracts.assignments, extracts.orders
    )


def experiment_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per user with the Mann-Whitney U test, which is robust to outliers."""
    extracts = Extracts(spark, data_dir)
    return user_level.run_mann_whitney_test(extracts.assignments, extracts.orders)


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch against an even split across its arms."""
    return diagnostics.check_sample_ratio_mismatch(
        Extracts(spark, data_dir).assignments
    )


def experiment_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check covariate balance between arms by state, device and channel."""
    extracts = Extracts(spark, data_dir)
    return diagnostics.check_covariate_balance(extracts.assignments, extracts.users)


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared users and their buyer rate for each pair of arms in concurrent experiments."""
    extracts = Extracts(spark, data_dir)
    return diagnostics.compute_experiment_overlap(extracts.assignments, extracts.orders)


def experiment_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the session-level z-test on 100 A/A splits, of which about five should be significant."""
    extracts = Extracts(spark, data_dir)
    return diagnostics.run_aa_tests(extracts.sessions, extracts.orders)


def experiment_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample size per arm to detect lifts of 1 to 10% in each channel's buyer rate."""
    extracts = Extracts(spark, data_dir)
    return planning.compute_sample_size(extracts.users, extracts.orders)


def assign_variants(
    spark: SparkSession,
    data_dir: str,
    experiment: str = DEFAULT_EXPERIMENT,
    variants: str = ",".join(ARMS),
    date: str = DEFAULT_ASSIGNMENT_DATE,
) -> DataFrame:
    """Assign each user to an arm with equal probability, using a hash other systems can reproduce."""
    users = Extracts(spark, data_dir).users
    return planning.assign_variants(users, experiment, variants.split(","), date)


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each experiment's relative lift, resampling users."""
    extracts = Extracts(spark, data_dir)
    return bootstrap.compute_lift_interval(
        extracts.assignments, extracts.sessions, extracts.orders
    )


def chance_to_beat_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treatment's probability of beating control's buyer rate, and its expected loss."""
    extracts = Extracts(spark, data_dir)
    return bayesian.compute_chance_to_beat_control(
        extracts.assignments, extracts.orders
    )
