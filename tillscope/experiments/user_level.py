"""Statistical tests at the user level, the experiments' unit of randomisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_samp, lit, sqrt, when

from tillscope.experiments.outcomes import (
    ARMS,
    build_exposure_profiles,
    in_arm,
    aggregate_daily_orders,
    aggregate_per_arm,
    with_post_assignment_spend,
)
from tillscope.functions.distributions import two_sided_p
from tillscope.functions.inference import sample_variance
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import as_double, zero_if_null, safe_divide, sum_where
from tillscope.operators.joins import union_all
from tillscope.operators.ordered import with_window_measures, sum_before

_ARM_SIZE_COLUMNS = ("control_users", "treatment_users")


def _with_test_statistics(
    df: DataFrame, difference: Column, variance: Column
) -> DataFrame:
    return (
        df.withColumn("std_error", sqrt(variance))
        .withColumn("z_stat", safe_divide(difference, "std_error"))
        .withColumn("p_value", two_sided_p("z_stat"))
    )


def _arm_difference(metric: str) -> Column:
    return col(f"treatment_{metric}") - col(f"control_{metric}")


def run_clustered_test(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Test the difference in orders per session using delta-method standard errors clustered by user."""
    user_count = col("users")
    user_rate = safe_divide("orders", "sessions")
    arm_window = Window.partitionBy("experiment_name", "variant")
    arm_sessions = F.sum(user_count * col("sessions"))
    arm_rate = safe_divide(
        F.sum(user_count * col("orders")).over(arm_window),
        arm_sessions.over(arm_window),
    )
    # Compute residuals from rate differences so they are exactly zero when all users have the same rate.
    residual_ss = F.sum(
        user_count * F.pow(col("sessions") * (user_rate - col("rate")), 2)
    )
    variance = safe_divide(
        F.sum(user_count) * residual_ss,
        (F.sum(user_count) - 1) * F.pow(arm_sessions, 2),
    )
    arm_stats = (
        build_exposure_profiles(assignments, sessions, orders)
        .withColumn("rate", arm_rate)
        .groupBy("experiment_name", "variant", "rate")
        .agg(F.sum(user_count).alias("users"), variance.alias("variance"))
    )
    experiment_stats = (
        union_all([arm_stats, assignments.select("experiment_name")])
        .groupBy("experiment_name")
        .agg(
            *aggregate_per_arm(
                "users", lambda count: zero_if_null(F.max(count)), user_count
            ),
            *aggregate_per_arm("rate", F.max, col("rate")),
            *aggregate_per_arm("variance", F.max, col("variance")),
        )
    )
    difference_variance = col("control_variance") + col("treatment_variance")
    results = _with_test_statistics(
        experiment_stats, _arm_difference("rate"), difference_variance
    )
    return results.drop("control_variance", "treatment_variance")


def compare_user_metrics(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare mean `bought`, `orders` and `revenue` between arms, over all assigned users."""
    outcomes = with_post_assignment_spend(assignments, orders).select(
        "experiment_name",
        "variant",
        as_double(col("orders") > 0).alias("bought"),
        as_double("orders"),
        as_double("revenue"),
    )
    value = col("value")
    metric_stats = (
        outcomes.unpivot(["experiment_name", "variant"], None, "metric", "value")
        .groupBy("experiment_name", "metric")
        .agg(
            *aggregate_per_arm("users", F.count, value),
            *aggregate_per_arm("mean", avg, value),
            *aggregate_per_arm(
                "variance", lambda x: safe_divide(sample_variance(x), F.count(x)), value
            ),
        )
    )
    difference_variance = col("control_variance") + col("treatment_variance")
    results = _with_test_statistics(
        metric_stats, _arm_difference("mean"), difference_variance
    )
    return results.drop("control_variance", "treatment_variance")


def compute_cuped_revenue_effect(
    assignments: DataFrame, orders: DataFrame, days: int = 28
) -> DataFrame:
    """Estimate the revenue effect, adjusted for pre-assignment revenue (CUPED, Deng et al. 2013).

    Revenue in the `days` starting at assignment is regressed on revenue in the `days` before it;
    `theta` is the slope. The adjusted estimates are derived from per-arm moments in a single pass.
    """
    day_offset = col("day")
    user_revenue = (
        aggregate_daily_orders(assignments, orders)
        .withColumn("variant", when(all_not_null("assignment_date"), col("variant")))
        .groupBy("experiment_name", "variant", "user_id")
        .agg(
            as_double(sum_where(day_offset.between(-days, -1), "revenue")).alias(
                "before"
            ),
            as_double(sum_where(day_offset.between(0, days - 1), "revenue")).alias(
                "after"
            ),
        )
    )
    pre = when(in_arm(*ARMS), col("before"))
    post = col("after")
    moments = user_revenue.groupBy("experiment_name").agg(
        zero_if_null(safe_divide(covar_samp(pre, post), sample_variance(pre))).alias(
            "theta"
        ),
        *aggregate_per_arm("users", F.count, post),
        *aggregate_per_arm("before", avg, pre),
        *aggregate_per_arm("after", avg, post),
        *aggregate_per_arm("before_variance", sample_variance, pre),
        *aggregate_per_arm("after_variance", sample_variance, post),
        *aggregate_per_arm("covariance", lambda x: covar_samp(x, post), pre),
    )
    theta = col("theta")

    def variance_of_mean(arm: str) -> Column:
        adjusted_variance = (
            col(f"{arm}_after_variance")
            - 2 * theta * col(f"{arm}_covariance")
            + theta * theta * col(f"{arm}_before_variance")
        )
        # With a perfect fit, floating-point error can make the variance slightly negative.
        return safe_divide(F.abs(adjusted_variance), f"{arm}_users")

    return moments.select(
        "experiment_name",
        *_ARM_SIZE_COLUMNS,
        "theta",
        _arm_difference("after").alias("raw_effect"),
        (_arm_difference("after") - theta * _arm_difference("before")).alias("effect"),
        sqrt(sum(map(variance_of_mean, ARMS))).alias("std_error"),
    )


def run_mann_whitney_test(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Run a tie-corrected Mann-Whitney U test on revenue per user.

    U is derived from the cumulative count of control users below each distinct revenue value,
    which avoids a cross join of users.
    """
    counts = (
        with_post_assignment_spend(assignments, orders)
        .groupBy("experiment_name", "revenue")
        .agg(*aggregate_per_arm("users", F.count, lit(1)))
    )
    ranked = with_window_measures(
        counts,
        ["experiment_name"],
        ["revenue"],
        {"beaten": sum_before("control_users")},
    )
    n_control, n_treatment = (as_double(name) for name in _ARM_SIZE_COLUMNS)
    n_users = n_control + n_treatment
    n_pairs = n_control * n_treatment
    totals = ranked.groupBy("experiment_name").agg(
        *[F.sum(name).alias(name) for name in _ARM_SIZE_COLUMNS],
        F.sum(n_treatment * (col("beaten") + n_control / 2)).alias("u_stat"),
        F.sum(F.pow(n_users, 3)).alias("tie_cubes"),
    )
    variance = (
        n_pairs
        / 12
        * safe_divide(F.pow(n_users, 3) - col("tie_cubes"), n_users * (n_users - 1))
    )
    effect_sizes = totals.withColumn("win_share", safe_divide("u_stat", n_pairs))
    return _with_test_statistics(
        effect_sizes, col("u_stat") - n_pairs / 2, variance
    ).drop("tie_cubes", "std_error")
