"""Two-proportion z-tests comparing orders per session between arms.

The test assumes independent sessions, but the randomisation unit is the user, so p-values can be
too small. See `user_level` for tests that account for this, and `diagnostics.run_aa_tests` to
measure this test's false positive rate on a given shop's traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillscope.domain import ALPHA, CONTROL, TREATMENT, TREATMENT_ARMS
from tillscope.experiments.outcomes import (
    ARMS,
    CONTROL_CONVERSION,
    TREATMENT_CONVERSION,
    aggregate_daily_exposure,
    in_arm,
    pivot_variants,
    aggregate_user_activity,
)
from tillscope.functions.distributions import Z_95, two_sided_p
from tillscope.functions.inference import (
    is_significant,
    pooled_z,
    relative_lift,
    unpooled_standard_error,
)
from tillscope.functions.numbers import zero_if_null, safe_divide
from tillscope.operators.joins import union_all
from tillscope.operators.multiplicity import with_benjamini_hochberg, with_holm

SEGMENT_DIMENSIONS = ("state", "device_type", "acquisition_channel")
ARM_COUNT_COLUMNS = (
    "control_sessions",
    "control_orders",
    "treatment_sessions",
    "treatment_orders",
)


def count_by_variant(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str | None = None,
) -> DataFrame:
    """Count `sessions` and their `orders` per variant, including those before assignment.

    If `experiment` is None, all experiments are pooled and a user counts once per distinct variant.
    """
    if experiment is not None:
        assignments = assignments.filter(col("experiment_name") == experiment)
    return (
        aggregate_user_activity(sessions, orders)
        .join(assignments.select("user_id", "variant"), "user_id")
        .distinct()
        .groupBy("variant")
        .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
    )


def with_conversion_rate(counts: DataFrame) -> DataFrame:
    """Add `conversion_rate` (orders per session). A session can have multiple orders."""
    return counts.withColumn("conversion_rate", safe_divide("orders", "sessions"))


def with_z_test(arm_counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add `lift`, `z_stat`, `p_value` and `significant` to rows containing both arms' counts."""
    return (
        arm_counts.withColumn(
            "lift", relative_lift(TREATMENT_CONVERSION, CONTROL_CONVERSION)
        )
        .withColumn("z_stat", pooled_z(TREATMENT_CONVERSION, CONTROL_CONVERSION))
        .withColumn("p_value", two_sided_p("z_stat"))
        .withColumn("significant", is_significant("p_value", alpha))
    )


def compare_variants(
    counts: DataFrame,
    alpha: float = ALPHA,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Summarise `count_by_variant` output as one row of counts, rates, lift and z-test results."""
    return with_z_test(pivot_variants(counts, (), control, treatment), alpha).select(
        "control_sessions",
        "control_orders",
        CONTROL_CONVERSION.rate.alias("control_rate"),
        "treatment_sessions",
        "treatment_orders",
        TREATMENT_CONVERSION.rate.alias("treatment_rate"),
        "lift",
        "z_stat",
        "p_value",
        "significant",
    )


def build_experiment_report(
    sessions: DataFrame,
    assignments: DataFrame,
    orders: DataFrame,
    experiment: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Build a single-row A/B test report for one experiment, or for all experiments pooled."""
    return compare_variants(
        count_by_variant(sessions, assignments, orders, experiment), alpha
    )


def build_scorecard(
    assignments: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    treatments: Sequence[str] = TREATMENT_ARMS,
) -> DataFrame:
    """Compare each treatment arm with its experiment's control, using post-assignment sessions.

    `ci_low` and `ci_high` are the 95% confidence interval for the difference in rates. `p_holm` is
    the p-value adjusted for multiple comparisons within an experiment.
    """
    eligible_assignments = assignments.filter(in_arm(CONTROL, *treatments))
    counts = (
        _daily_activity_with_inactive_users(eligible_assignments, sessions, orders)
        .groupBy("experiment_name", "variant")
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(f"treatment_{name}")
                for name in ("sessions", "orders")
            ]
        )
    )
    experiment_window = Window.partitionBy("experiment_name")
    control_columns = {
        f"control_{name}": zero_if_null(
            F.max(when(in_arm(CONTROL), col(f"treatment_{name}"))).over(
                experiment_window
            )
        )
        for name in ("sessions", "orders")
    }
    test_results = with_z_test(
        counts.withColumns(control_columns).filter(in_arm(*treatments))
    )
    difference = TREATMENT_CONVERSION.rate - CONTROL_CONVERSION.rate
    margin = Z_95 * unpooled_standard_error(TREATMENT_CONVERSION, CONTROL_CONVERSION)
    return with_holm(test_results, "experiment_name").select(
        "experiment_name",
        "variant",
        *ARM_COUNT_COLUMNS,
        "lift",
        (difference - margin).alias("ci_low"),
        (difference + margin).alias("ci_high"),
        "p_value",
        "p_holm",
    )


def compute_lift_by_segment(
    assignments: DataFrame,
    users: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute each experiment's lift for every segment of the given user dimensions.

    Testing many segments inflates false positives, so `q_value` controls the false discovery rate
    across all of an experiment's segments.
    """
    assigned_users = assignments.filter(in_arm(*ARMS)).join(
        users.select("user_id", *dimensions), "user_id"
    )
    segment_counts = (
        _daily_activity_with_inactive_users(assigned_users, sessions, orders)
        .groupBy("experiment_name", "variant", *dimensions)
        .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
        .unpivot(
            ["experiment_name", "variant", "sessions", "orders"],
            None,
            "dimension",
            "segment",
        )
    )
    group_keys = ["experiment_name", "dimension", "segment"]
    test_results = with_benjamini_hochberg(
        with_z_test(pivot_variants(segment_counts, group_keys)), "experiment_name"
    )
    return test_results.select(
        *group_keys, *ARM_COUNT_COLUMNS, "lift", "p_value", "q_value"
    )


def _daily_activity_with_inactive_users(
    assignments: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return daily exposure plus a row of null counts per assignment, to keep inactive groups."""
    return union_all(
        [aggregate_daily_exposure(assignments, sessions, orders), assignments]
    )
