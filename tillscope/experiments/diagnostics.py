"""Validity checks for experiments and the statistical tests applied to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillscope.domain import ALPHA, CONTROL, TREATMENT_ARMS
from tillscope.experiments.conversion import SEGMENT_DIMENSIONS, with_z_test
from tillscope.experiments.outcomes import (
    ARMS,
    in_arm,
    aggregate_per_arm,
    pivot_variants,
    aggregate_user_activity,
    with_bought_flag,
)
from tillscope.functions.distributions import chi_square_p, two_sided_p
from tillscope.functions.inference import (
    Proportion,
    is_significant,
    pooled_z,
    sample_variance,
)
from tillscope.functions.labels import assign_arm_by_hash
from tillscope.functions.numbers import zero_if_null, safe_divide, sum_where
from tillscope.operators.joins import repartition_for_fanout, union_all
from tillscope.operators.multiplicity import with_benjamini_hochberg


def check_sample_ratio_mismatch(
    assignments: DataFrame,
    arms: Sequence[str] = (CONTROL, *TREATMENT_ARMS),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test of whether each experiment's users are split evenly across its arms."""
    arm_size = when(in_arm(*arms), col("count"))
    user_count = zero_if_null(F.sum(arm_size))
    # The expected arm size is the mean, so chi-square is the sum of squared deviations / mean.
    chi_square = safe_divide(
        sample_variance(arm_size) * (count(arm_size) - 1), avg(arm_size)
    )
    return (
        assignments.groupBy("experiment_name", "variant")
        .count()
        .groupBy("experiment_name")
        .agg(
            count(arm_size).cast("int").alias("arms"),
            user_count.alias("users"),
            (F.sum("count") - user_count).alias("stray_users"),
            chi_square.alias("chi_square"),
        )
        .withColumn("p_value", chi_square_p("chi_square", col("arms") - 1))
        .withColumn("mismatch", is_significant("p_value", alpha))
    )


def check_covariate_balance(
    assignments: DataFrame,
    users: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether each user segment makes up the same share of both arms.

    Under randomisation the shares should match regardless of arm size. An `imbalanced` segment
    suggests an enrolment bug that could be mistaken for a treatment effect.
    """
    group_keys = ["experiment_name", "dimension", "segment"]
    control, treatment = (Proportion(f"{arm}_users", f"{arm}_total") for arm in ARMS)
    dimension_window = Window.partitionBy("experiment_name", "dimension")
    test_results = (
        assignments.filter(in_arm(*ARMS))
        .join(users, "user_id")
        .unpivot(
            ["experiment_name", "variant"], list(dimensions), "dimension", "segment"
        )
        .groupBy(*group_keys)
        .agg(*aggregate_per_arm("users", count, lit(1)))
        .withColumns(
            {
                p.trials: F.sum(p.successes).over(dimension_window)
                for p in (control, treatment)
            }
        )
        .withColumn("z_stat", pooled_z(treatment, control))
        .withColumn("p_value", two_sided_p("z_stat"))
    )
    return with_benjamini_hochberg(test_results, "experiment_name").select(
        *group_keys,
        control.rate.alias("control_share"),
        treatment.rate.alias("treatment_share"),
        "p_value",
        "q_value",
        is_significant("q_value", alpha).alias("imbalanced"),
    )


def compute_experiment_overlap(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the users and buyers shared by each pair of arms from different experiments.

    Assumes one assignment per user and experiment. Users with identical assignments and outcomes
    are pre-aggregated into profiles, so arm pairs are generated per profile rather than per user.
    """
    user_assignments = sort_array(
        collect_list(struct("experiment_name", "variant", "bought"))
    )
    profiles = (
        with_bought_flag(assignments, orders)
        .groupBy("user_id")
        .agg(user_assignments.alias("held"))
        .groupBy("held")
        .agg(count("*").alias("users"))
    )
    remaining_assignments = F.slice("held", col("index") + 2, size("held"))
    return (
        profiles.select("*", posexplode("held").alias("index", "a"))
        .select("users", "a", explode(remaining_assignments).alias("b"))
        .groupBy(
            col("a.experiment_name").alias("experiment_a"),
            col("a.variant").alias("variant_a"),
            col("b.experiment_name").alias("experiment_b"),
            col("b.variant").alias("variant_b"),
        )
        .agg(
            F.sum("users").alias("users"),
            sum_where(col("a.bought") & col("b.bought"), "users").alias("buyers"),
        )
        .withColumn("buyer_rate", safe_divide("buyers", "users"))
    )


def run_aa_tests(
    sessions: DataFrame, orders: DataFrame, num_trials: int = 100, alpha: float = ALPHA
) -> DataFrame:
    """Run the session-level z-test on A/A splits of the users, returning one row per trial.

    No split has a true effect, so a calibrated test has a false positive rate of `alpha`.
    """
    trial = explode(sequence(lit(1), lit(num_trials))).alias("trial")
    splits = (
        repartition_for_fanout(aggregate_user_activity(sessions, orders), "user_id")
        .select("*", trial)
        .groupBy(
            "trial",
            assign_arm_by_hash(col("trial"), col("user_id"), ARMS).alias("variant"),
        )
        .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
    )
    all_trials = sessions.sparkSession.range(1).select(trial)
    counts = pivot_variants(union_all([splits, all_trials]), ["trial"])
    return with_z_test(counts, alpha).drop("lift")
