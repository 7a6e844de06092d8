"""Markov chain attribution: value traffic sources by their removal effect on conversions.

A user's sessions are split into journeys after each converting session. The transitions between
sources form a Markov chain that is absorbed in conversion or drop-off (Anderl et al., 2016).

Removing a source loses exactly the paths that reach it and then convert. The probability of
reaching it is its expected visits from the start divided by its expected visits from itself, so
the chain does not need to be rebuilt for each removed source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tillscope.experiments.outcomes import with_order_count
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import clamp, safe_divide
from tillscope.operators.chains import expected_visits_and_rewards
from tillscope.operators.ordered import with_window_measures, following, sum_before
from tillscope.sources.folders import materialize


def compute_markov_attribution(
    sessions: DataFrame, orders: DataFrame, sources_per_task: int = 256
) -> DataFrame:
    """Compute each source's count of `journeys`, `removal_effect` and `share` of all effects."""
    transitions = materialize(_build_journey_transitions(sessions, orders))
    transition_counts = materialize(
        transitions.groupBy("state", "target").agg(
            count("*").alias("weight"), F.sum("converts").alias("gain")
        )
    )
    session_counts = transition_counts.groupBy("state").agg(
        F.sum("weight").alias("sessions")
    )
    expected_values = materialize(
        expected_visits_and_rewards(transition_counts, sources_per_task)
    )

    # A chain fitted to complete journeys reproduces their totals: the expected sessions of each
    # source and the expected conversions per journey equal the observed averages.
    lost_conversions = safe_divide("sessions", "visits") * col("gain")
    removal_effect = clamp(
        safe_divide(lost_conversions, transition_counts.agg(F.sum("gain")).scalar()),
        0.0,
        1.0,
    )
    source_effects = session_counts.join(expected_values, "state").withColumn(
        "removal_effect", removal_effect
    )
    journey_counts = transitions.groupBy("state").agg(
        count_distinct("user_id", "journey").alias("journeys")
    )
    return journey_counts.join(source_effects, "state").select(
        col("state").alias("traffic_source"),
        "journeys",
        "removal_effect",
        safe_divide(
            "removal_effect", source_effects.agg(F.sum("removal_effect")).scalar()
        ).alias("share"),
    )


def _build_journey_transitions(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per session with its journey, source (`state`) and next source (`target`)."""
    valid_sessions = sessions.filter(
        all_not_null("user_id", "session_start", "traffic_source")
    )
    conversion_flag = (col("orders") > 0).cast("int")
    return with_window_measures(
        with_order_count(valid_sessions, orders).withColumn(
            "converts", conversion_flag
        ),
        ["user_id"],
        ["session_start", "session_id"],
        {"journey": sum_before("converts"), "next_source": following("traffic_source")},
    ).select(
        "user_id",
        "journey",
        "converts",
        col("traffic_source").alias("state"),
        when(col("converts") == 0, col("next_source")).alias("target"),
    )
