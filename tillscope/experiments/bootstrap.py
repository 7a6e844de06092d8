"""Bootstrap confidence interval for relative lift, resampling users rather than sessions.

Users with the same session and order counts (a profile) are interchangeable, so resampling an arm
is a single multinomial draw over its profiles, regardless of the number of users. Sampling has two
stages so that no task needs all of an arm's profiles: every shard first derives the same per-shard
sample sizes from a shared seed, then draws its own sample from its local profiles.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    percentile,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillscope.experiments.outcomes import (
    CONTROL_CONVERSION,
    TREATMENT_CONVERSION,
    build_exposure_profiles,
    pivot_variants,
)
from tillscope.functions.inference import relative_lift
from tillscope.operators.joins import union_all

_ARM_KEYS = ["experiment_name", "variant"]
_ACTIVITY_COLUMNS = ["sessions", "orders"]
_OBSERVED_REPLICATE = 0


def compute_lift_interval(
    assignments: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    num_replicates: int = 4000,
    confidence: float = 0.95,
    num_shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Compute each experiment's `lift` in orders per session, with `ci_low` and `ci_high`."""
    profiles = build_exposure_profiles(assignments, sessions, orders)
    lifts = pivot_variants(
        _resample(profiles, num_replicates, num_shards, seed),
        ["experiment_name", "replicate"],
    ).withColumn("lift", relative_lift(TREATMENT_CONVERSION, CONTROL_CONVERSION))
    is_observed = col("replicate") == _OBSERVED_REPLICATE
    observed_lift = F.max(when(is_observed, col("lift")))
    tail_probability = (1 - confidence) / 2
    bounds = percentile(
        when(~is_observed, col("lift")), [tail_probability, 1 - tail_probability]
    )
    interval = when(observed_lift.isNotNull(), bounds)
    return (
        union_all([lifts, assignments.select("experiment_name").distinct()])
        .groupBy("experiment_name")
        .agg(
            observed_lift.alias("lift"),
            interval[0].alias("ci_low"),
            interval[1].alias("ci_high"),
        )
    )


def _resample(
    profiles: DataFrame, num_replicates: int, num_shards: int, seed: int
) -> DataFrame:
    """Return `sessions` and `orders` per shard and `replicate`. Replicate 0 is the observed data."""
    sharded = profiles.withColumn(
        "shard", pmod(xxhash64(*_ACTIVITY_COLUMNS), lit(num_shards))
    )
    shard_users = [
        F.sum(col("users") * (col("shard") == n).cast("int")) for n in range(num_shards)
    ]
    arm_metadata = sharded.groupBy(*_ARM_KEYS).agg(
        array(*shard_users).alias("shard_users"),
        shiftrightunsigned(xxhash64(*_ARM_KEYS, lit(seed)), 1).alias("arm_seed"),
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def resample_shard(key: tuple, shard_profiles: pd.DataFrame) -> pd.DataFrame:
        experiment, variant, arm_seed, shard = key
        shard_profiles = shard_profiles.sort_values(_ACTIVITY_COLUMNS)
        user_counts = shard_profiles["users"].to_numpy()
        activity = shard_profiles[_ACTIVITY_COLUMNS].to_numpy()
        shard_sizes = np.asarray(shard_profiles["shard_users"].iloc[0])

        arm_rng = np.random.default_rng(arm_seed)
        sample_sizes = arm_rng.multinomial(
            shard_sizes.sum(), shard_sizes / shard_sizes.sum(), num_replicates
        )[:, shard]
        shard_rng = np.random.default_rng([arm_seed, shard + 1])
        resampled = [
            shard_rng.multinomial(batch, user_counts / user_counts.sum()) @ activity
            for batch in np.array_split(sample_sizes, 64)
        ]
        totals = pd.DataFrame(
            np.vstack([user_counts @ activity, *resampled]), columns=_ACTIVITY_COLUMNS
        )
        return totals.assign(
            experiment_name=experiment, variant=variant, replicate=totals.index
        )

    schema = "experiment_name string, variant string, replicate long, sessions long, orders long"
    by_shard = sharded.join(arm_metadata, _ARM_KEYS).groupBy(
        *_ARM_KEYS, "arm_seed", "shard"
    )
    return by_shard.applyInPandas(resample_shard, schema)
