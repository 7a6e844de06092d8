"""Bayesian A/B testing: a treatment's posterior probability to beat control and expected loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    when,
)

from tillscope.domain import CONTROL, TREATMENT_ARMS
from tillscope.experiments.outcomes import in_arm, with_bought_flag
from tillscope.functions.distributions import beta_cdf
from tillscope.functions.numbers import clamp, weighted_mean

# Numerical integration grid: number of points, and half-width in standard deviations.
_GRID_POINTS = 256
_GRID_RADIUS_STDDEVS = 10


def compute_chance_to_beat_control(
    assignments: DataFrame,
    orders: DataFrame,
    treatments: Sequence[str] = TREATMENT_ARMS,
) -> DataFrame:
    """Compare each treatment arm's buyer rate with control's, under uniform priors."""
    arm_counts = (
        with_bought_flag(assignments.filter(in_arm(CONTROL, *treatments)), orders)
        .groupBy("experiment_name", "variant")
        .agg(count("*").alias("users"), count_if("bought").alias("buyers"))
    )
    experiment_window = Window.partitionBy("experiment_name")
    control_columns = {
        f"control_{name}": F.max(when(in_arm(CONTROL), col(name))).over(
            experiment_window
        )
        for name in ("users", "buyers")
    }
    has_control = col("control_users").isNotNull()
    return with_posterior(
        arm_counts.withColumns(control_columns).filter(
            in_arm(*treatments) & has_control
        )
    )


def with_posterior(counts: DataFrame) -> DataFrame:
    """Add `chance` and `expected_loss` to distinct rows of both arms' `users` and `buyers`.

    Uses numerical integration rather than sampling. The narrower beta posterior is discretised on
    a grid, and the wider one, which is smooth at that scale, is evaluated with its exact CDF.
    """
    treatment = _beta_posterior("buyers", "users")
    control = _beta_posterior("control_buyers", "control_users")
    treatment_is_narrower = treatment["deviation"] <= control["deviation"]
    narrow = col("narrow")
    wide = col("wide")
    x = col("x")
    grid_min = greatest(
        narrow["mean"] - _GRID_RADIUS_STDDEVS * narrow["deviation"], lit(0.0)
    )
    grid_max = least(
        narrow["mean"] + _GRID_RADIUS_STDDEVS * narrow["deviation"], lit(1.0)
    )
    grid = (
        counts.withColumns(
            {
                "arm_is_narrow": treatment_is_narrower,
                "mean_gap": control["mean"] - treatment["mean"],
                "narrow": when(treatment_is_narrower, treatment).otherwise(control),
                "wide": when(treatment_is_narrower, control).otherwise(treatment),
            }
        )
        .withColumn("point", explode(sequence(lit(1), lit(_GRID_POINTS))))
        .withColumn(
            "x", grid_min + (grid_max - grid_min) * (col("point") - 0.5) / _GRID_POINTS
        )
        .withColumns(
            {
                "density": _relative_density(narrow, x),
                "wide_below": beta_cdf(x, wide["a"], wide["b"]),
                "wide_mass_below": wide["mean"] * beta_cdf(x, wide["a"] + 1, wide["b"]),
            }
        )
    )
    expected_gain = x * col("wide_below") - col("wide_mass_below")
    integrals = grid.groupBy(*counts.columns, "arm_is_narrow", "mean_gap").agg(
        weighted_mean("wide_below", "density").alias("narrow_wins"),
        weighted_mean(expected_gain, "density").alias("narrow_lead"),
    )
    win_probability = col("narrow_wins")
    expected_gain = col("narrow_lead")
    chance = when(col("arm_is_narrow"), win_probability).otherwise(1 - win_probability)
    loss = when(col("arm_is_narrow"), expected_gain + col("mean_gap")).otherwise(
        expected_gain
    )
    return integrals.select(
        *counts.columns,
        clamp(chance, 0.0, 1.0).alias("chance"),
        clamp(loss, 0.0, 1.0).alias("expected_loss"),
    )


def _beta_posterior(buyers_col: str, users_col: str) -> Column:
    a = col(buyers_col) + 1.0
    b = col(users_col) - col(buyers_col) + 1.0
    stddev = sqrt(a * b / (a + b + 1)) / (a + b)
    return struct(
        a.alias("a"),
        b.alias("b"),
        (a / (a + b)).alias("mean"),
        stddev.alias("deviation"),
    )


def _relative_density(beta: Column, x: Column) -> Column:
    """Return the density at `x` relative to that at the mean, avoiding overflow at any count."""
    return exp(
        (beta["a"] - 1) * log(x / beta["mean"])
        + (beta["b"] - 1) * log((1 - x) / (1 - beta["mean"]))
    )
