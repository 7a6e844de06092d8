"""Planned, observed and fitted stage conversion rates by product type and state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    lit,
    sequence,
    signum,
    sort_array,
    stack,
    struct,
    when,
)

from tillscope.domain import (
    ADD,
    OTHER_PLANNING_RATES,
    PLANNING_RATES,
    PURCHASE,
    RESTRICTED_FACTORS,
    RESTRICTED_STATES,
    VIEW,
)
from tillscope.functions.inference import Proportion, pooled_z
from tillscope.functions.labels import all_not_null, is_one_of, map_lookup
from tillscope.functions.numbers import safe_divide, sum_where
from tillscope.funnels.stages import aggregate_stage_flags
from tillscope.operators.sizing import materialize_in_small_tasks
from tillscope.preparation.events import has_event_type, with_user_and_product

# Bisection settings for the restricted-state factor, searched between exp(-64) and exp(64).
_LOG_FACTOR_BOUND = 64.0
_BISECTION_ITERATIONS = 60


def with_planned_rates(
    df: DataFrame,
    rates: Mapping[str, Sequence[float]] = PLANNING_RATES,
    default_rates: Sequence[float] = OTHER_PLANNING_RATES,
    restricted_states: Sequence[str] = RESTRICTED_STATES,
    restricted_factors: Sequence[float] = RESTRICTED_FACTORS,
) -> DataFrame:
    """Add `view_prob`, `add_prob` and `purchase_prob` based on `product_type` and `state`."""
    is_restricted = is_one_of("state", restricted_states)
    rate_cols = {}
    for stage_idx, name in enumerate(("view_prob", "add_prob", "purchase_prob")):
        rate_by_type = {
            product_type: values[stage_idx] for product_type, values in rates.items()
        }
        type_rate = map_lookup(col("product_type"), rate_by_type, "double")
        base_rate = coalesce(type_rate, lit(default_rates[stage_idx]))
        rate_cols[name] = when(
            is_restricted, base_rate * restricted_factors[stage_idx]
        ).otherwise(base_rate)
    return df.withColumns(rate_cols)


def score_sessions(
    events: DataFrame, sessions: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the planned rates for each distinct (session, product) pair in `events`.

    The state comes from the session's user, regardless of the event's `user_id`.
    """
    pair_keys = ["session_id", "product_id"]
    pairs = (
        events.select(*pair_keys)
        .distinct()
        .join(sessions, "session_id")
        .select(*pair_keys, "user_id")
    )
    enriched = with_user_and_product(pairs, users, products).select(
        *pair_keys, "product_type", "state"
    )
    return with_planned_rates(enriched).drop("product_type", "state")


def count_step_outcomes(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    restricted_states: Sequence[str] = RESTRICTED_STATES,
) -> DataFrame:
    """Count add and purchase `trials` and `successes` by product type and `restricted`.

    The unit of analysis is a (session, user, product) combination. Units with a view are trials
    for the add step; those that also have an add are trials for the purchase step.
    """
    unit_keys = ["session_id", "user_id", "product_id"]
    valid_events = events.filter(
        has_event_type(VIEW, ADD, PURCHASE) & all_not_null(*unit_keys)
    )
    viewed_units = aggregate_stage_flags(valid_events, *unit_keys).filter("viewed")
    steps = stack(
        lit(2), lit("add"), "views", "adds", lit("purchase"), "adds", "purchases"
    )
    return materialize_in_small_tasks(
        with_user_and_product(viewed_units, users, products)
        .groupBy(
            "product_type", is_one_of("state", restricted_states).alias("restricted")
        )
        .agg(
            count("*").alias("views"),
            count_if("added").alias("adds"),
            count_if(col("added") & col("purchased")).alias("purchases"),
        )
        .select(
            "product_type", "restricted", steps.alias("step", "trials", "successes")
        )
        .filter(col("trials") > 0)
    )


def _pivot_by_restriction(step_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Pivot trials and successes into `restricted_*` and `other_*` columns, one row per group."""
    segments = {"restricted": col("restricted"), "other": ~col("restricted")}
    return step_counts.groupBy(*group_cols).agg(
        *[
            sum_where(condition, count_col).alias(f"{segment}_{count_col}")
            for segment, condition in segments.items()
            for count_col in ("trials", "successes")
        ]
    )


def compute_restricted_state_friction(step_counts: DataFrame) -> DataFrame:
    """Compute each step's rate ratio of restricted to other states from `count_step_outcomes`."""
    restricted = Proportion("restricted_successes", "restricted_trials")
    other = Proportion("other_successes", "other_trials")
    return _pivot_by_restriction(step_counts, "product_type", "step").withColumns(
        {
            "rate_ratio": safe_divide(restricted.rate, other.rate),
            "z_stat": pooled_z(restricted, other),
        }
    )


def fit_rates(
    step_counts: DataFrame, classes: Sequence[str] = tuple(PLANNING_RATES)
) -> DataFrame:
    """Fit a base rate per product class and one restricted-state factor for each step.

    Takes the output of `count_step_outcomes`. The fit reproduces the observed successes for each
    class and for both restricted and other states. Given a factor, the class totals determine the
    base rates, so only the factor needs a numerical search.
    """
    product_class = when(is_one_of("product_type", classes), col("product_type"))
    cells = step_counts.groupBy(
        "step", product_class.otherwise("other").alias("product_class"), "restricted"
    ).agg(F.sum("trials").alias("trials"), F.sum("successes").alias("successes"))
    factors = (
        _pivot_by_restriction(cells, "step", "product_class")
        .groupBy("step")
        .agg(sort_array(collect_list(struct("*"))).alias("classes"))
        .select("step", _solve_restricted_factor(col("classes")).alias("factor"))
    )
    factor = when(col("restricted"), col("factor")).otherwise(1.0)
    class_window = Window.partitionBy("step", "product_class")
    base_rate = F.sum("successes").over(class_window) / F.sum(
        col("trials") * factor
    ).over(class_window)
    return (
        cells.join(factors, "step")
        .withColumn("fitted_rate", base_rate * factor)
        .drop("factor")
    )


def _solve_restricted_factor(class_counts: Column) -> Column:
    """Bisect for the factor at which fitted and observed successes agree in restricted states."""

    def total_residual(factor: Column) -> Column:
        def add_class_residual(acc: Column, counts: Column) -> Column:
            exposure = factor * counts["restricted_trials"]
            fitted_minus_observed = (
                counts["other_successes"] * exposure
                - counts["restricted_successes"].cast("double") * counts["other_trials"]
            ) / (exposure + counts["other_trials"])
            return acc + fitted_minus_observed

        return aggregate(class_counts, lit(0.0), add_class_residual)

    def bisect_step(log_factor: Column, n: Column) -> Column:
        return log_factor - signum(
            total_residual(exp(log_factor))
        ) * _LOG_FACTOR_BOUND / F.pow(2, n)

    return exp(
        aggregate(sequence(lit(1), lit(_BISECTION_ITERATIONS)), lit(0.0), bisect_step)
    )
