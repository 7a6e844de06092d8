"""Funnel stage definitions and exact session counts per stage.

Each event, or group of events, has four boolean flags (`viewed`, `added`, etc.). A stage is a named
predicate on such a row. Stages are evaluated independently of event order and of earlier stages,
so a conversion rate between two stages can exceed 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if

from tillscope.domain import STAGE_FLAGS
from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import safe_divide
from tillscope.operators.sizing import materialize_in_small_tasks
from tillscope.preparation.events import has_event_type

Stages = Mapping[str, Column]

# Each step rate of the gated funnel, as (numerator, denominator).
STEP_RATES = {
    "add_rate": ("adds", "views"),
    "firearm_add_rate": ("firearm_adds", "views"),
    "ffl_rate": ("ffl", "firearm_adds"),
    "firearm_purchase_rate": ("firearm_purchases", "ffl"),
    "purchase_rate": ("purchases", "adds"),
}


def event_flags() -> Stages:
    """Return the flag expressions for a single event, based on its event type."""
    return {
        flag: has_event_type(event_type) for flag, event_type in STAGE_FLAGS.items()
    }


def basic_stages() -> Stages:
    """Return the view, add and purchase stages, which require only the event log."""
    return {"views": col("viewed"), "adds": col("added"), "purchases": col("purchased")}


def gated_stages() -> Stages:
    """Return the full funnel's stages, which also require the product's `requires_ffl` column."""
    requires_ffl = col("requires_ffl")
    return {
        "views": col("viewed"),
        "adds": col("added"),
        "firearm_adds": col("added") & requires_ffl,
        "ffl": col("ffl_submitted"),
        "firearm_purchases": col("purchased") & requires_ffl,
        "purchases": col("purchased"),
    }


def stage_flag_aggs(stages: Stages) -> list[Column]:
    """Return one aggregate per stage that is true if any event in the group matches it."""
    return [
        bool_or(is_true(condition)).alias(name) for name, condition in stages.items()
    ]


def rollup_flag_aggs(flag_cols: Iterable[str]) -> list[Column]:
    """Return aggregates that roll up flags from `stage_flag_aggs` to a coarser grain."""
    return stage_flag_aggs({name: col(name) for name in flag_cols})


def aggregate_stage_flags(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate events to one row per group with the flags `viewed`, `added`, etc.

    Pre-aggregating before a join keeps repeated and duplicate events out of the join's shuffle.
    """
    return events.groupBy(*group_cols).agg(*stage_flag_aggs(event_flags()))


def count_sessions(
    session_flags: DataFrame, stages: Iterable[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the sessions in each stage, given one row of flags per group and session."""
    has_session = all_not_null("session_id")
    count_aggs = [count_if(col(stage) & has_session).alias(stage) for stage in stages]
    return materialize_in_small_tasks(
        session_flags.groupBy(*group_cols).agg(*count_aggs)
    )


def count_sessions_per_stage(
    events: DataFrame, stages: Stages, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct sessions in each stage, grouped by `group_cols`.

    Multiple `count_distinct` calls would replicate every event once per stage. Pre-aggregating to
    session flags gives the same counts and reduces even a huge session to one row per input task.
    """
    return count_sessions(
        events.groupBy(*group_cols, "session_id").agg(*stage_flag_aggs(stages)),
        stages,
        group_cols,
    )


def with_step_rates(
    counts: DataFrame, rate_names: Iterable[str] = tuple(STEP_RATES)
) -> DataFrame:
    """Add step conversion rates to the gated funnel counts."""
    return counts.withColumns(
        {name: safe_divide(*STEP_RATES[name]) for name in rate_names}
    )
