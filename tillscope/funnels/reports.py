"""Funnel reports: overall, per segment, per experiment arm, and with subtotals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_set,
    count,
    element_at,
    grouping,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tillscope.domain import ADD, PURCHASE, VIEW
from tillscope.functions.clock import date_of
from tillscope.functions.labels import all_not_null, any_of, is_true
from tillscope.functions.numbers import safe_divide, sum_where
from tillscope.funnels.stages import (
    Stages,
    basic_stages,
    count_sessions,
    event_flags,
    aggregate_stage_flags,
    gated_stages,
    stage_flag_aggs,
    rollup_flag_aggs,
    count_sessions_per_stage,
    with_step_rates,
)
from tillscope.operators.joins import union_all
from tillscope.operators.sizing import materialize_in_small_tasks
from tillscope.preparation.events import has_event_type, with_user_and_product

# Maps each cube dimension to the flag column indicating whether a row is grouped by it.
CUBE_DIMENSIONS = {
    "state": "by_state",
    "acquisition_channel": "by_channel",
    "product_type": "by_type",
}

_FUNNEL_UNIT_KEYS = ["session_id", "user_id", "product_id"]


def _filter_funnel_events(events: DataFrame, stages: Stages) -> DataFrame:
    return events.filter(all_not_null("session_id") & any_of(stages.values()))


def compute_funnel_counts(events: DataFrame, stages: Stages | None = None) -> DataFrame:
    """Return a single row with each stage's session count (default: view, add and purchase)."""
    stages = stages or basic_stages()
    return count_sessions_per_stage(
        _filter_funnel_events(events.withColumns(event_flags()), stages), stages
    )


def funnel_report(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the gated funnel's six counts and five rates for known users and products.

    `group_cols` lists user or product columns. A segment appears if it has an event of any type.
    A session is counted in every segment it has events in, so segment counts are not additive.
    """
    if not group_cols:
        events = _filter_funnel_events(events, event_flags())
    enriched = with_user_and_product(
        aggregate_stage_flags(events, *_FUNNEL_UNIT_KEYS), users, products
    )
    return with_step_rates(
        count_sessions_per_stage(enriched, gated_stages(), group_cols)
    )


def dropoff(
    events: DataFrame, event_types: Sequence[str] = (VIEW, ADD, PURCHASE)
) -> DataFrame:
    """Return conversion and drop-off rates per stage; `is_largest` flags the largest drop-off."""
    counts = compute_funnel_counts(
        events, {f"stage_{n}": has_event_type(t) for n, t in enumerate(event_types)}
    )
    stage_cols = counts.columns
    step_rates = array(
        lit(None),
        *[safe_divide(curr, prev) for prev, curr in zip(stage_cols, stage_cols[1:])],
    )
    dropoff_rates = transform(step_rates, lambda rate: 1 - rate)
    stage_order = col("index") + 1
    return counts.select(
        "*", posexplode(array(*stage_cols)).alias("index", "sessions")
    ).select(
        element_at(lit(list(event_types)), stage_order).alias("stage"),
        stage_order.alias("stage_order"),
        "sessions",
        safe_divide("sessions", stage_cols[0]).alias("share_of_first"),
        element_at(step_rates, stage_order).alias("step_rate"),
        element_at(dropoff_rates, stage_order).alias("dropoff"),
        is_true(
            array_position(dropoff_rates, array_max(dropoff_rates)) == stage_order
        ).alias("is_largest"),
    )


def build_funnel_cube(
    events: DataFrame,
    users: DataFrame,
    products: DataFrame,
    dimensions: Mapping[str, str] = CUBE_DIMENSIONS,
) -> DataFrame:
    """Build the basic funnel for every subset of dimensions, counting each session once per row.

    Each session is reduced to its set of cube cells, which is bounded by the cube's size. Most
    sessions share their set with others, so the grouping sets expand only one representative
    session per distinct set, weighted by its session count.
    """
    stages = basic_stages()
    dim_cols = list(dimensions)
    flag_cols = list(dimensions.values())
    cell = struct(
        *dim_cols, *[condition.alias(name) for name, condition in stages.items()]
    )
    representative_cols = ["example", "sessions"]
    grouping_sets = [
        [*representative_cols, *subset]
        for size in range(len(dim_cols) + 1)
        for subset in combinations(dim_cols, size)
    ]
    grouping_flags = [
        (grouping(column) == 0).alias(flag) for column, flag in dimensions.items()
    ]
    representatives = (
        with_user_and_product(
            aggregate_stage_flags(events, *_FUNNEL_UNIT_KEYS), users, products
        )
        .groupBy("session_id")
        .agg(sort_array(collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(
            F.min("session_id").alias("example"), count("session_id").alias("sessions")
        )
        .select(*representative_cols, inline("cells"))
        .groupingSets(grouping_sets, *representative_cols, *dim_cols)
        .agg(*grouping_flags, *rollup_flag_aggs(stages))
    )
    grand_total = events.sparkSession.range(1).select(
        *[lit(False).alias(f) for f in flag_cols]
    )
    return materialize_in_small_tasks(
        union_all([representatives, grand_total])
        .groupBy(*flag_cols, *dim_cols)
        .agg(*[sum_where(col(stage), "sessions").alias(stage) for stage in stages])
    )


def compute_funnel_by_arm(
    assignments: DataFrame, events: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the gated funnel per arm from events on or after each user's assignment date."""
    stages = gated_stages()
    arm_keys = ["experiment_name", "variant"]
    event_date = date_of("event_timestamp").alias("event_date")
    session_flags = (
        aggregate_stage_flags(
            _filter_funnel_events(events, event_flags()), *_FUNNEL_UNIT_KEYS, event_date
        )
        .join(products, "product_id")
        .join(assignments, "user_id")
        .filter(col("event_date") >= col("assignment_date"))
        .groupBy(*arm_keys, "session_id")
        .agg(*stage_flag_aggs(stages))
    )
    counts = count_sessions(
        union_all([session_flags, assignments.select(*arm_keys)]), stages, arm_keys
    )
    return with_step_rates(counts, ["add_rate", "ffl_rate", "purchase_rate"])
