"""Funnel metrics that depend on event order and the time between events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_if, lit, when

from tillscope.domain import ADD, FFL_SUBMITTED, PURCHASE, STAGE_FLAGS, VIEW
from tillscope.functions.clock import seconds_between
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import as_double, weighted_mean
from tillscope.funnels.stages import stage_flag_aggs
from tillscope.operators.ordered import (
    with_window_measures,
    following,
    group_total,
    previous,
    sum_before,
)
from tillscope.preparation.events import has_event_type

# The timed steps, as (from, to) event types.
TIMED_STEPS = {
    "view_to_add": (VIEW, ADD),
    "add_to_ffl": (ADD, FFL_SUBMITTED),
    "ffl_to_purchase": (FFL_SUBMITTED, PURCHASE),
    "add_to_purchase": (ADD, PURCHASE),
}


def compute_ordered_funnel(
    events: DataFrame, conversion_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count users per product who viewed, added and purchased in order within `conversion_window`.

    The shortest sequence containing an add runs from the last view before it to the first
    purchase after it, so only that sequence needs to be checked for each add.
    """
    event_time = col("event_timestamp")
    partition_keys = ["product_id", "user_id"]
    event_sequence = [VIEW, ADD, PURCHASE]
    funnel_events = (
        events.filter(
            has_event_type(*event_sequence)
            & all_not_null(*partition_keys, "event_timestamp")
        )
        .select(*partition_keys, event_time, "event_type")
        .distinct()
        .withColumns(
            {
                "stage": array_position(lit(event_sequence), col("event_type")),
                "viewed_at": when(has_event_type(VIEW), event_time),
                "bought_at": when(has_event_type(PURCHASE), event_time),
            }
        )
    )
    measures = {
        "last_view": previous("viewed_at"),
        "next_purchase": following("bought_at"),
    }

    def converts_within_window(end_time: Column) -> Column:
        return has_event_type(ADD) & (
            end_time - col("last_view") <= lit(conversion_window)
        )

    stages = {
        "viewers": has_event_type(VIEW),
        "adders": converts_within_window(event_time),
        "buyers": converts_within_window(col("next_purchase")),
    }
    return (
        with_window_measures(
            funnel_events, partition_keys, ["event_timestamp", "stage"], measures
        )
        .groupBy(*partition_keys)
        .agg(*stage_flag_aggs(stages))
        .groupBy("product_id")
        .agg(*[count_if(name).alias(name) for name in stages])
        .filter(col("viewers") > 0)
    )


def compute_step_times(events: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration in seconds per product type and step.

    Percentiles are derived from cumulative counts over distinct durations, because Spark's exact
    `percentile` would hold all of a group's durations in one task.
    """
    pair_keys = ["session_id", "product_id"]
    group_cols = ["product_type", "step"]
    event_types = STAGE_FLAGS.values()
    event_time = col("event_timestamp")
    first_times = [
        F.min(when(has_event_type(t), event_time)).alias(t) for t in event_types
    ]
    duration_cols = [
        as_double(seconds_between(*bounds)).alias(step)
        for step, bounds in TIMED_STEPS.items()
    ]
    duration_counts = (
        events.filter(
            has_event_type(*event_types) & all_not_null(*pair_keys, "event_timestamp")
        )
        .groupBy(*pair_keys)
        .agg(*first_times)
        .select("product_id", *duration_cols)
        .unpivot("product_id", None, "step", "seconds")
        .filter(col("seconds") >= 0)
        .join(products, "product_id")
        .groupBy(*group_cols, "seconds")
        .count()
    )
    measures = {"shorter": sum_before("count"), "total": group_total("count")}

    def percentile(percent: int) -> Column:
        reaches_percentile = (col("shorter") + col("count")) * 100 >= col(
            "total"
        ) * percent
        return F.min(when(reaches_percentile, col("seconds")))

    return (
        with_window_measures(duration_counts, group_cols, ["seconds"], measures)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("pairs"),
            weighted_mean("seconds", "count").alias("mean_seconds"),
            percentile(50).alias("median_seconds"),
            percentile(90).alias("p90_seconds"),
        )
    )
