"""Approximate aggregations using fixed-size sketches, to avoid the large shuffles of exact ones."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
)

from tillscope.channels.acquisition import CHANNEL_COLUMN
from tillscope.domain import CHANNEL_BUDGET
from tillscope.functions.clock import date_of, month_start
from tillscope.functions.labels import all_not_null
from tillscope.funnels.stages import basic_stages, event_flags
from tillscope.preparation.events import with_user_and_product

# HyperLogLog with 2**15 registers and theta sketches with 2**16 entries have standard errors of
# about 0.6% and 0.4%. Both count small sets exactly.
_HLL_LG_CONFIG_K = 15
_THETA_LG_NOM_ENTRIES = 16

# Maximum rank error of approximate quantiles, as a fraction of the group's row count.
_RANK_ERROR = 1 / 2000

_SEGMENT_COLUMNS = ["state", "product_type"]


def daily_funnel_sketches(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Build an HLL sketch of each basic stage's sessions per date, state and product type."""
    valid_events = events.filter(all_not_null("session_id", "event_timestamp"))
    flagged_events = valid_events.withColumns(
        {"event_date": date_of("event_timestamp"), **event_flags()}
    )
    sketch_aggs = [
        hll_sketch_agg(when(in_stage, col("session_id")), _HLL_LG_CONFIG_K).alias(stage)
        for stage, in_stage in basic_stages().items()
    ]
    enriched_events = with_user_and_product(flagged_events, users, products)
    return enriched_events.groupBy("event_date", *_SEGMENT_COLUMNS).agg(*sketch_aggs)


def estimate_monthly_funnel(daily_sketches: DataFrame) -> DataFrame:
    """Estimate monthly sessions per stage and segment by merging `daily_funnel_sketches` output."""
    return daily_sketches.groupBy(
        month_start("event_date").alias("month"), *_SEGMENT_COLUMNS
    ).agg(
        *[
            hll_sketch_estimate(hll_union_agg(stage)).alias(stage)
            for stage in basic_stages()
        ]
    )


def estimate_rolling_users(
    events: DataFrame, users: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct active users per channel over rolling windows ending on each active date."""
    daily_sketches = (
        events.filter(all_not_null("event_timestamp"))
        .select("user_id", date_of("event_timestamp").alias("activity_date"))
        .distinct()
        .join(users, "user_id")
        .groupBy(CHANNEL_COLUMN, "activity_date")
        .agg(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    date_window = Window.partitionBy(CHANNEL_COLUMN).orderBy(unix_date("activity_date"))

    def estimate_active_users(days: int) -> Column:
        merged_sketch = hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"users_{days}d")

    return daily_sketches.select(
        CHANNEL_COLUMN, "activity_date", *map(estimate_active_users, window_days)
    )


def estimate_source_overlap(
    sessions: DataFrame, sources: Sequence[str] = tuple(CHANNEL_BUDGET)
) -> DataFrame:
    """Estimate the size of the user union and intersection for each pair of traffic sources."""
    sources = sorted(sources)
    source_col = col("traffic_source")
    source_sketches = sessions.filter(
        source_col.isin(*sources) & all_not_null("user_id")
    ).agg(
        *[
            theta_sketch_agg(
                when(source_col == name, col("user_id")), _THETA_LG_NOM_ENTRIES
            ).alias(f"s{i}")
            for i, name in enumerate(sources)
        ]
    )

    def estimate_pair_overlap(i: int, j: int) -> Column:
        union_size = theta_sketch_estimate(
            theta_union(f"s{i}", f"s{j}", _THETA_LG_NOM_ENTRIES)
        )
        intersection_size = theta_sketch_estimate(theta_intersection(f"s{i}", f"s{j}"))
        return struct(
            lit(sources[i]).alias("source_a"),
            lit(sources[j]).alias("source_b"),
            union_size.alias("users_either"),
            least(intersection_size, union_size).alias("users_both"),
        )

    overlap_structs = [
        estimate_pair_overlap(i, j) for i, j in combinations(range(len(sources)), 2)
    ]
    return source_sketches.select(inline(array(*overlap_structs)))


def estimate_order_quantiles(
    orders: DataFrame, users: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value quantiles per channel, for dealer-shipped and direct orders."""
    group_keys = [CHANNEL_COLUMN, "shipped_to_ffl"]
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("revenue", probabilities, int(1 / _RANK_ERROR))
    return (
        orders.filter(all_not_null("revenue"))
        .join(users, "user_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("orders"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = ("user_id", "session_id", "product_id"),
    min_share: float = 0.005,
) -> DataFrame:
    """Return the ids that account for at least `min_share` of the rows in each given column.

    The first pass finds a bounded candidate set with no false negatives. The second counts only
    those candidates, so neither pass shuffles more than a few hundred values per task.
    """
    frequent_items = df.freqItems(list(columns), 0.8 * min_share).first()
    candidate_cols = [
        when(
            col(name).isin([value for value in ids if value is not None]), col(name)
        ).alias(name)
        for name, ids in zip(columns, frequent_items)
    ]
    total_rows = F.sum("n_rows").over(Window.partitionBy("column_name"))
    return (
        df.select(*candidate_cols)
        .unpivot([], None, "column_name", "id")
        .groupBy("column_name", "id")
        .agg(count("*").alias("n_rows"))
        .withColumn("share", col("n_rows") / total_rows)
        .filter(all_not_null("id") & (col("share") >= min_share))
        .drop("share")
    )
