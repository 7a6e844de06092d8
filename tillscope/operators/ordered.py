"""Window functions over skewed groups that may be too large for one task.

A plain window sends each group to a single task, so a shared login or a crawler stalls the job.
`with_window_measures` returns the same results, but splits large groups into consecutive slices:

1. Sample a bounded number of rows by hash as cut points. Large groups get many and small ones none.
2. Evaluate the window within each slice.
3. Aggregate each slice of a split group to one row, then evaluate the same window over those rows
   to get the contribution of the preceding and following slices.

Cut points affect only load balancing, never the result. They depend only on row contents, so they
are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.numbers import zero_if_null
from tillscope.operators.joins import join_null_safe
from tillscope.operators.ranking import top_k
from tillscope.sources.folders import materialize

SLICE_ROWS_SETTING = "spark.tillscope.sliceRows"
_DEFAULT_SLICE_ROWS = 8192

# There are at most 256 * 1,000 cut points, which bounds both broadcasts; on larger inputs the
# slices grow instead. A binary search over the cut points finds a row's slice in 18 steps.
_CUT_SHARDS = 256
_CUTS_PER_SHARD = 1000
_BINARY_SEARCH_STEPS = (_CUT_SHARDS * _CUTS_PER_SHARD).bit_length()

# A group with fewer sampled cut points than this is too small to need splitting.
_MIN_CUTS = 3


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged across slices."""

    column: str
    over: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    stitch: Callable[[Column, Column], Column]


def sum_before(column: str) -> WindowMeasure:
    """Build a measure that sums `column` over the group's preceding rows, defaulting to zero."""
    return WindowMeasure(
        column,
        over=lambda name, window: F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarize=lambda value, _: F.sum(value),
        stitch=lambda in_slice, prior_slices: zero_if_null(in_slice)
        + zero_if_null(prior_slices),
    )


def group_total(column: str) -> WindowMeasure:
    """Build a measure that sums `column` over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        column,
        over=lambda name, window: F.sum(name).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summarize=lambda value, _: F.sum(value),
        stitch=lambda in_slice, all_slices: coalesce(all_slices, in_slice),
    )


def previous(column: str) -> WindowMeasure:
    """Build a measure for the previous non-null value of `column` in the group."""
    return WindowMeasure(
        column,
        over=lambda name, window: expr(f"lag(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        stitch=coalesce,
    )


def following(column: str) -> WindowMeasure:
    """Build a measure for the next non-null value of `column` in the group."""
    return WindowMeasure(
        column,
        over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
        summarize=lambda value, sort_key: min_by(
            value, when(value.isNotNull(), sort_key)
        ),
        stitch=coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per measure, computed per group of `keys` sorted ascending by `order_by`.

    `order_by` must be unique within each group, so deduplicate first. Null keys form their own
    groups. The result is partitioned by the keys and an added `slice` column, which increases with
    the sort order in split groups and is null in unsplit groups.

    The cut points are computed eagerly, in a pass over only the key and ordering columns.
    """
    within_slice = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    window_exprs = {
        name: m.over(m.column, within_slice) for name, m in measures.items()
    }
    cut_points = materialize(_compute_cut_points(df, keys, order_by))
    if cut_points.isEmpty():
        unsplit_exprs = {
            name: m.stitch(window_exprs[name], lit(None))
            for name, m in measures.items()
        }
        return df.withColumn("slice", lit(None).cast("int")).withColumns(unsplit_exprs)

    cut_points = broadcast(cut_points)
    sort_key = struct(*order_by)
    summaries = (
        _with_slice(join_null_safe(df, cut_points, keys), sort_key)
        .groupBy(*keys, "slice")
        .agg(
            *[
                m.summarize(col(m.column), sort_key).alias(name)
                for name, m in measures.items()
            ]
        )
    )
    across_slices = Window.partitionBy(*keys).orderBy("slice")
    cross_slice_df = summaries.select(
        *keys,
        "slice",
        *[
            m.over(name, across_slices).alias(f"_outside_{name}")
            for name, m in measures.items()
        ],
    )

    in_slice_df = _with_slice(
        join_null_safe(df, cut_points, keys, "left"), sort_key
    ).withColumns(window_exprs)
    merged_exprs = {
        name: m.stitch(col(name), col(f"_outside_{name}"))
        for name, m in measures.items()
    }
    return (
        join_null_safe(in_slice_df, broadcast(cross_slice_df), [*keys, "slice"], "left")
        .withColumns(merged_exprs)
        .drop(*[f"_outside_{name}" for name in measures])
    )


def _compute_cut_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return one row per large group, with a sorted array of its cut points."""
    slice_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
    )
    row_hash = shiftrightunsigned(xxhash64(*keys, *order_by), 2)
    hashed = df.select(
        *keys, struct(*order_by).alias("_place"), row_hash.alias("_draw")
    )
    candidates = hashed.filter(col("_draw") < 2**62 // slice_rows)
    shard = col("_draw").bitwiseAND(_CUT_SHARDS - 1)
    return (
        top_k(candidates, [shard], ["_draw", *keys, "_place"], _CUTS_PER_SHARD)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .filter(size("_cuts") >= _MIN_CUTS)
    )


def _with_slice(df: DataFrame, sort_key: Column) -> DataFrame:
    """Replace `_cuts` with `slice`, the number of cut points at or before the row's sort key.

    The binary search is unrolled because a lambda would disable codegen and copy the array per row.
    """
    df = df.withColumns(
        {"_place": sort_key, "slice": when(col("_cuts").isNotNull(), 0)}
    )
    for step in reversed(range(_BINARY_SEARCH_STEPS)):
        condition = f"try_element_at(_cuts, slice + {2**step}) <= _place"
        df = df.withColumn("slice", expr(f"slice + if({condition}, {2**step}, 0)"))
    # The explode stops filters on `slice` from being pushed down and inlined at every search step.
    return df.drop("_cuts", "_place").withColumn("slice", explode(array("slice")))
