"""Helpers for splitting rows into sequential batches and pruning stored rows by key range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, percentile_approx, when

from tillscope.functions.labels import any_of

# Batch sizes are equal to within a relative error of about 1 / accuracy.
_PERCENTILE_ACCURACY = 100

_NUM_KEY_RANGES = 32


def compute_batch_limits(
    df: DataFrame, position: Column | str, num_batches: int
) -> list[int]:
    """Return ascending, inclusive upper bounds on an integer `position`, ending at its exact max."""
    fractions = [n / num_batches for n in range(1, num_batches + 1)]
    quantiles = percentile_approx(
        position, fractions, _PERCENTILE_ACCURACY * num_batches
    )
    approx_limits, max_position = df.agg(quantiles, F.max(position)).first()
    if max_position is None:
        return []
    return sorted(
        {max_position, *(limit for limit in approx_limits[:-1] if limit < max_position)}
    )


def batch_number(
    position: Column, limits: Sequence[int], start_index: int = 0
) -> Column:
    """Return the index of the first limit that is >= `position`, using binary search."""
    mid = len(limits) // 2
    if not mid:
        return lit(start_index)
    left = batch_number(position, limits[:mid], start_index)
    right = batch_number(position, limits[mid:], start_index + mid)
    return when(position <= limits[mid - 1], left).otherwise(right)


def key_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate from a few ranges that cover every value of an integer `key` in the batch.

    Unlike a join, the predicate is pushed down to the stored table's Parquet scan, which skips files
    and pages outside the ranges. When ids increase over time, this prunes most of the table's history.
    """
    value = col(key).cast("double")
    min_key, max_key = batch.agg(F.min(value), F.max(value)).first()
    if min_key is None:
        return lit(False)
    bucket = floor((value - min_key) / (max_key - min_key + 1) * _NUM_KEY_RANGES)
    ranges = (
        batch.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return any_of(col(key).between(start, end) for _, start, end in ranges)
