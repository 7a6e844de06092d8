"""Top-k, first and last rows per group, without shuffling the whole group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def top_k(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `position`.

    For `k` up to 1,000, Spark applies the limit within each input partition before it shuffles.
    """
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by` with nulls first."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first."""
    return _select_row_per_key(df, keys, order_by, max_by)
