"""Helpers for staging and joining intermediate results in multi-step jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    shiftrightunsigned,
    xxhash64,
)

from tillscope.sources.folders import materialize

BROADCAST_KEYS_SETTING = "spark.tillscope.broadcastKeys"
_DEFAULT_BROADCAST_KEYS = 500_000


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared directory and release its upstream shuffle files."""
    staged_df = materialize(df)
    release_shuffle_files(df.sparkSession)
    return staged_df


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark deletes the shuffle files of completed steps.

    Spark deletes shuffle files only after their plan has been garbage collected, which can take
    half an hour. Without an explicit GC, a job would need disk space for all of its steps at once.
    """
    spark._jvm.System.gc()


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a generator so that Spark cannot re-evaluate it in filters and lambdas."""
    return explode(array(expr))


def broadcast_if_small(
    keys_df: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Broadcast a staged table of fixed-width keys if its row count is within the threshold.

    If the keys were aggregated into arrays, pass the table from before aggregation as `counted`.
    """
    threshold = keys_df.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)
    )
    num_keys = (keys_df if counted is None else counted).count()
    return broadcast(keys_df) if num_keys <= int(threshold) else keys_df


def hash_sample(df: DataFrame, key_col: str, sample_size: int, among: int) -> DataFrame:
    """Return up to `sample_size` distinct rows with the lowest hash of `key_col`.

    `among` is the approximate population size. It is used to filter out most rows before the
    shuffle, since each partition would otherwise send `sample_size` candidates.
    """
    unit_hash = shiftrightunsigned(xxhash64(key_col), 11) / float(2**53)
    return (
        df.filter(unit_hash * among < 2 * sample_size + 100)
        .distinct()
        .orderBy(unit_hash)
        .limit(sample_size)
    )
