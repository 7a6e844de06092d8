"""Partition sizing that keeps task size constant as the input grows.

Spark sizes tasks by compressed bytes and caps the number of shuffle partitions. Narrow rows
compress so well that one task can hold millions of groups, in several hash tables and sorts at
once. These helpers run the same plan in more, smaller tasks, preserving partial aggregation before
each shuffle and the splitting of skewed keys. The caller's session config is never modified.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources.folders import materialize

TASK_BYTES_SETTING = "spark.tillscope.taskBytes"
_DEFAULT_TASK_BYTES = 16 << 20

# Above this many tasks per stage, the overhead of tiny shuffle blocks outweighs the benefit.
_MAX_TASKS = 10_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def task_count(df: DataFrame) -> int:
    """Return a shuffle partition count for the input size of `df`, at least the session's own."""
    num_partitions = min(_input_bytes(df) // _task_bytes(df.sparkSession), _MAX_TASKS)
    return max(
        num_partitions, int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )


def read_in_small_tasks(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return `read(spark)` with small input splits.

    A scan keeps the split size of the session that created it.
    """
    df = read(spark)
    session = _create_small_task_session(df)
    return df if session is None else _move_to_session(read(session), spark)


def with_small_tasks(df: DataFrame) -> DataFrame:
    """Move `df` to a small-task session for writing if its input is too large for one task."""
    session = _create_small_task_session(df)
    return df if session is None else _move_to_session(df, session)


def materialize_in_small_tasks(df: DataFrame) -> DataFrame:
    """Materialize `df` in small tasks if its input is large; return it in the caller's session."""
    resized = with_small_tasks(df)
    return (
        df if resized is df else _move_to_session(materialize(resized), df.sparkSession)
    )


def _create_small_task_session(df: DataFrame) -> SparkSession | None:
    """Return a new session with the caller's config and smaller tasks, or None if one task fits."""
    spark = df.sparkSession
    total_bytes = _input_bytes(df)
    bytes_per_task = max(_task_bytes(spark), total_bytes // _MAX_TASKS)
    if total_bytes <= bytes_per_task:
        return None
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, max_bytes in (
        ("spark.sql.files.maxPartitionBytes", bytes_per_task),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", bytes_per_task // 2),
    ):
        session.conf.set(
            key,
            min(max_bytes, parse_bytes(spark.conf.get(key, None) or str(max_bytes))),
        )
    session.conf.set(_SHUFFLE_PARTITIONS_SETTING, task_count(df))
    return session


def _task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def _input_bytes(df: DataFrame) -> int:
    """Return the total size of the files `df` reads. Streams and databases count as zero."""
    if df.isStreaming:
        return 0
    unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < unknown_size)


def _move_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"tillscope_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
