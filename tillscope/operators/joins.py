"""Join helpers for nullable and skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillscope.functions.labels import all_not_null

# In a stream-static join, narrow tables up to this many rows are broadcast; larger ones are salted.
_MAX_BROADCAST_ROWS = 2_000_000
_NUM_SALTS = 16


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on `keys` in a way that lets Spark split skewed keys of `facts` across tasks.

    Adaptive query execution (AQE) skips skew handling when a join shares its partitioning with an
    adjacent aggregation or join on the same key. A null-safe condition avoids this by partitioning
    on different expressions, and matches the same rows once null keys are removed from `lookup_df`.
    """
    return join_null_safe(facts, lookup_df.filter(all_not_null(*keys)), keys, how)


def salted_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    by: str,
    how: str = "left",
) -> DataFrame:
    """Run `lookup_join`, splitting skewed keys by salting with a hash of the fact column `by`.

    Each row of `lookup_df` is replicated only for the salts present in its matching fact rows.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = facts.withColumn("_salt", pmod(xxhash64(by), lit(num_salts)))
    replicas = lookup_join(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys, "inner"
    )
    return lookup_join(salted, replicas, [*keys, "_salt"], how).drop("_salt")


def join_to_stream(
    stream: DataFrame,
    static_df: DataFrame,
    key: str,
    broadcast_rows: int = _MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner-join a stream to a narrow static table, for stateful queries where AQE does not apply.

    The table is broadcast if it has at most `broadcast_rows` rows. Otherwise it is replicated over
    several salts, so that a skewed key in the stream is still spread across tasks.
    """
    if static_df.count() <= broadcast_rows:
        return stream.join(broadcast(static_df), key)
    replicas = static_df.withColumn("_salt", explode(lit(list(range(_NUM_SALTS)))))
    salted = stream.withColumn("_salt", spark_partition_id() % _NUM_SALTS)
    return salted.join(replicas, [key, "_salt"]).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_for_fanout(df: DataFrame, *by: str) -> DataFrame:
    """Repartition across all shuffle partitions before an operation that multiplies rows.

    AQE sizes partitions by bytes, so it would otherwise run the fan-out in only a few tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *by)
