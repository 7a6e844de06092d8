"""Approximate nearest neighbour search by inner product, over any number of vectors and queries.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard by multi-index hashing and searches it for one block. The top matches from each
shard are then merged per query. Only the rotation is learned from a sample; every vector is indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from tillscope.llm.multi_index import BinaryQuantizer, VectorShard
from tillscope.llm.staging import hash_sample
from tillscope.operators.joins import repartition_for_fanout
from tillscope.sources.folders import materialize
from tillscope.sources.shipping import ship_library

_MATCH_SCHEMA = "query_id long, vec_id long, score double"

# Maximum number of vector elements in a shard, block or sample, regardless of dimension.
_MAX_VECTOR_ELEMENTS = 8_000_000


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    bits: int = 128,
    shard_rows: int = 32_768,
    block_rows: int = 4096,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate top k as `query_id`, `rank` (from 1), `vec_id` and `score`.

    Both inputs have an integer `vec_id` and an `embedding`; other columns are ignored. The score
    is the exact inner product in double precision, ties go to the smaller id, and a query never
    matches its own id. The search radius is calibrated for a recall of at least `recall`.

    Rows are skipped if their id or vector is null, or if the vector is zero, contains a null or
    non-finite element, or does not have the most common dimension. Duplicate ids are resolved by
    keeping the greatest vector. If either input is empty, the result is empty.
    """
    if k < 1 or bits < 64 or bits % 64 or not 0 < recall < 1:
        raise ValueError(
            "k must be positive, bits a multiple of 64 and recall between 0 and 1"
        )
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = materialize(_filter_valid_vectors(vectors))
    queries = materialize(_filter_valid_vectors(queries))
    length = size("embedding")
    most_common = (
        vectors.groupBy(length.alias("n")).count().orderBy(desc("count"), "n").first()
    )
    if most_common is None:
        return _top_k_matches(spark.createDataFrame([], _MATCH_SCHEMA), k)
    dimension, num_vectors = most_common
    vectors = vectors.filter(length == dimension)
    queries = queries.filter(length == dimension)

    max_rows = max(1, _MAX_VECTOR_ELEMENTS // dimension)
    sample = hash_sample(
        vectors, "vec_id", min(sample_rows, max_rows), among=num_vectors
    ).toArrow()
    quantizer = BinaryQuantizer.fit(_to_matrix(sample, dimension), bits, k, recall)
    num_shards = -(-num_vectors // min(shard_rows, max_rows))
    num_blocks = max(1, -(-queries.count() // min(block_rows, max_rows)))

    def search_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        batches = [_build_match_batch(0, np.zeros(0, np.int64), np.zeros(0))]
        if shard_table.num_rows:
            shard = VectorShard(
                shard_table["vec_id"].to_numpy(),
                _to_matrix(shard_table, dimension),
                quantizer,
            )
            for query_id, query in zip(
                query_table["vec_id"].to_numpy(), _to_matrix(query_table, dimension)
            ):
                batches.append(
                    _build_match_batch(query_id, *shard.search(query_id, query, k))
                )
        return pa.Table.from_batches(batches).combine_chunks()

    axis_sizes = {"shard": num_shards, "block": num_blocks}
    grouped_vectors = _group_by_tile(vectors, "shard", "block", axis_sizes)
    grouped_queries = _group_by_tile(queries, "block", "shard", axis_sizes)
    return _top_k_matches(
        grouped_vectors.cogroup(grouped_queries).applyInArrow(
            search_shard, _MATCH_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    squared_norm = aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)
    return (
        df.filter(
            col("vec_id").isNotNull()
            & (squared_norm > 0)
            & (squared_norm < float("inf"))
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _group_by_tile(
    df: DataFrame, hash_axis: str, fanout_axis: str, axis_sizes: dict[str, int]
) -> GroupedData:
    """Group rows by tile, hash-partitioning on `hash_axis` and replicating across `fanout_axis`."""
    df = df.withColumn(hash_axis, pmod(F.hash("vec_id"), lit(axis_sizes[hash_axis])))
    df = df.withColumn(
        fanout_axis, explode(sequence(lit(0), lit(axis_sizes[fanout_axis] - 1)))
    )
    return repartition_for_fanout(df, "shard", "block").groupBy("shard", "block")


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    elements = table["embedding"].combine_chunks().flatten().to_numpy()
    return elements.astype(np.float64).reshape(-1, dimension)


def _build_match_batch(
    query_id: int, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    query_ids = np.full(len(ids), query_id, np.int64)
    return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
