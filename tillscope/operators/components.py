"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillscope.operators.joins import lookup_join
from tillscope.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each `node` that has an edge (`a`, `b`) to another node.

    The label is one of the component's nodes. At each level, every node merges into its leader:
    the member of its neighbourhood with the lowest hash. The graph shrinks by a constant factor in
    expectation, so the number of levels is logarithmic regardless of its diameter. Neighbours are
    aggregated and never collected into lists, so a hub costs no more than its edges.
    """
    levels = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        # Reuse each seed for two levels so that all of a hub's leaves merge into it at the second.
        leaders = materialize(_elect_leaders(edges, seed=len(levels) // 2))
        levels.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_leader(
                _replace_with_leader(edges, "a", leaders), "b", leaders
            )
        )

    labels = levels.pop() if levels else _elect_leaders(edges, seed=0)
    for leaders in reversed(levels):
        labels = _replace_with_leader(leaders, "component", labels)
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(edges.filter(col("a") != col("b")).select(*endpoints).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("candidate")
        )
        .groupBy("node")
        .agg(min_by("candidate", hash_node("candidate")).alias("component"))
    )


def _replace_with_leader(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the node in `column` with its leader, if it has one."""
    mapping = leaders.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    joined = lookup_join(df, mapping, [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
