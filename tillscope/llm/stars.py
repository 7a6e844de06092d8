"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node, which is an aggregate. Adjacency lists are
never collected, and adaptive query execution handles join skew from high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillscope.operators.joins import lookup_join
from tillscope.sources.folders import materialize


def star_components(input_edges: DataFrame) -> DataFrame:
    """Compute the connected components of undirected `input_edges` (`high`, `low`) as star graphs.

    The output has the same columns: every node except its component's minimum appears once as
    `high`, with that minimum as `low`. Input edges may be in either direction. Self-loops,
    duplicates and nulls are ignored.
    """
    endpoints = greatest("high", "low").alias("high"), least("high", "low").alias("low")
    edges = materialize(
        input_edges.filter(col("high") != col("low")).select(*endpoints).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def with_component(
    df: DataFrame, star_edges: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum node in the connected component of each row's `node_col`."""
    components_df = star_edges.select(
        col("high").alias(node_col), col("low").alias(output_col)
    )
    return lookup_join(df, components_df, [node_col]).withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    new_low = coalesce("smallest", "low").alias("low")
    return lookup_join(edges, min_neighbours, ["low"]).select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).count() == 0
