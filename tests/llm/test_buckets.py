"""Tests that bucket clustering matches all-pairs comparison, however a bucket is processed."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import collect_rows
from tests.llm.corpora import union_find_components
from tillscope.llm import buckets
from tillscope.sources.folders import materialize


def plausible(a, b):
    return F.abs(a - b) < 5


def similar(a, b):
    return F.abs(a - b) < 2


@pytest.fixture
def verified(monkeypatch) -> list[frozenset]:
    """Record every pair whose texts are compared."""
    original_filter = buckets._passing
    recorded_pairs = []

    def spy(pairs, values, predicate):
        if predicate is similar:
            recorded_pairs.extend(
                map(frozenset, collect_rows(pairs.select("high", "low")))
            )
        return original_filter(pairs, values, predicate)

    monkeypatch.setattr(buckets, "_passing", spy)
    return recorded_pairs


def test_passes_and_hot_buckets_preserve_edges_and_verify_pairs_at_most_once(
    spark, verified
):
    random = Random(0)
    values = {node: random.randrange(2000) for node in range(1200)}
    # Bucket 0 is hot. All others are small, and each node has one bucket in each pass.
    bucket_keys = {
        n: {0 if n < 600 else 2 * (n // 40), 2 * (n % 30) + 1} for n in values
    }
    rows = [(n, key, values[n]) for n in values for key in bucket_keys[n]]
    entries_df = materialize(
        spark.createDataFrame(rows, "node long, bucket long, sketch long")
    )
    batch_df = entries_df.drop("sketch")
    hot_buckets = {
        bucket for bucket, _ in collect_rows(buckets._find_hot_buckets(batch_df))
    }
    assert 0 in hot_buckets and len(hot_buckets) < 10

    components_df = buckets.cluster_similar_nodes(
        materialize(entries_df.drop("bucket").distinct()),
        lambda df: df.withColumnRenamed("sketch", "text"),
        plausible,
        similar,
        lots=[batch_df],
        passes=[entries_df.filter(col("bucket") % 2 == n) for n in range(2)],
    )
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) < 2
    ]
    edges = [(a, b) for a, b in similar_pairs if bucket_keys[a] & bucket_keys[b]]
    assert {n: n for n in values} | dict(
        collect_rows(components_df)
    ) == union_find_components(values, edges)
    assert len(verified) == len(set(verified)) > 0
