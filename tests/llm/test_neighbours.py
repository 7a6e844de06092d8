"""Tests that multi-index hashing is exact in Hamming space and has high nearest-neighbour recall."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import with_conflicting_columns
from tillscope.llm import queries
from tillscope.llm.multi_index import (
    BinaryQuantizer,
    MultiIndex,
    VectorShard,
    hamming_distance,
)
from tillscope.llm.neighbours import nearest_neighbours


def exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> set[int]:
    scores = vectors @ vectors[query_id]
    scores[query_id] = -np.inf
    return set(np.argsort(-scores)[:k])


def compute_recall(result_df, vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Validate ranks and scores, then return the mean recall@k."""
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result_df)):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id])
    assert all(
        len(neighbours[q]) == k and neighbours[q] == sorted(neighbours[q])
        for q in query_ids
    )
    hits = [
        len({n for _, n in neighbours[q]} & exact_neighbours(vectors, q, k))
        for q in query_ids
    ]
    return np.mean(hits) / k


def test_recall_on_sample_embeddings(spark, large_dir):
    embeddings = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    result_df = queries.nearest_neighbours(spark, large_dir)
    assert compute_recall(result_df, vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_merges_top_k_across_shards_and_blocks(table):
    vectors = (
        np.random.default_rng(0).normal(size=(600, 16)).astype(np.float32).astype(float)
    )
    df = table("embeddings", enumerate(vectors))
    result_df = nearest_neighbours(
        df, df.filter("vec_id < 40"), 5, shard_rows=150, block_rows=15
    )
    assert compute_recall(result_df, vectors, range(40), 5) >= 0.95


def test_breaks_ties_by_id_and_skips_invalid_vectors(table):
    rows = [(n, [1, 0]) for n in (9, 3, 3, 0)] + [
        (5, [-2, 1]),
        (6, [1, 0, 0]),
        (None, [1, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1]]
    df = with_conflicting_columns(
        table("embeddings", rows + list(enumerate(invalid_vectors, 10)))
    )
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id > 9"))
    assert_rows_equal(result_df, [(0, 1, 3, 1.0), (0, 2, 9, 1.0), (0, 3, 5, -2.0)])


@pytest.mark.parametrize("dimension", [2, 8, 64, 300])
@pytest.mark.parametrize("shape", ["clusters", "unequal norms", "off centre"])
def test_recall_across_distributions_and_dimensions(shape, dimension):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(3000, dimension))
    vectors = {
        "clusters": np.repeat(noise[:250], 12, axis=0) + 0.2 * noise,
        "unequal norms": noise * rng.lognormal(size=(3000, 1)),
        "off centre": noise + 3,
    }[shape]
    shard = VectorShard(
        np.arange(3000), vectors, BinaryQuantizer.fit(vectors[::3], 128, 20, 0.95)
    )
    hits = [
        len(
            set(shard.search(query_id, vectors[query_id], 20)[0])
            & exact_neighbours(vectors, query_id, 20)
        )
        for query_id in range(0, 3000, 100)
    ]
    assert np.mean(hits) >= 0.93 * 20


def test_probe_retrieves_all_codes_within_radius_with_few_false_positives():
    rng = np.random.default_rng(0)
    bits = rng.random((4000, 128)) < np.linspace(0, 0.5, 4000)[:, None] ** 0.5
    codes = np.packbits(bits, axis=1).view(np.uint64)
    index = MultiIndex(codes)
    distances = hamming_distance(codes, codes[0])
    retrieved = set()
    for radius in range(129):
        retrieved.update(index.probe(codes[0], radius - 1, radius))
        assert set(np.flatnonzero(distances <= radius)) <= retrieved
        assert radius > 16 or len(retrieved) < 1000
    assert sorted(retrieved) == list(range(4000))
