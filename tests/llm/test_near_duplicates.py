"""Tests that MinHash clusters and the underlying connected components match brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    replace_random_words,
    random_text,
    union_find_components,
    with_conflicting_columns,
    words,
)
from tillscope.llm import buckets, queries
from tillscope.llm.buckets import cluster_similar_nodes
from tillscope.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tillscope.llm.staging import BROADCAST_KEYS_SETTING
from tillscope.llm.stars import star_components


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert_job_matches_sql(spark, queries.near_duplicates, sample_dir)


def test_chains_and_near_misses_match_brute_force(spark, corpus, settings):
    base_text = random_text(1, 150)
    long_text = random_text(2, 20_000)
    chain_words = words(3, 500)
    variants = [
        replace_random_words(base_text, 1 + n % 8, seed=100 + n) for n in range(300)
    ]
    chain = [" ".join(chain_words[start : start + 102]) for start in range(0, 400, 8)]
    texts = [
        *variants,
        base_text,
        *chain,
        long_text,
        replace_random_words(long_text, 99, 4),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
    ]
    Random(0).shuffle(texts)
    with settings({BROADCAST_KEYS_SETTING: "0"}):
        folder = corpus(documents=enumerate(texts, start=-5))
        assert_job_matches_sql(spark, queries.near_duplicates, folder)


def test_pages_sharing_a_template_are_pruned_before_pairing(table, monkeypatch):
    template = random_text(0, 150)
    candidate_counts = []
    original_across_groups = buckets._across_groups
    texts = [f"{template} {random_text(n, 25)}" for n in range(1, 2001)]
    texts.append(f"{texts[7]} again")

    def spy(unresolved_df, prefilter):
        candidate_counts.append(unresolved_df.agg(F.sum("outsiders")).first()[0] or 0)
        return original_across_groups(unresolved_df, prefilter)

    monkeypatch.setattr(buckets, "_across_groups", spy)
    result_df = find_near_duplicates(table("documents", enumerate(texts)))
    assert collect_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == [(2000, 7)]
    assert candidate_counts[0] < len(texts)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_handled(table):
    words_a, words_b = words(1, 104), words(2, 104)
    rows = [
        (1, words_a),
        (2, words_a[:84]),
        (3, words_b),
        (4, words_b[:83]),
        (None, words_a),
    ]
    rows += [(2, words_a[:84]), (4, words_a)]
    docs_df = table(
        "documents", [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
    )
    assert_rows_equal(
        find_near_duplicates(docs_df),
        [
            (1, 100, 1, True),
            (2, 80, 1, False),
            (2, 80, 1, False),
            (3, 100, 3, True),
            (4, 79, 4, True),
            (4, 100, 1, False),
            (None, 100, None, True),
        ],
    )


def test_keeps_one_row_per_cluster(table):
    text = random_text(1, 200)
    expected = [
        (1, text),
        (3, None),
        (4, None),
        (5, ""),
        (None, text),
        (6, random_text(2, 200)),
    ]
    docs_df = table(
        "documents",
        [
            *expected,
            (1, text),
            (2, replace_random_words(text, 1, 9)),
            (7, text.upper()),
        ],
    )
    docs_df = with_conflicting_columns(docs_df)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_band_collision_rate_matches_theoretical_probability():
    minhash = MinHash(shingle_words=1)
    collision_rates = []
    for seed in range(200):
        tokens = words(seed, 100)
        texts = pa.array([" ".join(tokens[:90]), " ".join(tokens[10:])])
        collision_rates.append(
            np.equal(*minhash.sketch(texts).field("buckets").to_pylist()).mean()
        )
    assert abs(np.mean(collision_rates) - 0.8**minhash.band_rows) < 0.02


def test_star_components_match_union_find_on_paths_hubs_and_random_edges(spark):
    random = Random(0)
    path = random.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((400, leaf) for leaf in range(100, 400)), (5, 5)]
    edges += [tuple(random.choices(range(500, 800), k=2)) for _ in range(150)]
    expected = union_find_components(range(800), edges)
    components_df = star_components(
        spark.createDataFrame([*edges, (1, None)], "high long, low long")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_hot_bucket_preserves_edges_when_its_leader_matches_no_other_node(spark):
    random = Random(0)
    values = dict(enumerate([*(random.randrange(900) for _ in range(400)), -100]))
    nodes_df = spark.createDataFrame(values.items(), "node long, text long").select(
        "*", array(lit(1)).alias("buckets"), col("text").alias("sketch")
    )
    components_df = cluster_similar_nodes(
        nodes_df,
        lambda df: df,
        lambda a, b: F.abs(a - b) < 5,
        lambda a, b: F.abs(a - b) < 2,
    )
    edges = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) < 2
    ]
    assert {n: n for n in values} | dict(
        collect_rows(components_df)
    ) == union_find_components(values, edges)
