"""Tests that the prefix filter prunes unrelated lines before pairing, with no false negatives."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import union_find_components
from tillscope.llm import buckets
from tillscope.llm.fuzzy_lines import deduplicate_lines
from tillscope.llm.line_openings import may_be_similar, opening
from tillscope.sources.folders import materialize


@pytest.fixture
def compared(monkeypatch) -> list[tuple]:
    """Record every pair that is joined to its texts."""
    original_filter = buckets._passing
    recorded_pairs = []

    def spy(pairs, values, predicate):
        if "text" in values.columns:
            recorded_pairs.extend(collect_rows(pairs.select("high", "low")))
        return original_filter(pairs, values, predicate)

    monkeypatch.setattr(buckets, "_passing", spy)
    return recorded_pairs


@pytest.mark.parametrize("min_percent", [30, 80, 95, 100])
def test_prefix_filter_has_no_false_negatives(spark, min_percent):
    # Synthetic lines with roughly the maximum allowed edits, concentrated near the start.
    random, cases = Random(min_percent), []
    for size in [*range(1, 200), *range(1, 200), 1500, 4000]:
        alphabet = random.choice(["ab", "abcdefghijklm ", "éжß中𠀀𠀁a "])
        line = random.choices(alphabet, k=size)
        edited = list(line)
        for _ in range(size * (100 - min_percent) // 100 + random.randrange(2)):
            index = random.randrange(size // 3 + 1)
            num_deleted, num_inserted = random.choice([(0, 1), (1, 0), (1, 1)])
            edited[index : index + num_deleted] = "o" * num_inserted
        cases.append(("".join(line), "".join(edited) or "o"))
    sketches = [
        struct(
            length(text).alias("length"), opening(text, min_percent).alias("opening")
        )
        for text in map(col, "ab")
    ]
    is_similar = f"100 * levenshtein(a, b) <= {100 - min_percent} * greatest(length(a), length(b))"
    pairs_df = spark.createDataFrame(cases, "a string, b string").filter(is_similar)
    results = collect_rows(pairs_df.select(may_be_similar(*sketches, min_percent)))
    assert len(results) > 150 and set(results) == {(True,)}


def test_lines_sharing_only_a_suffix_are_not_compared_pairwise(table, compared):
    random = Random(0)

    def random_phrase(num_words: int) -> str:
        return " ".join(
            "".join(random.choices("abcdefghijklmno", k=6)) for _ in range(num_words)
        )

    shared_suffix = random_phrase(15)
    lines = [f"{random_phrase(15)} {shared_suffix}" for _ in range(400)]
    duplicates = [f"new {line}" for line in lines[:20]]
    deduped_df = deduplicate_lines(table("documents", enumerate(lines + duplicates)))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), enumerate(lines + [""] * len(duplicates))
    )
    assert len(compared) < 2 * len(lines)


def test_secondary_filter_preserves_edges_in_overlapping_hot_buckets(spark, compared):
    random = Random(0)
    values = {node: random.randrange(2000) for node in range(900)}
    bucket_keys = {node: set(random.sample(range(4), 2)) for node in values}
    rows = [(node, key, values[node]) for node in values for key in bucket_keys[node]]
    entries_df = materialize(
        spark.createDataFrame(rows, "node long, bucket long, sketch long")
    )
    assert buckets._find_hot_buckets(entries_df).count() == 4

    components_df = buckets.cluster_similar_nodes(
        materialize(entries_df.drop("bucket").distinct()),
        lambda df: df.withColumnRenamed("sketch", "text"),
        lambda a, b: F.abs(a - b) < 500,
        lambda a, b: F.abs(a - b) < 2,
        lots=[entries_df.drop("sketch")],
        passes=[entries_df],
        possible=lambda a, b: F.abs(a - b) < 3,
    )
    similar_pairs = [
        (a, b) for a, b in combinations(values, 2) if abs(values[a] - values[b]) < 2
    ]
    edges = [(a, b) for a, b in similar_pairs if bucket_keys[a] & bucket_keys[b]]
    assert {n: n for n in values} | dict(
        collect_rows(components_df)
    ) == union_find_components(values, edges)
    assert max(abs(values[a] - values[b]) for a, b in compared) == 2
