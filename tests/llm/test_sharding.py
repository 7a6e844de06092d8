"""Tests that sharding balances row counts, stratifies by source and preserves all rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tillscope.llm.queries import mixture_shards
from tillscope.llm.sharding import with_shards, write_shards

SOURCES = ["web"] * 1500 + ["books"] * 400 + ["code"] * 70 + [None] * 33
ROWS = [(n, f"text {n}", None, source) for n, source in enumerate(SOURCES)]


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]


def test_shards_are_stratified_by_source(spark, corpus):
    result_df = mixture_shards(spark, corpus(documents=[*ROWS, (-1, "é"), (-2, None)]))
    assert "Python" not in get_physical_plan(result_df)
    rows = result_df.orderBy("doc_id").collect()
    assert [row[:4] for row in rows[:2]] == [
        (-2, 8, 0, "rows"),
        (-1, 10, 235179326, "rows"),
    ]
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 24)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(row.source for row in rows).items():
        assert all(abs(counts[shard, source] - total / 24) < 2 for shard in range(24))


def test_assignment_depends_on_seed_but_not_partitioning(table, settings):
    def get_assignments(df, seed: int) -> list[tuple]:
        return sorted(
            collect_rows(with_shards(df, 5, seed).select("doc_id", "shard", "slot"))
        )

    docs_df = table("documents", ROWS)
    baseline = get_assignments(docs_df, seed=1)
    with settings({"spark.sql.shuffle.partitions": "3"}):
        assert get_assignments(docs_df.repartition(7), seed=1) == baseline
    assert len(set(get_assignments(docs_df, seed=2)) & set(baseline)) < 20


def test_duplicate_and_null_rows_get_distinct_slots(table):
    rows = [(1, "a")] * 3 + [(1, "b"), (None, "c"), (None, None)]
    docs_df = with_conflicting_columns(table("documents", rows))
    sharded_df = with_shards(docs_df, 4)
    assert sharded_df.columns == docs_df.columns
    actual = collect_rows(sharded_df.select("doc_id", "text", "shard", "slot"))
    assert_rows_equal([row[:2] for row in actual], rows)
    assert_balanced_and_contiguous([row[2:] for row in actual], 4)


def test_writes_partitions_sorted_by_slot(spark, table, tmp_path):
    output_dir = tmp_path / "shards"
    write_shards(
        with_shards(table("documents", ROWS), 2), str(output_dir), rows_per_file=600
    )
    assert_rows_equal(
        spark.read.parquet(str(output_dir)).select("doc_id", "text"),
        [r[:2] for r in ROWS],
    )
    partition_df = spark.read.parquet(str(output_dir / "shard=1" / "part=1"))
    assert [row.slot for row in partition_df.collect()] == list(range(600, 1001))


def test_rejects_zero_shards(table):
    with pytest.raises(ValueError):
        with_shards(table("documents", []), 0)
