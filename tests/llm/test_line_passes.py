"""Tests that multi-pass line deduplication limits peak disk usage without skipping any bucket."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import random_text
from tillscope.llm import buckets, fuzzy_lines
from tillscope.llm.fuzzy_lines import SimHash
from tillscope.llm.line_grams import NUM_BANDS, build_ngram_sketches
from tillscope.operators.joins import union_all
from tillscope.sources.folders import Folder, materialize


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        [(n, random_text(n, 15)) for n in range(20)], "node long, text string"
    )


@pytest.mark.parametrize(
    "blocks, block_bits", [(6, 32), (9, 8), (3, 24), (2, 56), (2, 64)]
)
def test_simhash_pack_unpack_round_trip(lines, blocks, block_bits):
    simhash = SimHash(blocks=blocks, block_bits=block_bits)
    restored = simhash.unpacked(simhash.packed(col("sketch")))
    assert all(
        a == b
        for a, b in collect_rows(simhash.fingerprints(lines).select("sketch", restored))
    )


def test_large_corpus_processes_one_band_or_block_per_pass(lines):
    simhash = SimHash()
    hashed_df = materialize(
        simhash.fingerprints(lines).join(build_ngram_sketches(lines, 80), "node")
    )
    num_batches, num_passes = fuzzy_lines._plan_batches_and_passes(
        3_500_000, simhash.blocks
    )
    assert num_passes % num_batches == 0

    def get_pass_entries(pass_index: int, total_passes: int):
        entries_df = fuzzy_lines._explode_buckets(
            hashed_df, simhash.blocks, pass_index, total_passes
        )
        return entries_df.select(lit(pass_index).alias("pass"), "node", "bucket")

    multi_pass_rows = collect_rows(
        union_all(get_pass_entries(i, num_passes) for i in range(num_passes))
    )
    assert len({row[:2] for row in multi_pass_rows}) == lines.count() * (
        NUM_BANDS + simhash.blocks
    )
    assert_rows_equal(
        get_pass_entries(0, 1).drop("pass"), [row[1:] for row in multi_pass_rows]
    )


def test_per_pass_candidate_pairs_are_deleted_from_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillscope.sources.folders.shared_folder", lambda spark: str(tmp_path)
    )
    nodes_df = materialize(
        spark.range(12).coalesce(1).selectExpr("id AS node", "id AS sketch")
    )
    passes = [
        nodes_df.filter(col("node").between(n, n + 2)).withColumn(
            "bucket", col("node") * 0 + n
        )
        for n in range(10)
    ]
    scratch_dir = Folder(spark, f"{tmp_path}/tillscope")
    initial_count = len(scratch_dir.names())
    pairs_df = buckets._generate_candidate_pairs(passes, lambda a, b: a != b)
    assert_rows_equal(
        pairs_df, [(b, a) for a, b in combinations(range(12), 2) if b - a <= 2]
    )
    assert len(scratch_dir.names()) == initial_count + 1
