"""Tests that winnowing finds every benchmark window with no false positives."""

from __future__ import annotations

from random import Random

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tillscope.llm.decontamination import (
    BROADCAST_THRESHOLD_BYTES,
    measure_contamination,
    decontaminate,
)
from tillscope.llm.queries import benchmark_contamination

BENCHMARK_WORDS = words(1, 20)
BENCHMARK_WINDOW = " ".join(BENCHMARK_WORDS[3:16])


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    assert_job_matches_sql(spark, benchmark_contamination, sample_dir)


def test_tied_hashes_and_short_items_match_brute_force(spark, corpus):
    random = Random(0)

    def repetitive_text(count: int) -> str:
        return " ".join(random.choices(["a", "B", "é"], [12, 4, 1], k=count))

    items = [repetitive_text(count) for count in (6, 9, 12, 13, 14, 30, 30)] + [
        "é é",
        *EDGE_CASE_TEXTS,
    ]
    texts = [repetitive_text(count) for count in range(120)] + [
        "a " * 300,
        *EDGE_CASE_TEXTS,
        *items,
    ]
    folder = corpus(documents=enumerate(texts), benchmark=enumerate(items))
    assert_job_matches_sql(spark, benchmark_contamination, folder)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_reports_spans_and_applies_contamination_threshold(table, broadcast_bytes):
    docs = [
        (1, f"{random_text(2, 247)} {BENCHMARK_WINDOW.upper()}"),
        (2, f"{random_text(2, 248)} {BENCHMARK_WINDOW}"),
        (3, " ".join(BENCHMARK_WORDS[:12])),
        (4, f"{'-'.join(BENCHMARK_WORDS)} gap {BENCHMARK_WINDOW}"),
        (4, "same id, other text"),
        (None, BENCHMARK_WINDOW),
        (5, f"{random_text(3, 100_000)} {BENCHMARK_WINDOW}"),
    ]
    benchmark_df = table(
        "benchmark",
        [(7, " ".join(BENCHMARK_WORDS))] * 2 + [(None, BENCHMARK_WINDOW), (8, None)],
    )
    result_df = measure_contamination(
        table("documents", docs), benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert "Python" not in get_physical_plan(result_df)

    def spans(*bounds):
        return [{"start": start, "end": end} for start, end in bounds]

    assert_rows_equal(
        result_df,
        [
            (1, 260, 13, spans((247, 260)), [7], True),
            (2, 261, 13, spans((248, 261)), [7], False),
            (3, 12, 0, [], [], False),
            (4, 34, 33, spans((0, 20), (21, 34)), [7], True),
            (4, 4, 0, [], [], False),
            (None, 13, 13, spans((0, 13)), [7], True),
            (5, 100_013, 13, spans((100_000, 100_013)), [7], False),
        ],
    )


def test_decontaminate_preserves_clean_rows(table):
    rows = [
        (1, BENCHMARK_WINDOW),
        (None, BENCHMARK_WINDOW),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(table("documents", rows))
    clean_df = decontaminate(
        docs_df, with_conflicting_columns(table("benchmark", [(1, BENCHMARK_WINDOW)]))
    )
    assert clean_df.schema == docs_df.schema
    assert_rows_equal(clean_df.select("doc_id", "text"), rows[2:])


def test_empty_benchmark_has_no_matches(table):
    result_df = measure_contamination(
        table("documents", [(1, BENCHMARK_WINDOW)]), table("benchmark", [])
    )
    assert_rows_equal(result_df, [(1, 13, 0, [], [], False)])
