"""Tests that token counts match the reference `tokenizers` library."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)
from tillscope.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, token_counts
from tillscope.llm.token_counts import count_symbols, with_token_counts
from tillscope.llm.tokenizer_files import tokenizer_path


def test_counts_match_reference_tokenizer(spark, corpus, sample_dir):
    rng = Random(0)
    fragments = [*"  \n\n\t'.,!1aeZsté  —漢🙂", "'ll", "the", "<|endoftext|>", "<|"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        random_text(1, 20_000),
        " the" * 1024,
        " the" * 1025,
    ]

    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    expected = []
    for doc_id, text in enumerate(text or "" for text in texts):
        count = len(tokenizer.encode(text, add_special_tokens=False))
        expected.append((doc_id, len(text.encode()), count, count > 1024))
    assert [row[3] for row in expected[-2:]] == [False, True]
    assert_rows_equal(token_counts(spark, corpus(documents=enumerate(texts))), expected)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_symbols("abc", {("a", "b"): 1, ("b", "c"): 0, ("ab", "c"): 2}) == 2
    assert count_symbols("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_symbols("", {}) == 0


def test_preserves_rows_without_shuffle(table):
    docs_df = with_conflicting_columns(
        table("documents", [(1, "a b"), (1, "a b"), (None, None)])
    )
    result_df = with_token_counts(docs_df, tokenizer_path(COUNTING_TOKENIZER))
    assert result_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        result_df
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_tokens"), [(1, 2), (1, 2), (None, 0)]
    )


def test_rejects_unsupported_tokenizer(table):
    with pytest.raises(ValueError, match="byte-level"):
        with_token_counts(table("documents", []), tokenizer_path(PACKING_TOKENIZER))
