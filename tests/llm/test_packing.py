"""Tests that sequence packing preserves all tokens, respects the length limit and leaves little padding."""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate, chain
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tillscope.llm.bins import best_fit_decreasing, refine_packing
from tillscope.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack, tokenize
from tillscope.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    sequence_packing,
)
from tillscope.llm.tokenizer_files import tokenizer_path


def get_sequence_lengths(packed_df) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


def test_pieces_match_reference_tokenizer_and_pack_efficiently(
    spark, corpus, sample_dir
):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, "the " * 2047, "the " * 2048, random_text(1, 20_000)]
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, piece_index, start, len(piece), crc32(piece.tobytes()))
            )

    packed_df = sequence_packing(spark, corpus(documents=enumerate(texts)))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    seq_lengths = get_sequence_lengths(packed_df)
    assert (
        max(seq_lengths) <= 2048
        and len(seq_lengths) <= 1.005 * sum(seq_lengths) / 2048 + 1
    )


@pytest.mark.parametrize(
    "name, by_word", [(PACKING_TOKENIZER, True), (COUNTING_TOKENIZER, False)]
)
def test_documents_round_trip_through_assembled_sequences(table, name, by_word):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *(random_text(n, n) for n in range(25))]))
    pieces_df = tokenize(
        table("documents", texts.items()), tokenizer_path(name), 128, 7, by_word
    )
    recovered = {}
    for _, token_ids, doc_ids, offsets in collect_rows(
        assemble_sequences(pack(pieces_df, 128, pool_size=16))
    ):
        pieces = np.split(np.frombuffer(token_ids, TOKEN_ID_DTYPE), offsets[1:])
        recovered |= {doc_id: piece.tolist() for doc_id, piece in zip(doc_ids, pieces)}
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert recovered == {
        n: [*tokenizer.encode(text or "").ids, 7] for n, text in texts.items()
    }


def test_duplicate_rows_are_distributed_across_pools(table):
    docs_df = with_conflicting_columns(
        table("documents", [(None, "a b c")] * 200 + [(1, None)] * 2)
    )
    pieces_df = tokenize(docs_df, tokenizer_path(PACKING_TOKENIZER), 16, 0)
    packed_df = pack(with_conflicting_columns(pieces_df), 16, pool_size=20)
    assert sum(get_sequence_lengths(packed_df)) == 802
    assert len({row.sequence_id >> 32 for row in packed_df.collect()}) >= 5


@pytest.mark.parametrize(
    "lengths", [[16] * 400, Random(0).choices(range(1, 60), k=400)]
)
def test_merges_underfilled_sequences_across_pools(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_df = pack(pieces_df, 128, pool_size=40)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), rows)
    seq_lengths = get_sequence_lengths(packed_df)
    assert max(seq_lengths) <= 128 and len(seq_lengths) == -(-sum(lengths) // 128)


def test_refine_packing_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, refine_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_refine_packing_reduces_optimality_gap_on_triplet_instance():
    rng = Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(300)]
    initial_bins = best_fit_decreasing(
        chain.from_iterable((a, b, 1000 - a - b) for a, b in pairs), 1000
    )
    assert len(initial_bins) > 330 and len(refine_packing(initial_bins, 1000)) <= 315


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_refine_packing_preserves_items_and_never_decreases_sum_of_squared_loads(
    lengths,
):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = refine_packing(initial_bins, 30)
    assert sorted(chain.from_iterable(bins)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    assert sum(sum(items) ** 2 for items in bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
