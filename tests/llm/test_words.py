"""Tests for the splitting, slicing and caching helpers that limit Python worker overhead."""

from __future__ import annotations

import pyarrow as pa

from tillscope.llm.tasks import iter_text_slices
from tillscope.llm.words import WordCache, EncodedTexts


def test_splits_words_on_ascii_whitespace_only():
    encoded = EncodedTexts.split(
        pa.array(["skipped", " a\x0bb\u00a0c a ", "", "\n"])[1:]
    )
    assert [encoded.vocabulary[code].decode() for code in encoded.codes] == [
        "a",
        "b\u00a0c",
        "a",
    ]
    assert encoded.lengths.tolist() == [3, 0, 0]


def test_slices_are_bounded_and_preserve_all_texts():
    texts = pa.array(["x" * 500_000] * 10 + [None, "y" * 9_000_000, ""])
    chunks = [texts[text_slice] for text_slice in iter_text_slices(texts)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 5


def test_full_cache_retains_earliest_entries(monkeypatch):
    monkeypatch.setattr(WordCache, "_MAX_BYTES", 2000)
    cache_misses = []

    def compute_lengths(words: list[bytes]) -> list[int]:
        cache_misses.extend(words)
        return [len(word) for word in words]

    cache = WordCache(compute_lengths)
    words = [b"w" * n for n in range(20)]
    assert cache(words) == cache(words) == list(range(20))
    assert cache_misses.count(words[0]) == 1 and cache_misses.count(words[-1]) == 2
