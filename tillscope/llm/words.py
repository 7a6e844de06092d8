"""Dictionary encoding of text batches as a vocabulary and an array of indices.

Words repeat, so each distinct word is processed once in Python and the rest is vectorised in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class EncodedTexts:
    """A dictionary-encoded batch of texts.

    Text i consists of `vocabulary[code]` for each code in `codes[offsets[i]:offsets[i + 1]]`.
    """

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedTexts:
        """Encode a flat array of words, given the offset of each text's first word."""
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(vocabulary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedTexts:
        """Split texts on ASCII whitespace and encode the non-empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        return cls.of(
            tokens.values.filter(non_empty),
            lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word occurrence, stable across processes."""
        return np.fromiter(map(xxh3_64_intdigest, self.vocabulary), np.uint64)[
            self.codes
        ]


class WordCache:
    """A memory-bounded cache of per-word function results.

    Frequent words tend to appear early, so a full cache evicts its most recently added half.
    """

    _MAX_BYTES = 112 << 20
    _ENTRY_BYTES = 180

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known: dict[bytes, object] = {}
        self._bytes = 0

    def __call__(self, words: list[bytes]) -> list:
        """Return the value for each of the distinct `words`, computing any cache misses."""
        if self._bytes > self._MAX_BYTES:
            while self._bytes > self._MAX_BYTES // 2:
                self._bytes -= len(self._known.popitem()[0]) + self._ENTRY_BYTES
        values = list(map(self._known.get, words))
        missing_indices = [index for index, value in enumerate(values) if value is None]
        missing_words = [words[index] for index in missing_indices]
        for index, value in zip(missing_indices, self._compute(missing_words)):
            values[index] = self._known[words[index]] = value
        self._bytes += sum(map(len, missing_words)) + self._ENTRY_BYTES * len(
            missing_words
        )
        return values
