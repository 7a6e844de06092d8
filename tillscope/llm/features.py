"""Sparse text vectorisation using feature hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa

from tillscope.llm.tasks import to_list_array, per_worker
from tillscope.llm.words import (
    WordCache,
    EncodedTexts,
    lengths_to_offsets,
    concat_ranges,
)

NUM_FEATURES = 1 << 20
SPARSE_VECTOR_TYPE = "struct<indices: array<int>, values: array<float>>"


@dataclass(frozen=True)
class CsrMatrix:
    """A sparse matrix whose row i is `offsets[i]:offsets[i + 1]` of `indices` and `values`."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> CsrMatrix:
        """Build a matrix from an Arrow column of type `SPARSE_VECTOR_TYPE`."""
        indices, values = vectors.flatten()
        offsets = lengths_to_offsets(indices.value_lengths().to_numpy())
        return cls(indices.flatten().to_numpy(), values.flatten().to_numpy(), offsets)

    def to_arrow(self) -> pa.StructArray:
        """Convert the matrix to an Arrow column of type `SPARSE_VECTOR_TYPE`."""
        arrays = self.indices.astype(np.int32), self.values.astype(np.float32)
        return pa.StructArray.from_arrays(
            [to_list_array(array, self.offsets) for array in arrays],
            ["indices", "values"],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        nonempty = np.flatnonzero(np.diff(self.offsets))
        sums = np.zeros(len(self.offsets) - 1)
        sums[nonempty] = np.add.reduceat(
            weights[self.indices] * self.values, self.offsets[nonempty]
        )
        return sums

    def weighted_sum(self, row_weights: np.ndarray, n_cols: int) -> np.ndarray:
        """Return the sum of the rows, weighted by `row_weights`."""
        weights = np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(
            self.indices, np.multiply(weights, self.values, out=weights), n_cols
        )


@dataclass(frozen=True)
class TextFeatures:
    """A hashing vectoriser that defines a model's input features.

    `of_word` returns the feature names for one word. `of_text` returns, for each context-dependent
    feature, the number of matching words per text. A feature's value is the square root of its
    count divided by the text's word count, so long and short texts are on the same scale.
    """

    of_word: Callable[[str], Iterable[str]]
    of_text: Callable[[EncodedTexts], dict[str, np.ndarray]] | None = None

    def __call__(self, texts: pa.Array) -> CsrMatrix:
        words = EncodedTexts.split(texts)
        packed_hashes = per_worker(_create_feature_cache, self.of_word)(
            words.vocabulary
        )
        feature_ids = np.frombuffer(b"".join(packed_hashes), np.uint32) % NUM_FEATURES
        sizes = np.fromiter(map(len, packed_hashes), np.int64) // feature_ids.itemsize

        features_per_word = sizes[words.codes]
        indices = feature_ids[
            concat_ranges(lengths_to_offsets(sizes)[words.codes], features_per_word)
        ]
        flat_indices = [
            np.repeat(words.owners * NUM_FEATURES, features_per_word) + indices
        ]
        for name, counts in self.of_text(words).items() if self.of_text else ():
            index = crc32(name.encode()) % NUM_FEATURES
            flat_indices.append(
                np.repeat(np.arange(len(texts)) * NUM_FEATURES + index, counts)
            )

        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        rows, indices = np.divmod(flat_indices, NUM_FEATURES)
        frequencies = counts / np.maximum(words.lengths, 1)[rows]
        return CsrMatrix(
            indices, np.sqrt(frequencies), np.searchsorted(rows, range(len(texts) + 1))
        )


def _create_feature_cache(of_word: Callable[[str], Iterable[str]]) -> WordCache:
    def hash_features(word: bytes) -> bytes:
        hashes = [
            crc32(feature.encode())
            for feature in of_word(word.decode(errors="replace"))
        ]
        return pack(f"{len(hashes)}I", *hashes)

    return WordCache(lambda words: map(hash_features, words))
