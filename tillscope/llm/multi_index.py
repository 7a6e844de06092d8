"""Binary quantization of vectors and Hamming search within a single shard.

Codes are the sign bits after a rotation learned by iterative quantization (Gong and Lazebnik, 2011).
Multi-index hashing (Norouzi, Punjani and Fleet, 2012) splits each code into m substrings and
indexes each. If two codes are at most m * s + a bits apart, one of the first a + 1 substrings is
within s bits or one of the others within s - 1. Probing to those radii retrieves every such code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np

SUBSTRING_BITS = 16
_NUM_SUBSTRING_KEYS = 1 << SUBSTRING_BITS
_ROTATION_ITERATIONS = 15
_CALIBRATION_QUERIES = 200


@dataclass(frozen=True, eq=False)
class BinaryQuantizer:
    """Encodes vectors as binary codes using a learned `rotation`.

    `slack` is the margin added to the search radius, in standard deviations.
    """

    rotation: np.ndarray
    slack: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, bits: int, k: int, recall: float, seed: int = 0
    ) -> BinaryQuantizer:
        """Learn the rotation and calibrate `slack` to the target `recall` at k."""
        unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        rotation = _orthogonalize(
            np.random.default_rng(seed).normal(size=(sample.shape[1], bits))
        )
        for _ in range(_ROTATION_ITERATIONS):
            rotation = _orthogonalize(
                unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
            )

        query_indices = np.arange(min(len(sample), _CALIBRATION_QUERIES))
        cosines = unit_vectors[query_indices] @ unit_vectors.T
        nearest = np.argsort(-cosines, axis=1)[:, : k + 1]
        codes = cls(rotation, 0).encode(sample)
        mean, stddev = _hamming_mean_and_stddev(
            np.take_along_axis(cosines, nearest, axis=1), bits
        )
        z_scores = (
            hamming_distance(codes[nearest], codes[query_indices, None]) - mean
        ) / stddev
        return cls(
            rotation, max(np.quantile(z_scores, recall), NormalDist().inv_cdf(recall))
        )

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of 64-bit words."""
        return np.packbits(vectors @ self.rotation > 0, axis=1).view(np.uint64)

    def radius(self, cosine: float) -> float:
        """Return the Hamming radius covering nearly all vectors with similarity >= `cosine`."""
        mean, stddev = _hamming_mean_and_stddev(cosine, self.rotation.shape[1])
        return mean + self.slack * stddev


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Count the bits that differ between codes."""
    word_indices = range(a.shape[-1])
    return sum(
        np.bitwise_count(a[..., n] ^ b[..., n]).astype(np.int16) for n in word_indices
    )


class MultiIndex:
    """An index with one hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray):
        substrings = codes.view(np.uint16)
        self.tables = substrings.shape[1]
        self._table_starts = np.arange(self.tables) * _NUM_SUBSTRING_KEYS
        keys = (substrings + self._table_starts).ravel()
        self._rows = np.argsort(keys, kind="stable") // self.tables
        self._counts = np.bincount(
            keys, minlength=self.tables * _NUM_SUBSTRING_KEYS
        ).astype(np.int32)
        self._ends = np.cumsum(self._counts, dtype=np.int32)
        self._filled = self._counts > 0

    def probe(self, code: np.ndarray, probed_radius: int, radius: int) -> np.ndarray:
        """Return the rows found by expanding `probed_radius` to `radius`, including duplicates."""
        query_keys = code.view(np.uint16) + self._table_starts
        probe_keys = []
        for step in range(probed_radius + 1, radius + 1):
            distance, table = divmod(step, self.tables)
            probe_keys.append(query_keys[table] ^ _bit_flip_masks(distance))
        keys = np.concatenate(probe_keys)
        keys = keys.compress(self._filled.take(keys))
        counts = self._counts.take(keys)
        offsets = np.repeat(self._ends.take(keys) - np.cumsum(counts), counts)
        return self._rows.take(offsets + np.arange(len(offsets)))


class VectorShard:
    """A shard of vectors small enough for one task, indexed for inner product search."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, quantizer: BinaryQuantizer
    ):
        self._ids = ids
        self._vectors = vectors
        self._coder = quantizer
        self._codes = quantizer.encode(vectors)
        self._index = MultiIndex(self._codes)
        norms = np.linalg.norm(vectors, axis=1)
        self._norm_range = np.array([norms.min(), norms.max()])

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top k matches found, excluding `query_id`.

        The radius starts unbounded and shrinks to what a vector would need to beat the current
        k-th best score. Probing stops at that radius, so close neighbours end the search early.
        """
        code = self._coder.encode(query[None])[0]
        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        seen = np.zeros(len(self._ids), bool)
        probed_radius = -1
        radius = 64 * len(code)
        while probed_radius < radius:
            prev_seen = seen.copy()
            next_radius = min(probed_radius + self._index.tables, radius)
            seen[self._index.probe(code, probed_radius, next_radius)] = True
            rows = np.flatnonzero(seen ^ prev_seen)
            probed_radius = next_radius
            rows = rows.compress(
                hamming_distance(self._codes.take(rows, axis=0), code) <= radius
            )
            rows = rows[self._ids[rows] != query_id]
            top_ids = np.concatenate([top_ids, self._ids[rows]])
            # Unlike a matrix product, einsum scores equal vectors equally at any row position.
            products = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query)
            scores = np.concatenate([scores, products])
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_ids = top_ids[scores >= kth_score]
                scores = scores[scores >= kth_score]
                cosines = kth_score / (np.linalg.norm(query) * self._norm_range)
                radius = min(radius, int(self._coder.radius(cosines.min())))
        order = np.lexsort((top_ids, -scores))[:k]
        return top_ids[order], scores[order]


def _orthogonalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows or columns, whichever are fewer."""
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _hamming_mean_and_stddev(
    cosine: np.ndarray | float, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of the Hamming distance at a cosine similarity."""
    flip_prob = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    return bits * flip_prob, np.sqrt(bits * flip_prob * (1 - flip_prob) + 1)


@cache
def _bit_flip_masks(distance: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(_NUM_SUBSTRING_KEYS)) == distance)
