"""Near-duplicate detection using MinHash with LSH banding (Broder, 1997).

Each document is represented as a set of word shingles. Text is split on ASCII whitespace with A-Z
lowercased, and a document shorter than the shingle width has one shingle containing all its words.
Two documents match if the Jaccard similarity of their sets reaches a threshold.

Documents are first deduplicated by a 64-bit digest of their shingle sets. Those that then share a
signature band become candidate pairs, which are prefiltered on their full signatures and verified
on their exact sets. The false negative rate at the threshold is about 1 in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    bit_count,
    col,
    greatest,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillscope.llm.buckets import cluster_similar_nodes
from tillscope.llm.staging import broadcast_if_small
from tillscope.llm.stars import with_component
from tillscope.llm.tasks import matrix_to_list_array, map_text_batches, iter_text_slices
from tillscope.llm.words import EncodedTexts, lengths_to_offsets, concat_ranges
from tillscope.operators.joins import lookup_join
from tillscope.sources.folders import materialize

_FALSE_NEGATIVE_RATE = 1e-5
_PREFILTER_STDDEVS = 5
_PARITY_BITS = 2048
_LOW_BIT_OF_PAIRS = 0x5555555555555555

_SKETCH_SCHEMA = """struct<
    n_shingles: long, digest: long, buckets: array<long>,
    sketch: struct<size: long, signature: array<long>, parity: array<long>>
>"""


@dataclass(frozen=True)
class MinHash:
    """Matches sets of `shingle_words`-word shingles with Jaccard similarity >= `min_percent`."""

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )
        if self.hashes < 32 or self.hashes % 32:
            raise ValueError("hashes must be a positive multiple of 32")

    @property
    def band_rows(self) -> int:
        """The largest band size that meets the target false negative rate at the threshold."""
        threshold = self.min_percent / 100
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - threshold**rows) ** (self.hashes // rows) <= _FALSE_NEGATIVE_RATE
        )
        return max(valid_sizes, default=1)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, set digest, band keys and prefilter sketch."""
        shingles, sizes = self._hashed_sets(texts)
        min_hashes = self._minima(shingles, sizes)
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        sketch_fields = {
            "size": sizes,
            "signature": matrix_to_list_array(
                _pack_bits(np.stack([min_hashes & 1, min_hashes >> 1 & 1], axis=2))
            ),
            "parity": matrix_to_list_array(
                _pack_bits(_parity_bitmaps(shingles, sizes))
            ),
        }
        columns = {
            "n_shingles": sizes,
            "digest": np.diff(prefix_sums[lengths_to_offsets(sizes)]).view(np.int64),
            "buckets": matrix_to_list_array(self._band_keys(min_hashes)),
            "sketch": pa.record_batch(sketch_fields).to_struct_array(),
        }
        return pa.record_batch(columns).to_struct_array()

    def plausible(self, a: Column, b: Column) -> Column:
        """Check whether a pair of sketches passes the similarity prefilter.

        The signature stores two bits per MinHash value (Li and König, 2010), and only a limited
        number of values may differ. The Hamming distance between parity bitmaps is a lower bound
        on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020), so it
        rejects pairs just below the threshold without false negatives.
        """
        percent = self.min_percent
        mismatch_prob = 0.75 * (1 - percent / 100)
        expected = self.hashes * mismatch_prob
        max_mismatches = (
            expected
            + _PREFILTER_STDDEVS * math.sqrt(expected * (1 - mismatch_prob))
            + 1
        )
        diff_bits = [
            a.signature[n].bitwiseXOR(b.signature[n]) for n in range(self.hashes // 32)
        ]
        mismatches = sum(
            bit_count(
                bits.bitwiseOR(shiftrightunsigned(bits, 1)).bitwiseAND(
                    _LOW_BIT_OF_PAIRS
                )
            )
            for bits in diff_bits
        )
        parity_distance = sum(
            bit_count(a.parity[n].bitwiseXOR(b.parity[n]))
            for n in range(_PARITY_BITS // 64)
        )
        min_symmetric_diff = greatest(parity_distance, F.abs(a["size"] - b["size"]))
        total_size = a["size"] + b["size"]
        within_bound = (100 + percent) * min_symmetric_diff <= (
            100 - percent
        ) * total_size
        return (mismatches <= max_mismatches) & within_bound

    def similar(self, a: Column, b: Column) -> Column:
        """Check whether the exact Jaccard similarity of two texts reaches the threshold."""

        def compare(left: pa.Array, right: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=2)(self._shingles)
            matches = []
            for pair in zip(
                left.cast(pa.large_binary()), right.cast(pa.large_binary())
            ):
                x, y = (get_shingles(text.as_py()) for text in pair)
                overlap = len(x & y)
                matches.append(
                    100 * overlap >= self.min_percent * (len(x) + len(y) - overlap)
                )
            return pa.array(matches, pa.bool_())

        return arrow_udf(compare, "boolean")(a, b)

    def loners(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return bucket members with too many unshared shingles to reach the threshold.

        This is typical of pages that fill one template with different words and skew its buckets.
        """
        unshared_counts = (
            texts.mapInArrow(self._holders, "shingle long, node long, holders long")
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
            .filter(col("holders") == 1)
            .groupBy("node")
            .count()
        )
        min_sizes = members.groupBy("bucket").agg(
            F.min("sketch.size").alias("smallest")
        )
        max_overlap = col("sketch.size") - col("count")
        min_union = col("count") + greatest("smallest", max_overlap)
        member_stats = lookup_join(
            members.join(unshared_counts, "node"), min_sizes, ["bucket"]
        )
        return member_stats.filter(100 * max_overlap < self.min_percent * min_union)

    def _holders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each shingle's document frequency and one node containing it, per text slice."""
        for batch in batches:
            for rows in (
                batch[text_slice] for text_slice in iter_text_slices(batch["text"])
            ):
                shingles, sizes = self._hashed_sets(rows["text"])
                distinct, first_indices, doc_freqs = np.unique(
                    shingles, True, return_counts=True
                )
                nodes = np.repeat(rows["node"].to_numpy(), sizes)[first_indices]
                columns = distinct.view(np.int64), nodes, doc_freqs
                yield pa.record_batch(list(columns), ["shingle", "node", "holders"])

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _hash_shingles(
            EncodedTexts.split(pc.ascii_lower(texts)), self.shingle_words
        )

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[n:] for n in range(min(self.shingle_words, len(words)))))
        )

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash values by multiply-add-shift hashing (Dietzfelbinger, 1996)."""
        counters = np.arange(2 * self.hashes, dtype=np.uint64) + _splitmix64(
            np.uint64([self.seed + 1])
        )
        keys = shingles >> 32
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        hashed = np.empty_like(keys)
        min_hashes = np.zeros((len(sizes), self.hashes), np.uint32)
        for n, (multiplier, increment) in enumerate(
            _splitmix64(counters).reshape(-1, 2)
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            min_hashes[non_empty, n] = np.minimum.reduceat(hashed, starts) >> 32
        return min_hashes

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        num_bands = self.hashes // self.band_rows
        keys = _splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = _splitmix64(
                keys + min_hashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest integer id in the row's connected component, and `kept` marks
    that document. Rows with a null id or no words never match and are always kept. Rows that share
    an id are each evaluated on their own text. Other columns are ignored, and empty input produces
    an empty result.
    """
    return _classify_duplicates(docs, minhash).drop("node")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified copy of the row with the smallest id in each near-duplicate group.

    All rows with a null id or no words are kept.
    """
    eligible = _classify_duplicates(docs, minhash).filter(col("node").isNotNull())
    duplicates = materialize(
        eligible.groupBy("node", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    excluded = duplicates.select("node")
    repeated = duplicates.filter("kept").select("node")
    unique_docs = docs.join(
        broadcast_if_small(excluded), _node_id(docs) == excluded["node"], "left_anti"
    )
    if repeated.isEmpty():
        return unique_docs
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    first_copies = (
        docs.select(_node_id(docs).alias("node"), struct("*").alias("row"))
        .join(repeated, "node", "left_semi")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
    )
    return unique_docs.union(first_copies.select("row.*"))


def _node_id(docs: DataFrame) -> Column:
    """Hash each row's text and id into a graph node id."""
    return xxhash64(docs["text"], docs["doc_id"])


def _classify_duplicates(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's component and `kept` flag, plus its `node` if eligible for matching."""
    texts = docs.select("doc_id", _node_id(docs).alias("node"), "text")
    sketch = map_text_batches(docs.sparkSession, minhash.sketch, _SKETCH_SCHEMA, "text")
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "node", "sketch.*")
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    eligible = sketches.filter(is_eligible)

    distinct_sets = materialize(
        eligible.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("first_id"),
            any_value("buckets").alias("buckets"),
            any_value("sketch").alias("sketch"),
        )
    )

    def get_texts(nodes: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(nodes.select("node")), "node", "left_semi")

    star_edges = cluster_similar_nodes(
        distinct_sets, get_texts, minhash.plausible, minhash.similar, minhash.loners
    )
    grouped = with_component(
        distinct_sets.select("digest", "node", "first_id"), star_edges, "node", "group"
    )
    min_ids = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(grouped, min_ids, ["group"]).select(
        "digest", "component_id"
    )

    component = when(is_eligible, col("component_id")).otherwise(col("doc_id"))
    return lookup_join(sketches, components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        when(is_eligible, col("node")).alias("node"),
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_shingles(words: EncodedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    lengths = words.lengths
    # Zero-pad each text so that one shorter than `width` still forms a complete shingle.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
    hashes = np.ones(starts[-1], np.uint64)
    for n in range(width):
        hashes = _splitmix64(hashes + padded[n : n + len(hashes)])

    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_first[offsets] = True
    is_first = is_first[: len(hashes)]
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def _parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, with a bit set where an odd number of shingles hash to it."""
    row_offsets = np.repeat(np.arange(len(sizes)), sizes) * _PARITY_BITS
    counts = np.zeros(len(sizes) * _PARITY_BITS, np.uint8)
    np.add.at(
        counts, row_offsets + (shingles % _PARITY_BITS).astype(np.int64), np.uint8(1)
    )
    return counts.reshape(len(sizes), _PARITY_BITS) & 1


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    flat = bits.astype(np.uint8).reshape(len(bits), math.prod(bits.shape[1:]))
    return np.packbits(flat, axis=1).view(np.int64)
