"""Packing tokenized documents into fixed-length training sequences with little padding.

`tokenize` splits only the documents that are longer than a sequence, `pack` assigns each piece a
sequence and offset, and `assemble_sequences` concatenates the pieces of each sequence. Token ids
are stored as little-endian unsigned 32-bit integers in a binary column, which a training job can
memory-map directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tillscope.llm.bins import best_fit_decreasing, refine_packing
from tillscope.llm.staging import broadcast_if_small
from tillscope.llm.tasks import per_worker, iter_text_slices
from tillscope.llm.tokenizer_files import broadcast_tokenizer
from tillscope.llm.words import (
    WordCache,
    EncodedTexts,
    lengths_to_offsets,
    concat_ranges,
)
from tillscope.operators.joins import union_all
from tillscope.sources.folders import materialize
from tillscope.sources.shipping import ship_library

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into pieces of up to `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start` (token offset in the document), `length` and `ids`.
    A null or empty text produces only `eos_id`. Every row is tokenized, including duplicates and
    rows with a null id. Other columns are ignored.

    `by_word` encodes each distinct word once, which is many times faster. It produces the same ids
    for tokenizers that discard whitespace, and must be disabled for all others.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    ship_library(docs.sparkSession)
    tokenizer_json = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                ids, offsets = _encode(
                    batch["text"][text_slice], tokenizer_json.value, by_word
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][text_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    capacity,
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def pack(pieces: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Add or replace `sequence_id` and `offset` on pieces (`doc_id`, `piece`, `length`).

    Pieces are hash-partitioned into pools of about `pool_size`, so each pool has the corpus's
    length distribution and fits in one task. Each pool is packed by best-fit decreasing and refined
    by swaps. Underfilled sequences are then repartitioned and refined again until the sequence
    count stops decreasing.

    Pieces of equal length are placed in id order, so the layout does not depend on partitioning
    unless one id is so skewed that its pool has to be split. A length that is null or outside 1 to
    `capacity` fails the job. Empty input produces an empty result.
    """
    ship_library(pieces.sparkSession)
    row = struct(
        *[pieces[f"`{name}`"] for name in pieces.drop("sequence_id", "offset").columns]
    )
    rows = materialize(
        pieces.select(row.alias("row"), monotonically_increasing_id().alias("n"))
    )
    num_pools = max(1, -(-rows.count() // pool_size))
    rows = rows.withColumn(
        "pool", pmod(xxhash64("row.doc_id", "row.piece"), lit(num_pools))
    )
    split_counts = rows.groupBy("pool").agg(
        ceil(count("*") / (2 * pool_size)).alias("parts")
    )
    pooled = rows.join(broadcast_if_small(materialize(split_counts)), "pool").select(
        "row", (col("pool") + num_pools * pmod(xxhash64("n"), "parts")).alias("pool")
    )

    packed = _pack_pools(pooled, capacity)
    if num_pools > 1:
        packed = _repack_across_pools(packed, capacity, pool_size)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def build_manifest(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Run `tokenize` and `pack`, replacing each piece's ids with the checksum `ids_crc32`.

    Only per-piece metadata is stored and shuffled, never the tokens.
    """
    pieces = tokenize(docs, tokenizer_file, capacity, eos_id, by_word)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity)


class _Encoder:
    """A tokenizer wrapper that returns token ids as bytes."""

    _WORDS_PER_CALL = 128
    _DIVIDER = "~"

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider_ids = self.text(self._DIVIDER.encode())
        self.words = WordCache(self._words)

    def text(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches, or individually if the delimiter's ids occur inside a word."""
        for start in range(0, len(words), self._WORDS_PER_CALL):
            batch = words[start : start + self._WORDS_PER_CALL]
            joined = f" {self._DIVIDER} ".encode().join(batch)
            parts = self.text(joined).split(self._divider_ids)
            is_aligned = len(parts) == len(batch) and not any(
                len(p) % TOKEN_ID_DTYPE.itemsize for p in parts
            )
            yield from parts if is_aligned else map(self.text, batch)


def _encode(
    texts: pa.Array, tokenizer_json: str, by_word: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
    encoder = per_worker(_Encoder, tokenizer_json)
    if by_word:
        segments = EncodedTexts.split(texts)
        encoded = encoder.words(segments.vocabulary)
    else:
        segments = EncodedTexts.of(texts, np.arange(len(texts) + 1))
        encoded = list(map(encoder.text, segments.vocabulary))
    vocab_token_ids = np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE)
    token_counts = np.fromiter(map(len, encoded), np.int64) // TOKEN_ID_DTYPE.itemsize
    lengths = token_counts[segments.codes]
    ids = vocab_token_ids[
        concat_ranges(lengths_to_offsets(token_counts)[segments.codes], lengths)
    ]
    return ids, lengths_to_offsets(lengths)[segments.offsets]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - piece_indices * capacity)
    byte_offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def _repack_across_pools(packed: DataFrame, capacity: int, pool_size: int) -> DataFrame:
    """Move whole underfilled sequences to new pools and repack until the count stops decreasing.

    Each pool's least-filled sequence has the most to gain, so these go in as few pools as possible.
    """
    full_dfs, prev_count, num_pools = [], None, None
    while True:
        packed = materialize(packed)
        underfilled = packed.filter(col("fill") < capacity)
        totals = underfilled.agg(
            count("*"),
            count_if("tail"),
            count_if(col("offset") == 0),
            F.sum("row.length"),
        )
        num_pieces, num_tail_pieces, num_underfilled, num_tokens = totals.first()
        current_count, max_id = packed.agg(
            count_if(col("offset") == 0), F.max("sequence_id")
        ).first()
        if (
            num_pools == 1
            or current_count == prev_count
            or num_underfilled == -(-(num_tokens or 0) // capacity)
        ):
            return union_all([*full_dfs, packed])

        full_dfs.append(packed.filter(col("fill") == capacity))
        prev_count = num_underfilled
        num_pools = -(-num_pieces // pool_size)
        num_target_pools = when(
            col("tail"), -(-num_tail_pieces // pool_size)
        ).otherwise(num_pools)
        pool = (max_id >> 32) + 1 + pmod(xxhash64("sequence_id"), num_target_pools)
        packed = _pack_pools(
            underfilled.select("row", "sequence_id", pool.alias("pool")), capacity
        )


def _pack_pools(pooled: DataFrame, capacity: int) -> DataFrame:
    """Pack each pool, assigning every `row` a `sequence_id` and `offset`.

    `fill` is the sequence's token count, and `tail` marks the pool's least-filled sequence.
    """

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _place(pool, capacity)

    schema = (
        pooled.select("row").schema.add("sequence_id", "long").add("offset", "long")
    )
    schema = schema.add("fill", "long").add("tail", "boolean")
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def _lengths_by_sequence(pool: pa.Table) -> list[list[int]]:
    """Group the pool's piece lengths by their current sequence."""
    lengths = pc.struct_field(pool["row"], "length")
    slots = sorted(zip(pool["sequence_id"].to_pylist(), lengths.to_pylist()))
    return [
        [length for _, length in group]
        for _, group in groupby(slots, lambda slot: slot[0])
    ]


def _place(pool: pa.Table, capacity: int) -> pa.Table:
    sort_keys = [
        ("length", "ascending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    rows = pool["row"].combine_chunks()
    rows = rows.take(pc.sort_indices(rows, sort_keys))
    lengths = rows.field("length").fill_null(0).to_numpy()
    if lengths.min() < 1 or lengths.max() > capacity:
        raise ValueError(f"every piece must have 1 to {capacity} tokens")

    is_first_pass = "sequence_id" not in pool.column_names
    bins = refine_packing(
        (
            best_fit_decreasing(lengths.tolist(), capacity)
            if is_first_pass
            else _lengths_by_sequence(pool)
        ),
        capacity,
    )
    token_counts = np.array([sum(items) for items in bins])
    piece_counts = np.array([len(items) for items in bins])
    bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    starts = lengths_to_offsets(slot_lengths)[:-1]
    offsets = starts - starts[lengths_to_offsets(piece_counts)[bin_indices]]
    # Bins store only lengths, so assign the n-th shortest slot to the n-th shortest piece.
    order = np.argsort(slot_lengths, kind="stable")
    assignments = {
        "sequence_id": (pool["pool"][0].as_py() << 32) + bin_indices,
        "offset": offsets,
        "fill": token_counts[bin_indices],
        "tail": bin_indices == token_counts.argmin(),
    }
    return pa.table(
        {"row": rows, **{name: values[order] for name, values in assignments.items()}}
    )
