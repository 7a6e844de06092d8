"""Exact and near-duplicate line removal across a corpus.

Each line is normalised to lower-case letters and digits, with one space between words. Its SimHash
(Charikar, 2002) is the bitwise majority of its distinct words' hashes, so lines with mostly the
same words differ in few bits. The SimHash is split into blocks. By the pigeonhole principle, lines
whose Hamming distance is less than the number of blocks share a block. This finds only the closest
duplicates, so lines are also bucketed by MinHash bands of character n-grams (see `line_grams`).
Candidate pairs are linked if their edit similarity meets the threshold, and only the first
occurrence in each connected component is kept. A prefix filter (see `line_openings`) prunes chance
collisions early, so those pairs need not be stored or joined to their texts.

Lines that are equal after normalisation are always detected, and those with changed, inserted or
deleted words nearly always. A duplicate with a typo in most words shares few n-grams and can be
missed. No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_count,
    call_function,
    coalesce,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    length,
    levenshtein,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from tillscope.llm.buckets import cluster_similar_nodes
from tillscope.llm.line_grams import (
    NUM_BANDS,
    explode_band_buckets,
    ngram_sketch_fields,
    build_ngram_sketches,
    ngram_sketches_match,
)
from tillscope.llm.line_openings import may_be_similar, opening
from tillscope.llm.staging import broadcast_if_small, evaluate_once, stage
from tillscope.operators.joins import lookup_join
from tillscope.sources.folders import materialize, materialized_briefly

_ALNUM_CHAR_CLASS = r"\p{L}\p{N}\p{M}"
# Matches any word separator other than a single space. The first check rejects letters quickly.
_IRREGULAR_SEPARATOR_PATTERN = (
    rf"\P{{L}}(?<![{_ALNUM_CHAR_CLASS}])(?:[^{_ALNUM_CHAR_CLASS}]+|(?<! ))"
)

# One 64-bit sum holds the counts for eight bit positions, one per byte lane. A line with too many
# distinct words for a byte is counted in several batches, which are then summed as longs.
_NUM_LANES = 8
_LANE_LSB_MASK = 0x0101_0101_0101_0101
_BATCH_SIZE = 127
_MAJORITY_BIT = 6

# At or above this length, comparing a line in chunks is much cheaper than comparing it whole.
_LONG_LINE_LENGTH = 800
_CHUNK_LENGTH = 200

# Below this length, the exact edit distance costs no more than an upper bound.
_SHORT_LINE_LENGTH = 100

# Lines in this length range are first aligned on short anchors sampled at a fixed stride.
_ANCHORED_LENGTH_RANGE = (_SHORT_LINE_LENGTH, 20_000)
_ANCHOR_LENGTH = 10
_STRIDE = 40

# The oversized buckets of a large corpus are processed in batches.
_LINES_PER_BATCH = 1_000_000
_MAX_LINE_BATCHES = 12

# One sketch per bucket is far more data than the line itself, so other buckets take several passes.
_MAX_LINES_PER_PASS = 15_000

# Filtering a pair is far cheaper than shuffling a sketch, and every tile reshuffles its sketches.
_TILE_SIZE = 2048


@dataclass(frozen=True)
class SimHash:
    """Match lines that share a block or band and have at least `min_percent` edit similarity.

    Edit similarity is one minus the Levenshtein distance over the longer line's length. Unrelated
    lines can collide on a block; beyond a billion distinct lines, raise `block_bits` to 40 or 48
    to keep collisions rare.
    """

    min_percent: int = 80
    blocks: int = 6
    block_bits: int = 32

    def __post_init__(self) -> None:
        if self.blocks < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("blocks must be positive and min_percent from 1 to 100")
        if self.block_bits % _NUM_LANES or not 0 < self.block_bits <= 64:
            raise ValueError("block_bits must be a multiple of 8, from 8 to 64")

    def fingerprints(self, lines: DataFrame) -> DataFrame:
        """Replace each distinct row's normalised `text` with `sketch`, its SimHash blocks."""
        keys = lines.drop("text").columns
        word_hashes = array_distinct(
            transform(split("text", " "), lambda word: xxhash64(word))
        )

        counters_per_block = self.block_bits // _NUM_LANES
        counters = [
            divmod(n, _NUM_LANES) for n in range(self.blocks * counters_per_block)
        ]
        seeded_hashes = {f"ballot_{n}": xxhash64(lit(n), "voter") for n, _ in counters}
        bit_counts = [
            expr(f"sum((ballot_{n} >>> {bit}) & {_LANE_LSB_MASK})")
            for n, bit in counters
        ]
        majority_exprs = [
            f"(majorities[{n}] << {n % counters_per_block})"
            for n in range(len(counters))
        ]
        blocks = [
            expr(" | ".join(majority_exprs[start : start + counters_per_block]))
            for start in range(0, len(counters), counters_per_block)
        ]
        return (
            lines.select(*keys, word_hashes.alias("words"))
            .select(*keys, posexplode_outer("words").alias("turn", "voter"))
            .withColumns(seeded_hashes)
            .groupBy(*keys, expr(f"turn div {_BATCH_SIZE}"))
            .agg(array(*bit_counts).alias("tallies"), count("*").alias("voters"))
            .groupBy(*keys)
            .agg(
                collect_list("tallies").alias("batches"),
                F.sum("voters").alias("voters"),
            )
            .withColumn("majorities", evaluate_once(_majority_bits(len(counters))))
            .select(*keys, array(*blocks).alias("sketch"))
        )

    def packed(self, sketch: Column) -> list[Column]:
        """Pack a SimHash into the fewest longs. Each input block uses the low bits of each lane."""
        blocks_per_long = 64 // self.block_bits
        bits_per_lane = self.block_bits // _NUM_LANES
        blocks = [coalesce(sketch[n], lit(0)) for n in range(self.blocks)]
        shifted = [
            shiftleft(bits, n % blocks_per_long * bits_per_lane)
            for n, bits in enumerate(blocks)
        ]
        return [
            reduce(
                lambda x, y: x.bitwiseOR(y), shifted[start : start + blocks_per_long]
            )
            for start in range(0, self.blocks, blocks_per_long)
        ]

    def unpacked(self, longs: Sequence[Column]) -> Column:
        """Unpack the output of `packed` into an array of SimHash blocks."""
        blocks_per_long = 64 // self.block_bits
        bits_per_lane = self.block_bits // _NUM_LANES
        mask = -1 if self.block_bits == 64 else (2**bits_per_lane - 1) * _LANE_LSB_MASK
        positions = (divmod(n, blocks_per_long) for n in range(self.blocks))
        shifted = [
            shiftrightunsigned(longs[n], slot * bits_per_lane) for n, slot in positions
        ]
        return array(*[bits.bitwiseAND(mask) for bits in shifted])

    def plausible(
        self, a: Column | Sequence[Column], b: Column | Sequence[Column]
    ) -> Column:
        """Check whether two SimHashes differ in at most 1/4 of their bits (1/2 by chance)."""
        n_longs = self.blocks if isinstance(a, Column) else len(a)
        hamming_distance = sum(bit_count(a[n].bitwiseXOR(b[n])) for n in range(n_longs))
        return 4 * hamming_distance <= self.blocks * self.block_bits

    def similar(self, a: Column, b: Column) -> Column:
        """Check whether two normalised lines meet the edit similarity threshold.

        The exact distance takes quadratic time, so cheaper upper bounds are tried first.
        """
        max_length = greatest(length(a), length(b)).cast("long")
        max_edits = floor(max_length * (100 - self.min_percent) / 100).cast("int")
        long_line_match = (_unshared_word_edit_cost(a, b) <= max_edits) | (
            _chunked_edit_distance(a, b) <= max_edits
        )
        anchored_match = max_length.between(*_ANCHORED_LENGTH_RANGE) & (
            _anchored_edit_distance(a, b, max_edits) <= max_edits
        )
        # With a plain OR, Spark would evaluate later checks' common subexpressions for every pair.
        return (
            when(anchored_match, True)
            .when(
                (max_length >= _SHORT_LINE_LENGTH)
                & (_wordwise_edit_distance(a, b) <= max_edits),
                True,
            )
            .when((max_length >= _LONG_LINE_LENGTH) & long_line_match, True)
            .otherwise(call_function("levenshtein", a, b, max_edits) >= 0)
        )


def _majority_bits(n_counters: int) -> Column:
    """For each counter in `batches`, return a 1 in the lanes set by over half the word hashes."""
    # With this bias, a lane's majority bit is set once its count exceeds half the word count.
    bias = f"({2**_MAJORITY_BIT - 1} - voters div 2) * {_LANE_LSB_MASK}"
    single_batch = [
        expr(f"((batches[0][{n}] + {bias}) >>> {_MAJORITY_BIT}) & {_LANE_LSB_MASK}")
        for n in range(n_counters)
    ]
    lanes = " | ".join(
        f"if(2 * aggregate(batches, 0L, (votes, batch) -> votes + ((batch[n] >>> {shift}) & 255))"
        f" > voters, {1 << shift}L, 0L)"
        for shift in range(0, 64, 64 // _NUM_LANES)
    )
    multi_batch = expr(f"transform(sequence(0, {n_counters - 1}), n -> {lanes})")
    return when(F.col("voters") <= _BATCH_SIZE, array(*single_batch)).otherwise(
        multi_batch
    )


def _anchored_edit_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Upper-bound the edit distance by summing the edits between shared, in-order anchors.

    The search for each anchor starts `max_edits` characters before its position, so inserted and
    deleted words do not misalign the rest of the line.
    """

    def find_anchor(start: Column) -> Column:
        match_pos = F.position(
            substring(a, start, _ANCHOR_LENGTH), b, greatest(start - max_edits, lit(1))
        )
        return array(start, match_pos)

    def add_segment(acc: Column, anchor: Column) -> Column:
        lengths = [anchor[side] - acc[side] for side in range(2)]
        x = substring(a, acc[0], lengths[0])
        y = substring(b, acc[1], lengths[1])
        max_length = greatest(*lengths)
        skip_exact = (max_length > _CHUNK_LENGTH) | (acc[2] > max_edits)
        edits = (
            when(x == y, 0).when(skip_exact, max_length).otherwise(levenshtein(x, y))
        )
        return when(
            lengths[1] >= 0, array(anchor[0], anchor[1], acc[2] + edits)
        ).otherwise(acc)

    starts = sequence(
        lit(1), greatest(length(a) - _ANCHOR_LENGTH, lit(1)), lit(_STRIDE)
    )
    ends = array(length(a) + 1, length(b) + 1)
    anchors = concat(transform(starts, find_anchor), array(ends))
    return aggregate(anchors, lit([1, 1, 0]), add_segment)[2]


def _chunked_edit_distance(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance by comparing fixed-size chunks at the same position."""

    def chunk_distance(x: Column, y: Column) -> Column:
        return coalesce(levenshtein(x, y), length(x), length(y))

    chunks = [
        regexp_extract_all(line, lit(f".{{1,{_CHUNK_LENGTH}}}"), 0) for line in (a, b)
    ]
    return _total(zip_with(*chunks, chunk_distance))


def _total(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def _wordwise_edit_distance(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance by comparing words at the same position."""

    def word_distance(x: Column, y: Column) -> Column:
        unpaired_cost = length(coalesce(x, y)) + 1
        return when(x == y, 0).otherwise(coalesce(levenshtein(x, y), unpaired_cost))

    return _total(zip_with(split(a, " "), split(b, " "), word_distance))


def _unshared_word_edit_cost(a: Column, b: Column) -> Column:
    """Return the cost of deleting and inserting every word that does not start a shared trigram.

    If the shared word trigrams are not in the same order in both lines, every word is counted.
    """

    def trigrams(line: Column) -> Column:
        return regexp_extract_all(line, lit(r"(?<![^ ])(?=([^ ]+ [^ ]+ [^ ]+))"), 1)

    shared = array_intersect(trigrams(a), trigrams(b))
    shared_chars = _total(transform(shared, lambda trigram: instr(trigram, " ")))
    in_order = shared == array_intersect(trigrams(b), trigrams(a))
    return length(a) - 2 * when(in_order, shared_chars).otherwise(0) + length(b)


def normalise_line(line: Column) -> Column:
    """Lowercase the line, collapse each non-alphanumeric run to one space, and trim it."""
    return trim(regexp_replace(lower(line), _IRREGULAR_SEPARATOR_PATTERN, " "))


def find_first_occurrences(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return the `doc_id` and zero-based `line_number` of the first line in each cluster.

    `version` is a hash of the document's text, which distinguishes rows that share an id.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("version"), "text"
    )
    position = struct("doc_id", "version", "line_number")
    distinct_lines = (
        texts.select("*", posexplode(split("text", "\n")).alias("line_number", "line"))
        .select(
            position.alias("place"),
            evaluate_once(normalise_line(F.col("line"))).alias("text"),
        )
        .filter(F.col("text") != "")
        .groupBy(xxhash64("text").alias("node"))
        .agg(F.min("place").alias("place"), any_value("text").alias("text"))
        .select("node", "place.*", "text")
    )
    # All three branches use every column of the distinct lines, so they can reuse one shuffle.
    hashes = distinct_lines.withColumn(
        "opening", opening(F.col("text"), simhash.min_percent)
    )
    for sketches in (
        simhash.fingerprints(distinct_lines),
        build_ngram_sketches(distinct_lines, simhash.min_percent),
    ):
        hashes = hashes.join(
            sketches.drop("doc_id", "version", "line_number").hint("merge"), "node"
        )
    simhash_cols = {
        f"bits_{n}": col for n, col in enumerate(simhash.packed(F.col("sketch")))
    }
    with materialized_briefly(
        hashes.withColumns(simhash_cols).drop("text", "sketch")
    ) as materialized:
        blocks = simhash.unpacked([F.col(name) for name in simhash_cols])
        hashed = materialized.withColumns({"place": position, "sketch": blocks})
        return stage(
            _first_position_per_component(hashed, list(simhash_cols), texts, simhash)
        )


def _first_position_per_component(
    hashed: DataFrame, simhash_cols: Sequence[str], texts: DataFrame, simhash: SimHash
) -> DataFrame:
    """Return the first `place` per connected component. `simhash_cols` hold the packed SimHash."""
    sketch = struct(
        *simhash_cols, *ngram_sketch_fields(simhash.min_percent), "opening"
    ).alias("sketch")
    lines = hashed.select("node", "place", sketch)

    def split_buckets(n_splits: int, *extra_cols: Column) -> list[DataFrame]:
        splits = (
            _explode_buckets(hashed, simhash.blocks, n, n_splits)
            for n in range(n_splits)
        )
        return [df.select("node", "bucket", *extra_cols) for df in splits]

    n_batches, n_passes = _plan_batches_and_passes(hashed.count(), simhash.blocks)
    star_edges = cluster_similar_nodes(
        lines,
        lambda requested: _fetch_line_texts(texts, requested),
        lambda a, b: _is_candidate_pair(a, b, simhash_cols, simhash),
        simhash.similar,
        lots=split_buckets(n_batches),
        passes=split_buckets(n_passes, sketch),
        tile_side=_TILE_SIZE,
        possible=lambda a, b: may_be_similar(a, b, simhash.min_percent),
        likely=lambda a, b: _simhashes_match(a, b, simhash_cols, simhash),
    )

    members = star_edges.select(
        explode(array("high", "low")).alias("node"), "low"
    ).distinct()
    positions = lines.select("node", "place").join(
        broadcast_if_small(materialize(members)), "node"
    )
    first_positions = positions.groupBy("low").agg(F.min("place").alias("first"))
    duplicates = (
        lookup_join(positions, first_positions, ["low"])
        .filter(F.col("place") != F.col("first"))
        .select("node")
    )
    return lines.join(
        broadcast_if_small(materialize(duplicates)), "node", "left_anti"
    ).select("place.*")


def _plan_batches_and_passes(n_lines: int, n_blocks: int) -> tuple[int, int]:
    """Return the number of bucket batches and passes. At most, each band and block gets a pass."""
    n_batches = min(n_lines // _LINES_PER_BATCH + 1, _MAX_LINE_BATCHES)
    keys_per_pass = math.ceil(
        (NUM_BANDS + n_blocks) / (n_lines // _MAX_LINES_PER_PASS + 1)
    )
    return n_batches, n_batches * math.ceil(
        (NUM_BANDS + n_blocks) / (keys_per_pass * n_batches)
    )


def _explode_buckets(
    hashed: DataFrame, n_blocks: int, batch_id: int, n_batches: int
) -> DataFrame:
    """Explode each row into one row per `bucket` key, for one batch of the bands and blocks."""
    band_buckets = explode_band_buckets(hashed, batch_id, n_batches)
    block_ids = [n for n in range(n_blocks) if (NUM_BANDS + n) % n_batches == batch_id]
    if not block_ids:
        return band_buckets
    keys = array(*[xxhash64(lit(n), F.col("sketch")[n]) for n in block_ids])
    return hashed.withColumn("bucket", explode(keys)).unionByName(band_buckets)


def _is_candidate_pair(
    a: Column, b: Column, simhash_cols: Sequence[str], simhash: SimHash
) -> Column:
    """Check whether two lines have compatible lengths and similar SimHashes or n-gram sketches."""
    lengths = a["length"], b["length"]
    lengths_compatible = 100 * least(*lengths) >= simhash.min_percent * greatest(
        *lengths
    )
    sketches_match = _simhashes_match(
        a, b, simhash_cols, simhash
    ) | ngram_sketches_match(a, b, simhash.min_percent)
    return when(lengths_compatible, sketches_match).otherwise(False)


def _simhashes_match(
    a: Column, b: Column, simhash_cols: Sequence[str], simhash: SimHash
) -> Column:
    """Check whether two sketches' `simhash_cols` fields are close in Hamming distance."""
    return simhash.plausible(
        *([side[name] for name in simhash_cols] for side in (a, b))
    )


def _fetch_line_texts(texts: DataFrame, requested: DataFrame) -> DataFrame:
    """Re-read the `requested` lines from their documents, which is cheaper than storing all."""
    by_document = requested.groupBy("place.doc_id", "place.version").agg(
        collect_list(struct("node", "place.line_number")).alias("wanted")
    )
    return (
        texts.join(
            broadcast_if_small(by_document, counted=requested), ["doc_id", "version"]
        )
        .withColumn("lines", evaluate_once(split("text", "\n")))
        .select("lines", inline("wanted"))
        .select("node", normalise_line(get("lines", "line_number")).alias("text"))
    )


def deduplicate_lines(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return every row of `docs`, with exact and near-duplicate lines removed from `text`.

    Text is split on line feeds, and retained lines are unchanged. The first occurrence is kept,
    ordered by `doc_id` and then by position in the text. Lines without letters or digits are
    always kept. `n_lines` and `n_removed` are added, replacing any columns with those names.

    A text with all lines removed becomes empty. A null text stays null and has no lines, and rows
    with a null id are not deduplicated. Rows with the same id and text all get the same result.
    """
    first_occurrences = (
        find_first_occurrences(docs, simhash)
        .groupBy("doc_id", "version")
        .agg(collect_list("line_number").alias("kept"))
    )
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("version"), struct("*").alias("row")
    )
    lines = F.col("lines")
    first_indices = coalesce("kept", array())
    exempt_indices = F.filter(
        array_except(sequence(lit(0), array_size(lines) - 1), first_indices),
        lambda index: F.col("doc_id").isNull()
        | ~lines[index].rlike(f"[{_ALNUM_CHAR_CLASS}]"),
    )
    retained_indices = sort_array(concat(first_indices, exempt_indices))
    n_lines = coalesce(array_size(lines), lit(0)).cast("long")
    cleaned_row = (
        F.col("row")
        .withField("text", array_join(transform("numbers", lambda n: lines[n]), "\n"))
        .withField("n_lines", n_lines)
        .withField("n_removed", n_lines - coalesce(array_size("numbers"), lit(0)))
    )
    return (
        keyed_docs.join(
            first_occurrences.hint("shuffle_hash"), ["doc_id", "version"], "left"
        )
        .withColumn("lines", evaluate_once(split("row.text", "\n")))
        .withColumn("numbers", retained_indices)
        .select(evaluate_once(cleaned_row).alias("row"))
        .select("row.*")
    )
