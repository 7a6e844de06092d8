"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every word n-gram is hashed, and the minimum hash in each sliding window is kept as a fingerprint.
Two texts that share a whole window must share that fingerprint, although only about a quarter of
all hashes are kept. Corpus fingerprints are joined to benchmark fingerprints, and each match is
expanded to the surrounding windows, which are compared exactly. There are therefore no false
negatives, and hash collisions cannot cause false positives.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item has one window for every `window` consecutive words; a shorter item is a single window.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillscope.llm.staging import broadcast_if_small, evaluate_once
from tillscope.sources.folders import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

BROADCAST_THRESHOLD_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    ngram_size: int = 7,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Measure how each row of `docs` (`doc_id`, `text`) overlaps `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit` (words covered by a matching window), `spans` (matched
    word ranges, `start` inclusive and `end` exclusive), the sorted `item_ids`, and `contaminated`
    (true if `n_hit` is positive and at least `min_percent` percent of `n_words`).

    A null text has no words, and an item without words has no window. An item with a null id is
    matched but omitted from `item_ids`. Duplicate items count once. Documents with duplicate or
    null ids are each scored on their own text. Other columns are ignored.
    """
    overlaps = _find_overlaps(
        docs, benchmark, window, ngram_size, broadcast_bytes
    ).drop("n_words")
    n_words = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    return (
        docs.select("doc_id", _row_key(docs).alias("key"), n_words.alias("n_words"))
        .join(overlaps, "key", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    ngram_size: int = 7,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` that `measure_contamination` flags, leaving the rest unchanged."""
    overlaps = _find_overlaps(docs, benchmark, window, ngram_size, broadcast_bytes)
    flagged = materialize(overlaps.filter(_is_contaminated(min_percent)).select("key"))
    return docs.join(
        broadcast_if_small(flagged), _row_key(docs) == flagged["key"], "left_anti"
    )


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _row_key(docs: DataFrame) -> Column:
    return struct(docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("content"))


def _words() -> Column:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return evaluate_once(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)).alias(
        "words"
    )


def _find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    ngram_size: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return one row per document that contains a benchmark window.

    A benchmark of up to `broadcast_bytes` is broadcast, and only verified matches are shuffled.
    A larger one uses shuffle joins, where adaptive query execution handles skewed fingerprints.
    """
    if min(window, ngram_size) < 1:
        raise ValueError("window and gram must be positive")
    items = (
        benchmark.select("item_id", _words())
        .filter(F.size("words") > 0)
        .withColumn("own_width", least(F.size("words"), lit(window)))
    )
    windows = materialize(_build_benchmark_windows(items))
    row_bytes = octet_length("passage") + 8 * F.size("item_ids") + _ROW_OVERHEAD_BYTES
    widths, total_bytes = windows.agg(collect_set("width"), F.sum(row_bytes)).first()
    widths = sorted(widths) or [window]
    join_hint = broadcast if (total_bytes or 0) <= broadcast_bytes else lambda df: df

    item_fingerprints = _winnow_fingerprints(items, widths, ngram_size).filter(
        col("width") == col("own_width")
    )
    lookup = materialize(item_fingerprints.select("fingerprint").distinct())
    corpus = docs.select(_row_key(docs).alias("key"), _words())
    seeds = _winnow_fingerprints(corpus, widths, ngram_size).join(
        join_hint(lookup), "fingerprint", "left_semi"
    )
    hits = _expand_seeds_to_windows(seeds).join(
        join_hint(windows), ["width", "passage"]
    )
    return _aggregate_hits_by_document(hits)


def _build_benchmark_windows(items: DataFrame) -> DataFrame:
    """Return each distinct window as a `passage` of `width` words, with its `item_ids`."""
    starts = sequence(lit(1), F.size("words") - col("own_width") + 1)
    passage = concat_ws(" ", F.slice("words", col("start"), col("own_width")))
    return (
        items.withColumn("start", explode(starts))
        .groupBy(col("own_width").alias("width"), passage.alias("passage"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _winnow_fingerprints(
    texts: DataFrame, widths: Sequence[int], ngram_size: int
) -> DataFrame:
    """Winnow `words` once for each window width, in a single pass over the texts.

    Each fingerprint is emitted once, with the `first` window that selects it. At most `reach`
    consecutive windows select it, starting there, and `context` holds their words.
    """
    sizes = {width: min(width, ngram_size) for width in widths}
    hashed = texts.withColumns(
        {f"grams_{n}": _ngram_hashes(n) for n in set(sizes.values())}
    )
    width_structs = [
        struct(
            lit(width).alias("width"),
            lit(width - size + 1).alias("reach"),
            col(f"grams_{size}").alias("grams"),
        )
        for width, size in sizes.items()
    ]
    start = col("first")
    n_ngrams = col("reach")
    width = col("width")
    min_hash = array_min(F.slice("grams", start + 1, n_ngrams))
    # Ties go to the rightmost hash, so the selection changes when the incoming hash is the
    # minimum, or when the outgoing hash is strictly less than the new minimum.
    incoming = get("grams", start + n_ngrams - 1)
    outgoing = get("grams", start - 1)
    return (
        hashed.select(*texts.columns, inline(array(*width_structs)))
        .filter(F.size("words") >= width)
        .withColumn("first", explode(sequence(lit(0), F.size("words") - width)))
        .filter((start == 0) | (incoming == min_hash) | (outgoing < min_hash))
        .withColumns(
            {
                "fingerprint": xxhash64(width, min_hash),
                "context": F.slice("words", start + 1, n_ngrams + width - 1),
                "n_words": F.size("words").cast("long"),
            }
        )
        .drop("words", "grams")
    )


def _ngram_hashes(size: int) -> Column:
    words = col("words")
    starts = when(F.size(words) >= size, sequence(lit(0), F.size(words) - size))
    return transform(
        starts, lambda start: xxhash64(*[words[start + n] for n in range(size)])
    )


def _expand_seeds_to_windows(seeds: DataFrame) -> DataFrame:
    """Return every document window that may have selected a matching fingerprint."""
    shifts = sequence(lit(0), F.size("context") - col("width"))
    passage = concat_ws(" ", F.slice("context", col("shift") + 1, col("width")))
    start = col("first") + col("shift")
    return seeds.withColumn("shift", explode(shifts)).select(
        "key", "n_words", "width", start.alias("start"), passage.alias("passage")
    )


def _aggregate_hits_by_document(hits: DataFrame) -> DataFrame:
    def sorted_union(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    covered = sequence("start", col("start") + col("width") - 1)
    positions = col("hit")
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = zip_with(
        starts, ends, lambda lo, hi: struct(lo.alias("start"), (hi + 1).alias("end"))
    )
    return (
        hits.groupBy("key", "n_words")
        .agg(
            sorted_union(covered).alias("hit"),
            sorted_union("item_ids").alias("item_ids"),
        )
        .withColumns({"n_hit": F.size(positions).cast("long"), "spans": spans})
        .drop("hit")
    )
