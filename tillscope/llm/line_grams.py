"""MinHash LSH bucket keys for finding lines that share many character n-grams.

An edit changes only the n-grams that overlap it, so near-duplicates share many MinHash values
(Broder, 1997). Three values form a band, and two lines are a candidate pair if any band matches.

Long lines share short n-grams by chance, so n increases with a line's length level. Each line is
hashed at every level a longer match could have, and a pair is compared at the longer line's level.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    repeat,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillscope.llm.staging import evaluate_once

# The n-gram size of each level, and the maximum line length of every level but the last.
_NGRAM_SIZES = (2, 3, 4, 5, 6, 8)
_LEVEL_MAX_LENGTHS = (12, 32, 80, 200, 800)

# Spark's whole-stage codegen supports aggregations of up to 100 columns. Each hash yields eight
# MinHash values, each using a different ordering of its top three bits.
_NUM_MINHASHES = 80
_MINHASHES_PER_HASH = 8

# Updating an aggregate costs far more than a comparison, so each row carries several n-grams.
_MINHASHES_PER_ROW = 4

# With these offsets, no two bands share more than one MinHash value.
NUM_BANDS = 48
_BAND_OFFSETS = (0, 27, 55)

# Storing the low 16 bits of each MinHash value takes less than half the space of the bands.
_MINHASH_BITS = 16
_MINHASHES_PER_LONG = 64 // _MINHASH_BITS
_SIGNATURE_LONGS = _NUM_MINHASHES // _MINHASHES_PER_LONG

# A fingerprint is the low four bits of a MinHash value. Each bit plane holds one of those bits for
# the first 64 fingerprints, and a final plane holds the other 16 fingerprints in full.
_FINGERPRINT_BITS = 4
_NUM_BIT_PLANES = _FINGERPRINT_BITS + 1
_FINGERPRINT_MASK = 0x000F_000F_000F_000F
_FINGERPRINT_LOW_BITS = 0x1111_1111_1111_1111


def build_ngram_sketches(lines: DataFrame, min_percent: int) -> DataFrame:
    """Replace each distinct row's `text` with its `length`, base `level`, `minima` and `planes`."""
    keys = lines.drop("text").columns
    length = F.length("text").cast("long")
    levels = sequence(
        _length_level(length), _length_level(floor(length * 100 / min_percent))
    )
    ngram_size = lit(list(_NGRAM_SIZES))[col("level")]
    padding = repeat(lit(" "), ngram_size - 1)
    # UTF-32 uses four bytes per character, so slicing an n-gram does not scan the preceding text.
    padded = encode(concat(padding, "text", padding), "UTF-32")
    last_start = F.length("padded") - col("bytes") + 1
    starts = sequence(lit(1), last_start, lit(4 * _MINHASHES_PER_ROW))

    # A line's last row repeats its last n-gram, which does not affect the MinHash values.
    offsets = [
        least(col("start") + 4 * n, last_start) for n in range(_MINHASHES_PER_ROW)
    ]
    ngram_hashes = {
        f"gram_{n}": xxhash64(substring("padded", offset, col("bytes")))
        for n, offset in enumerate(offsets)
    }
    seeded_hashes = {
        f"{name}_{n}": xxhash64(lit(n), name)
        for name in ngram_hashes
        for n in range(_NUM_MINHASHES // _MINHASHES_PER_HASH)
    }
    minhashes = [_minhash_expr(n, ngram_hashes) for n in range(_NUM_MINHASHES)]
    base_level = array_min("levels.level").alias("level")
    all_levels = [
        flatten(f"levels.{name}").alias(name) for name in ("minima", "planes")
    ]
    return (
        lines.select("*", length.alias("length"), explode(levels).alias("level"))
        .select(
            *keys,
            "length",
            "level",
            (4 * ngram_size).alias("bytes"),
            padded.alias("padded"),
        )
        .withColumn("start", explode(starts))
        .withColumns(ngram_hashes)
        .withColumns(seeded_hashes)
        .groupBy(*keys, "length", "level")
        .agg(array(*minhashes).alias("whole"))
        .withColumn("minima", evaluate_once(_pack_minhashes()))
        .withColumn("marks", evaluate_once(_pack_fingerprints()))
        .select(
            *keys,
            "length",
            struct("level", "minima", _build_bit_planes()).alias("hashed"),
        )
        .groupBy(*keys, "length")
        .agg(sort_array(collect_list("hashed")).alias("levels"))
        .select(*keys, "length", base_level, *all_levels)
    )


def explode_band_buckets(
    sketches: DataFrame, batch_id: int, n_batches: int
) -> DataFrame:
    """Explode each row into one row per `bucket` key, for one of `n_batches` batches of bands."""
    level_offsets = expr(f"sequence(0, int(size(minima) / {_SIGNATURE_LONGS}) - 1)")
    indices = [
        f"(step * {_NUM_MINHASHES} + (band + {offset}) % {_NUM_MINHASHES})"
        for offset in _BAND_OFFSETS
    ]
    key = f"bigint((level + step) * {NUM_BANDS} + band)"
    for index in indices:
        shifted = f"minima[{index} div {_MINHASHES_PER_LONG}] >>> ({index} % {_MINHASHES_PER_LONG} * {_MINHASH_BITS})"
        key = f"(({key} << {_MINHASH_BITS}) | (({shifted}) & {2**_MINHASH_BITS - 1}))"
    bands = list(range(batch_id, NUM_BANDS, n_batches))
    return (
        sketches.filter(lit(bool(bands)))
        .withColumn("step", explode(level_offsets))
        .withColumn("band", explode(lit(bands).cast("array<int>")))
        .select(*sketches.columns, expr(key).alias("bucket"))
    )


def ngram_sketch_fields(min_percent: int) -> list[Column]:
    """Return the fields `ngram_sketches_match` needs as scalars, which joins compare fastest."""
    planes = range(_NUM_BIT_PLANES * (_max_level_gap(min_percent) + 1))
    fields = [coalesce(get("planes", n), lit(0)).alias(f"plane_{n}") for n in planes]
    return [col("length"), col("level"), *fields]


def ngram_sketches_match(a: Column, b: Column, min_percent: int) -> Column:
    """Check whether two sketches agree on at least 1/4 of their fingerprints (1/16 by chance)."""

    def count_mismatches(shorter: Column, longer: Column, level_gap: int) -> Column:
        *plane_diffs, tail_diff = [
            shorter[f"plane_{level_gap * _NUM_BIT_PLANES + n}"].bitwiseXOR(
                longer[f"plane_{n}"]
            )
            for n in range(_NUM_BIT_PLANES)
        ]
        tail_shifts = [
            tail_diff,
            *(
                shiftrightunsigned(tail_diff, bit)
                for bit in range(1, _FINGERPRINT_BITS)
            ),
        ]
        head, tail = (
            reduce(lambda x, y: x.bitwiseOR(y), bits)
            for bits in (plane_diffs, tail_shifts)
        )
        return bit_count(head) + bit_count(tail.bitwiseAND(_FINGERPRINT_LOW_BITS))

    mismatches = when(a.level == b.level, count_mismatches(a, b, 0))
    for level_gap in range(1, _max_level_gap(min_percent) + 1):
        mismatches = mismatches.when(
            a.level + level_gap == b.level, count_mismatches(a, b, level_gap)
        )
        mismatches = mismatches.when(
            b.level + level_gap == a.level, count_mismatches(b, a, level_gap)
        )
    return mismatches <= 3 * _NUM_MINHASHES // 4


def _length_level(length: Column) -> Column:
    return sum((length > max_length).cast("int") for max_length in _LEVEL_MAX_LENGTHS)


def _max_level_gap(min_percent: int) -> int:
    """Return the largest possible level difference between two matching lines."""
    return max(
        sum(
            length <= max_length < length * 100 // min_percent
            for max_length in _LEVEL_MAX_LENGTHS
        )
        for length in _LEVEL_MAX_LENGTHS
    )


def _minhash_expr(index: int, ngram_cols: Iterable[str]) -> Column:
    seed, permutation = divmod(index, _MINHASHES_PER_HASH)
    values = ", ".join(
        f"{name}_{seed} ^ shiftleft({permutation}L, 61)" for name in ngram_cols
    )
    return expr(f"min(least({values}))")


def _pack_minhashes() -> Column:
    """Pack the low bits of each MinHash value in `whole` into longs."""
    template = f"whole[n * {_MINHASHES_PER_LONG} + {{}}] & {2**_MINHASH_BITS - 1}"
    return _interleave_bits(_SIGNATURE_LONGS, template, _MINHASH_BITS)


def _pack_fingerprints() -> Column:
    """Extract the fingerprints from the packed `minima`, sixteen per long."""
    template = f"minima[n * {_MINHASHES_PER_LONG} + {{}}] & {_FINGERPRINT_MASK}"
    return _interleave_bits(_NUM_BIT_PLANES, template, _FINGERPRINT_BITS)


def _build_bit_planes() -> Column:
    """Transpose the fingerprints in `marks` into bit planes."""
    planes = _interleave_bits(
        _FINGERPRINT_BITS, f"(marks[{{}}] >>> n) & {_FINGERPRINT_LOW_BITS}", 1
    )
    return concat(planes, F.slice("marks", _NUM_BIT_PLANES, 1)).alias("planes")


def _interleave_bits(n_longs: int, template: str, shift: int) -> Column:
    """Build an array of longs, each the OR of four `template` terms spaced `shift` bits apart.

    Unrolling the loop would generate a method too large for the JVM to compile.
    """
    terms = " | ".join(
        f"(({template.format(n)}) << {n * shift})" for n in range(_MINHASHES_PER_LONG)
    )
    return expr(f"transform(sequence(0, {n_longs - 1}), n -> {terms})")
