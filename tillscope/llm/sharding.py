"""Split a corpus into stratified training shards that preserve its source mixture.

Rows are ordered within each source by a seeded hash, and the r-th of a source's n rows gets the
fractional rank r/n. Sorting by that fraction interleaves the sources proportionally, so any
contiguous range preserves the mixture. The sorted rows are split into shards of equal row count.

Both rankings are bucketed by range, so no single task sorts a large source or the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillscope.sources.folders import materialize

_SLICES_PER_PARTITION = 8


def with_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add zero-based `shard` and `slot` (consecutive position within the shard) columns.

    Shard row counts differ by at most one. The assignment depends only on the seed and the
    `doc_id` and `stratify_by` columns, which are the only ones ranked. Null is treated as a regular
    source or id. Rows with duplicate keys each get a slot, but a single task numbers them, so ids
    should be mostly distinct. Existing `shard` and `slot` columns are replaced, and empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    stratum = xxhash64(lit(seed), col(stratify_by).isNull(), stratify_by)
    keys = stratum.alias("stratum"), _hash_to_unit_interval(
        xxhash64(stratum, "doc_id")
    ).alias("draw")
    assignments_df = _assign_shard_slots(docs.select(*keys), num_shards)

    copy_number = row_number().over(
        Window.partitionBy("stratum", "draw").orderBy("draw")
    )
    keyed_df = docs.select(*keys, struct("*").alias("row")).withColumn(
        "copy", copy_number
    )
    joined_df = keyed_df.join(assignments_df, ["stratum", "draw", "copy"])
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return joined_df.select(row.alias("row")).select("row.*")


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write `with_shards` output to a new `output_dir` as Parquet partitioned by `shard=S/part=P/`.

    Reading a shard's parts in order returns its rows in slot order. Parts are written separately,
    so a shard can be much larger than one task could handle. An existing `part` column is replaced.
    """
    (
        sharded_df.withColumn("part", expr(f"slot div {rows_per_file:d}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(output_dir)
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def _assign_shard_slots(keys_df: DataFrame, num_shards: int) -> DataFrame:
    """Assign a `shard` and `slot` to each occurrence (`copy`) of each (`stratum`, `draw`) key."""
    copy_number = explode(sequence(lit(1), col("count").cast("int"))).alias("copy")
    numbered_df = (
        keys_df.groupBy("stratum", "draw")
        .count()
        .select("stratum", "draw", copy_number)
    )
    ranked_df = _with_group_rank(numbered_df, ["stratum"], "draw", ["copy"])
    # Use a per-source offset so that small sources do not all cluster in the middle of the order.
    fraction = (col("rank") + _hash_to_unit_interval(col("stratum"))) / col("total")
    fractions_df = ranked_df.select(*numbered_df.columns, fraction.alias("fraction"))
    shard = expr(f"cast(rank * {num_shards:d} div total as int)")
    slot = expr(f"rank - (shard * total + {num_shards - 1:d}) div {num_shards:d}")
    return (
        _with_group_rank(fractions_df, [], "fraction", numbered_df.columns)
        .withColumn("shard", shard)
        .select(*numbered_df.columns, "shard", slot.alias("slot"))
    )


def _with_group_rank(
    df: DataFrame, group_cols: Sequence[str], order_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` by `order_col` within each group, and the group's row count, `total`.

    `order_col` is uniformly distributed between 0 and 1, so equal-width buckets have similar sizes.
    The window over an entire group processes only the per-bucket counts.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = floor(col(order_col) * (num_partitions * _SLICES_PER_PARTITION))
    bucketed_df = materialize(df.withColumn("slice", bucket))
    keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("slice")) - col("count")
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .count()
        .select(
            *keys,
            offset.alias("earlier"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*keys).orderBy(order_col, *tiebreakers)
    )
    return bucketed_df.join(offsets_df, keys).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )
