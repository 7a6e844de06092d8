"""Cluster verified near-duplicates from hash buckets without enumerating every pair in a bucket.

The groups are identical to those from verifying all pairs in every bucket. An edge between nodes
that are already connected is redundant, so most pairs are never generated:

1. Compare each bucket member with the leader, the member with the most collisions across all its
   buckets. Among edited copies this is the one closest to the original, so a group of any size is
   connected with one comparison per member.
2. Compare the sketches of members left outside a bucket's largest group with those of members of
   other groups. This prefilter runs inside a join, in tiles of bounded size.
3. Verify one candidate pair for each pair of groups, and verify the rest only if that one fails.

Only step 2 can scale superlinearly, when a bucket has many mutually dissimilar members. Callers can
exclude members from that step if they can prove those members have no match.

Steps 1 and 2 take a dozen joins. When nodes have many buckets and small sketches, that cost is only
justified for hot buckets; for the rest, one shuffle co-locates the sketches to prefilter all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillscope.llm.staging import broadcast_if_small, release_shuffle_files, stage
from tillscope.llm.stars import star_components, with_component
from tillscope.operators.joins import lookup_join, repartition_for_fanout, union_all
from tillscope.sources.folders import materialize, materialized_briefly

PairPredicate = Callable[[Column, Column], Column]

_TILE_SIDE = 128

# Up to this bucket size, prefiltering pairs is cheaper than searching for isolated nodes.
_HOT_BUCKET_SIZE = 16

# Hot buckets (about 128 members or more) are detected from a 1-in-32 sample of nodes. The sample
# only selects a bucket's code path: both paths process all members and produce the same edges.
_SAMPLE_INTERVAL = 32
_HOT_BUCKET_SAMPLE_COUNT = 4

# Near-duplicates collide in almost every pass, so deduplicate stored pairs after this many passes.
_PASSES_PER_MERGE = 9


def cluster_similar_nodes(
    nodes: DataFrame,
    text_loader: Callable[[DataFrame], DataFrame],
    plausible: PairPredicate,
    similar: PairPredicate,
    find_isolated: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    lots: Sequence[DataFrame] = (),
    tile_side: int = _TILE_SIDE,
    passes: Sequence[DataFrame] = (),
    possible: PairPredicate | None = None,
    likely: PairPredicate = lambda a, b: lit(False),
) -> DataFrame:
    """Return the connected components of similar nodes, in the format of `star_components`.

    `nodes` is a staged table with one row per `node`, its `buckets` (an array of keys) and a small
    `sketch`. `text_loader` returns `node` and `text` for a subset of those rows. Two nodes have an
    edge if they share a bucket, their sketches pass `plausible` and their texts pass `similar`.

    `find_isolated` takes rows of `bucket`, `node` and `sketch` plus those nodes' texts, and returns
    rows guaranteed to have no match in their bucket. It saves work without affecting the result.

    `lots` can replace the `buckets` column: batches of `node` and `bucket` rows, with each bucket
    contained in one batch. They run sequentially, so only one batch's shuffle files are on disk.

    `passes` partition the same entries more finely and include their `sketch`; pass n is a subset
    of `lots[n % len(lots)]`. When provided, they handle all buckets except the hot ones.

    `possible` is a more expensive sketch predicate that all similar pairs must satisfy. It runs
    inside the joins, so failing pairs are never materialized, and it does not affect the result.
    Pairs matching `likely` skip it in the passes, where it would rerun for every shared bucket.
    """

    def is_candidate(a: Column, b: Column) -> Column:
        if possible is None:
            return plausible(a, b)
        return when(plausible(a, b), when(likely(a, b), True).otherwise(possible(a, b)))

    lots = lots or [nodes.select("node", explode("buckets").alias("bucket"))]
    bucket_sizes = [
        broadcast_if_small(
            stage((_find_hot_buckets if passes else _find_shared_buckets)(batch))
        )
        for batch in lots
    ]
    members = [
        _join_bucket_leaders(batch.join(sizes, "bucket", "left"))
        for batch, sizes in zip(lots, bucket_sizes)
    ]
    non_hot_passes = [
        entries.join(sizes, "bucket", "left_anti")
        for entries, sizes in zip(passes, cycle(bucket_sizes))
    ]
    candidates = (
        [_generate_candidate_pairs(non_hot_passes, is_candidate)] if passes else []
    )

    def read_texts(node_subset: DataFrame) -> DataFrame:
        return stage(
            text_loader(node_subset)
            .groupBy("node")
            .agg(any_value("text").alias("text"))
        )

    # With many buckets almost every node has a collision, so texts are loaded on demand.
    nodes, all_texts = nodes.drop("buckets"), None
    if len(lots) == 1 and not passes:
        nodes = _filter_referenced_nodes(nodes, members[0], "node", "leader")
        all_texts = read_texts(nodes)
    sketches = nodes.select("node", "sketch")

    def get_texts(rows: DataFrame, *node_cols: str) -> DataFrame:
        return (
            read_texts(_filter_referenced_nodes(nodes, rows, *node_cols))
            if all_texts is None
            else all_texts
        )

    def find_leader_pairs(batch: DataFrame) -> DataFrame:
        leader_pairs = batch.select(*_canonical_pair("node", "leader")).distinct()
        return stage(_passing(leader_pairs, sketches, is_candidate))

    def verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        return _passing(repartition_for_fanout(pairs, "high", "low"), texts, similar)

    min_neighbor_pairs = [
        pairs.groupBy("high").agg(F.min("low").alias("low")) for pairs in candidates
    ]
    seed_pairs = union_all(
        [*map(find_leader_pairs, members), *min_neighbor_pairs]
    ).distinct()
    components = star_components(
        verify_pairs(seed_pairs, get_texts(seed_pairs, "high", "low"))
    )

    def find_cross_group_pairs(batch: DataFrame) -> DataFrame:
        labelled = with_component(batch.drop("leader"), components, "node", "group")
        with materialized_briefly(labelled) as grouped:
            if find_isolated:
                hot_members = materialize(
                    _get_unresolved_members(grouped, sketches).filter(
                        col("members") > _HOT_BUCKET_SIZE
                    )
                )
                if not hot_members.isEmpty():
                    texts = get_texts(hot_members, "node").join(
                        hot_members, "node", "left_semi"
                    )
                    isolated = find_isolated(hot_members, texts)
                    grouped = materialize(
                        grouped.join(isolated, ["bucket", "node"], "left_anti")
                    )
            axis_sizes = {"rows": col("members"), "columns": col("outsiders")}
            tile_counts = {
                axis: ceil(size / tile_side) for axis, size in axis_sizes.items()
            }
            if possible is None:
                unresolved = _get_unresolved_members(grouped, sketches).withColumns(
                    tile_counts
                )
                return stage(_across_groups(unresolved, plausible))
            unresolved = _get_unresolved_members(
                grouped, _with_buckets(sketches, grouped)
            ).withColumns(tile_counts)
            return stage(_across_groups(unresolved, plausible, possible))

    def drop_connected_pairs(pairs: DataFrame) -> DataFrame:
        for side in ("high", "low"):
            pairs = with_component(pairs, components, side, f"{side}_group")
        return pairs.filter(col("high_group") != col("low_group"))

    pending = union_all(
        [*map(find_cross_group_pairs, members), *map(drop_connected_pairs, candidates)]
    )
    pending, texts = (
        pending.join(seed_pairs, ["high", "low"], "left_anti").distinct(),
        None,
    )
    for select_pairs in (_deduplicate_by_group_pair, lambda pairs: pairs):
        pending = materialize(pending)
        if pending.isEmpty():
            break
        texts = get_texts(pending, "high", "low") if texts is None else texts
        selected = select_pairs(pending)
        group_edges = verify_pairs(selected, texts).select("high_group", "low_group")
        merges = star_components(group_edges.toDF("high", "low"))
        components = materialize(
            _apply_group_merges(components, "low", merges).unionByName(merges)
        )
        pending = pending.join(selected, ["high", "low"], "left_anti")
        pending = _apply_group_merges(
            _apply_group_merges(pending, "high_group", merges), "low_group", merges
        )
        pending = pending.filter(col("high_group") != col("low_group"))
    return components


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return each `bucket` with multiple nodes, where `others` is its size minus one."""
    sizes = entries.groupBy("bucket").agg((count("*") - 1).alias("others"))
    return sizes.filter(col("others") > 0)


def _find_hot_buckets(entries: DataFrame) -> DataFrame:
    """Return each hot `bucket`, where `others` is its size estimated from a sample of nodes."""
    sampled = entries.filter(pmod(xxhash64("node"), lit(_SAMPLE_INTERVAL)) == 0)
    hot_buckets = (
        sampled.groupBy("bucket")
        .count()
        .filter(col("count") >= _HOT_BUCKET_SAMPLE_COUNT)
    )
    return hot_buckets.select(
        "bucket", (col("count") * _SAMPLE_INTERVAL).alias("others")
    )


def _generate_candidate_pairs(
    passes: Sequence[DataFrame], plausible: PairPredicate
) -> DataFrame:
    """Return same-bucket pairs matching `plausible`, with one pass's shuffle on disk at a time."""
    fields, high_sketch = _flatten_for_join(passes[0], "sketch", "high")
    _, low_sketch = _flatten_for_join(passes[0], "sketch", "low")
    # Spark infers no filters from a CASE, so both join sides stay identical and reuse one shuffle.
    condition = when(col("high") > col("low"), plausible(high_sketch, low_sketch))

    def find_candidates(entries: DataFrame) -> DataFrame:
        high_df = entries.select("bucket", col("node").alias("high"), *fields)
        low_df = high_df.toDF(
            *[name.replace("high", "low", 1) for name in high_df.columns]
        )
        pairs = high_df.join(low_df.hint("merge"), "bucket").filter(condition)
        release_shuffle_files(entries.sparkSession)
        return pairs.select("high", "low").distinct()

    with ExitStack() as stack:
        results = []
        for pass_number, entries in enumerate(passes, 1):
            results.append(
                stack.enter_context(materialized_briefly(find_candidates(entries)))
            )
            if pass_number % _PASSES_PER_MERGE == 0 and pass_number < len(passes):
                with stack.pop_all():
                    merged = materialized_briefly(union_all(results).distinct())
                    results = [stack.enter_context(merged)]
        return stage(union_all(results).distinct())


def _canonical_pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    return greatest(a, b).alias("high"), least(a, b).alias("low")


def _join_bucket_leaders(entries: DataFrame) -> DataFrame:
    """Add the bucket's `leader` to each entry with `others` > 0, dropping the leader's own row."""
    with materialized_briefly(entries.filter(col("others") > 0)) as shared:
        collision_counts = shared.groupBy("node").agg(F.sum("others").alias("company"))
        leader = F.max(struct("company", "node"))["node"].alias("leader")
        leaders = shared.join(collision_counts, "node").groupBy("bucket").agg(leader)
        joined = lookup_join(shared.drop("others"), leaders, ["bucket"])
        return stage(joined.filter(col("node") != col("leader")))


def _filter_referenced_nodes(
    nodes: DataFrame, rows: DataFrame, *node_cols: str
) -> DataFrame:
    """Return the nodes referenced by any of the `node_cols` in `rows`."""
    node_ids = materialize(
        rows.select(explode(array(*node_cols)).alias("node")).distinct()
    )
    return materialize(nodes.join(broadcast_if_small(node_ids), "node", "left_semi"))


def _flatten_for_join(
    rows: DataFrame, col_name: str, side: str
) -> tuple[list[Column], Column]:
    """Return `col_name` as columns prefixed with `side`, and an expression that rebuilds it.

    Structs are flattened so the join does not extract their fields again on every use in each pair.
    """
    data_type = rows.schema[col_name].dataType
    if not isinstance(data_type, StructType):
        return [col(col_name).alias(f"{side}_{col_name}")], col(f"{side}_{col_name}")
    aliases = {field: f"{side}_{col_name}_{field}" for field in data_type.names}
    fields = [col(col_name)[field].alias(alias) for field, alias in aliases.items()]
    return fields, struct(
        *[col(alias).alias(field) for field, alias in aliases.items()]
    )


def _passing(pairs: DataFrame, values: DataFrame, test: PairPredicate) -> DataFrame:
    """Return the pairs whose rows in `values` (a node column and a value column) satisfy `test`."""
    (node_col, value_col), joined, value_by_side = values.columns, pairs, {}
    for side in ("low", "high"):
        fields, value_by_side[side] = _flatten_for_join(values, value_col, side)
        joined = lookup_join(
            joined, values.select(col(node_col).alias(side), *fields), [side], "inner"
        )
    return joined.filter(test(value_by_side["high"], value_by_side["low"])).select(
        *pairs.columns
    )


def _get_unresolved_members(grouped: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return members of multi-group buckets, with their sketches and the largest (`main`) group."""
    multi_group_buckets = (
        grouped.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("main"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    return lookup_join(
        lookup_join(grouped, multi_group_buckets, ["bucket"], "inner"),
        sketches,
        ["node"],
        "inner",
    )


def _with_buckets(sketches: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter sketches to the nodes in `entries` and add their sorted `buckets` from `entries`."""
    node_buckets = entries.groupBy("node").agg(
        sort_array(collect_list("bucket")).alias("buckets")
    )
    node_ids = broadcast_if_small(stage(entries.select("node").distinct()))
    return sketches.join(node_ids, "node", "left_semi").join(node_buckets, "node")


def _across_groups(
    unsettled: DataFrame,
    plausible: PairPredicate,
    possible: PairPredicate | None = None,
) -> DataFrame:
    """Return same-bucket, cross-group pairs that satisfy `plausible`, with both group IDs.

    Each bucket's pairs are partitioned into a `rows` by `columns` grid of tiles. `possible` is
    evaluated only in the first of the `buckets` that a pair's nodes share.
    """
    is_outside_main = col("group") != col("main")
    sketch_by_side = {}

    def assign_tiles(
        df: DataFrame, hash_axis: str, replicate_axis: str, side: str
    ) -> DataFrame:
        fields, sketch_by_side[side] = _flatten_for_join(df, "sketch", side)
        if possible:
            fields.append(col("buckets").alias(f"{side}_buckets"))
        return df.select(
            "bucket",
            pmod(xxhash64("node"), hash_axis).alias(hash_axis),
            explode(sequence(lit(0), col(replicate_axis) - 1)).alias(replicate_axis),
            col("node").alias(side),
            col("group").alias(f"{side}_group"),
            is_outside_main.alias(f"{side}_outside"),
            *fields,
        )

    a, b, a_group, b_group = map(col, ["a", "b", "a_group", "b_group"])
    is_new_pair = (a_group != b_group) & (~col("a_outside") | (a < b))
    non_main = assign_tiles(unsettled.filter(is_outside_main), "columns", "rows", "b")
    members = assign_tiles(unsettled, "rows", "columns", "a")
    tile_keys = ["bucket", "rows", "columns"]
    condition = is_new_pair & plausible(sketch_by_side["a"], sketch_by_side["b"])
    if possible:
        is_first_bucket = get(array_intersect("a_buckets", "b_buckets"), 0) == col(
            "bucket"
        )
        condition = when(
            condition,
            when(is_first_bucket, possible(sketch_by_side["a"], sketch_by_side["b"])),
        )
        members = repartition_for_fanout(members, *tile_keys)
        non_main = repartition_for_fanout(non_main, *tile_keys).hint("merge")
    return (
        members.join(non_main, tile_keys)
        .filter(condition)
        .select(
            *_canonical_pair(a, b),
            when(a > b, a_group).otherwise(b_group).alias("high_group"),
            when(a > b, b_group).otherwise(a_group).alias("low_group"),
        )
        .distinct()
    )


def _apply_group_merges(
    rows: DataFrame, group_col: str, merges: DataFrame
) -> DataFrame:
    """Replace each ID in `group_col` with the ID of the group it was merged into, if any."""
    merged = with_component(rows, merges, group_col, "merged")
    return merged.withColumn(group_col, col("merged")).drop("merged")


def _deduplicate_by_group_pair(pairs: DataFrame) -> DataFrame:
    min_pair = F.min(struct(*pairs.columns)).alias("pair")
    return pairs.groupBy("high_group", "low_group").agg(min_pair).select("pair.*")
