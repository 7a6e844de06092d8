"""Tests for the skew-resistant operators, compared against simple reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    last,
    least,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparing import assert_rows_equal, collect_rows
from tillscope.operators import chains, ordered
from tillscope.operators.batches import compute_batch_limits, key_range_predicate
from tillscope.operators.calendar import build_date_spine
from tillscope.operators.chains import expected_reward, expected_visits_and_rewards
from tillscope.operators.components import connected_components
from tillscope.operators.joins import (
    join_null_safe,
    join_to_stream,
    lookup_join,
    salted_lookup_join,
)
from tillscope.operators.ranking import first_per_key, last_per_key
from tillscope.sources.extracts import create_literal_table


def table(spark, schema: str, rows):
    names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_table(spark, [dict(zip(names, row)) for row in rows], schema)


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows share one key and time, with some nulls."""
    row_id = col("id")
    return spark.range(num_rows).select(
        "id",
        when(row_id % 3 == 0, 0).when(row_id % 7 > 0, row_id % 50).alias("key"),
        when(row_id % 3 == 0, 5)
        .when(row_id % 11 > 0, xxhash64(row_id) % 9)
        .alias("time"),
        when(row_id % 13 < 2, row_id).alias("value"),
    )


@pytest.mark.parametrize("slice_rows", ["1", "7", "100000"])
def test_window_measures_match_native_window(spark, settings, slice_rows):
    df = make_skewed_df(spark, 1500)
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.sum("value").over(Window.partitionBy("key")),
        last("value", True).over(preceding_window),
        first("value", True).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    measure_fns = (
        ordered.sum_before,
        ordered.group_total,
        ordered.previous,
        ordered.following,
    )
    measures = {fn.__name__: fn("value") for fn in measure_fns}
    with settings({ordered.SLICE_ROWS_SETTING: slice_rows}):
        actual = ordered.with_window_measures(df, ["key"], ["time", "id"], measures)
    assert_rows_equal(actual.drop("slice"), collect_rows(expected))


def test_window_measures_split_hot_key_with_tied_timestamps(spark):
    measures = {"before": ordered.previous("value")}
    sliced_df = ordered.with_window_measures(
        make_skewed_df(spark, 900_000), ["key"], ["time", "id"], measures
    )
    max_slice_rows = (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 60_000


def test_slices_are_independent_of_input_partitioning(spark, settings):
    df = make_skewed_df(spark, 3000)
    measures = {"before": ordered.previous("value")}
    with settings({ordered.SLICE_ROWS_SETTING: "20"}):
        original, repartitioned = (
            collect_rows(
                ordered.with_window_measures(
                    input_df, ["key"], ["time", "id"], measures
                ).select("id", "slice")
            )
            for input_df in (df, df.repartition(5))
        )
    assert len({slice_id for _, slice_id in original}) > 20
    assert_rows_equal(repartitioned, original)


def test_date_spine_covers_every_day_for_each_series(spark):
    df = table(
        spark, "series string, day date", [("a", "2026-03-07"), (None, "2026-03-09")]
    )
    days = [date(2026, 3, day) for day in (7, 8, 9)]
    assert_rows_equal(build_date_spine(df, "series", "day"), product(["a", None], days))


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, settings):
    fact_df = spark.range(8000).withColumn(
        "key", when(col("id") > 0, least("id", lit(2)))
    )
    lookup_df = table(spark, "key long, name string", [(2, "hot"), (3, "unused")])
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(no_broadcast_or_aqe_conf):
        joined_df = salted_lookup_join(fact_df, lookup_df, ["key"], by="id")
        actual = collect_rows(joined_df.select("name", spark_partition_id()))
    assert Counter(name for name, _ in actual) == {"hot": 7998, None: 2}
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 4000


def test_key_range_predicate_covers_batch_with_few_extra_keys(spark):
    batch_df = table(spark, "id long", [(5,), (None,), (9990,), (9993,)])
    filtered_df = spark.range(10_000).where(key_range_predicate(batch_df, "id"))
    assert_rows_equal(filtered_df, zip([5, 9990, 9991, 9992, 9993]))


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark, settings):
    fact_df = make_skewed_df(spark, 60_000).withColumn("key", col("key") * col("id"))
    totals_df = fact_df.groupBy("key").agg(count("*").alias("rows"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(skew_join_conf):
        joined_df = lookup_join(fact_df, totals_df, ["key"]).select("id", "rows")
        actual = collect_rows(joined_df)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_rows_equal(
        actual,
        collect_rows(fact_df.join(totals_df, "key", "left").select("id", "rows")),
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    left = table(spark, "key int", [(1,), (None,)])
    right = table(spark, "key int, name string", [(1, "one"), (None, "none")])
    assert_rows_equal(
        join_null_safe(left, right, ["key"]), [(1, "one"), (None, "none")]
    )
    assert_rows_equal(lookup_join(left, right, ["key"]), [(1, "one"), (None, None)])


def test_salted_join_above_broadcast_limit_matches_plain_join(spark):
    fact_df = make_skewed_df(spark, 500)
    lookup_df = spark.range(40).selectExpr("id AS key", "-id AS name")
    salted_df = join_to_stream(fact_df, lookup_df, "key", broadcast_rows=0)
    assert_rows_equal(salted_df, collect_rows(fact_df.join(lookup_df, "key")))


def test_first_and_last_per_key_sort_nulls_first_and_return_whole_rows(spark):
    versions = [(1, None, 9, "a"), (1, 2, 1, "b"), (1, 2, 3, None)]
    df = table(spark, "key int, time int, id int, note string", versions)
    assert_rows_equal(first_per_key(df, ["key"], ["time", "id"]), [(1, None, 9, "a")])
    assert_rows_equal(last_per_key(df, ["key"], ["time", "id"]), [(1, 2, 3, None)])


def test_batch_limits_end_at_exact_maximum(spark):
    assert compute_batch_limits(spark.range(3000), "id", 3) == pytest.approx(
        [1000, 2000, 2999], abs=60
    )
    assert (
        compute_batch_limits(spark.range(2**62 + 1, 2**62 + 4), "id", 3)[-1]
        == 2**62 + 3
    )
    assert compute_batch_limits(spark.range(0), "id", 3) == []


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(400)] + [
        (2**63 - 1, n) for n in range(1000, 1300)
    ]
    edges += [(rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(170)]
    groups = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = groups[src] | groups[dst]
        groups.update(dict.fromkeys(merged, merged))

    actual = {}
    degenerate_edges = [(5000, 5000), (5001, None), *edges[:20]]
    components_df = connected_components(
        table(spark, "a long, b long", edges + degenerate_edges)
    )
    for node, component in collect_rows(components_df):
        actual.setdefault(component, []).append(node)
    expected = {frozenset(group) for group in groups.values() if len(group) > 1}
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_expected_reward_converges_on_long_path_and_high_probability_cycle(spark):
    rng = random.Random(4)
    transitions = [(n, n + 1, 1, 0) for n in range(150)]
    transitions += [
        (150, 151, 10**6, 0),
        (151, 150, 10**6, 0),
        (151, 151, 10**9, 0),
        (151, None, 4, 1),
    ]
    for state in range(152, 180):
        transitions += [
            (state, rng.randrange(180), rng.randrange(1, 9), 0) for _ in range(4)
        ]
        transitions += [(state, None, 5, rng.randrange(3))]
    coefficients = np.zeros((180, 180))
    rewards = np.zeros(180)
    for state, target, weight, reward in transitions:
        coefficients[state, state] += weight
        rewards[state] += reward
        if target is not None:
            coefficients[state, target] -= weight

    actual = expected_reward(
        table(spark, "state int, target int, weight long, gain long", transitions)
    )
    assert_rows_equal(
        actual, enumerate(np.linalg.solve(coefficients, rewards).tolist())
    )


def test_small_slow_converging_cycle_does_not_inflate_iteration_count(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    original_step = chains._step
    step_calls = []
    weights = np.zeros((32, 32), int)
    rewards = rng.integers(0, 60, 32)
    weights[:30, :30] = rng.integers(1, 6, (30, 30))
    weights[30, 31], weights[31, 30], rewards[30:] = 30, 30, (0, 60)
    transitions = [
        (src, dst, int(weights[src, dst]), 0)
        for src, dst in np.argwhere(weights).tolist()
    ]
    transitions += [
        (state, None, 60, int(reward)) for state, reward in enumerate(rewards)
    ]
    monkeypatch.setattr(
        chains, "_step", lambda *dfs: step_calls.append(1) or original_step(*dfs)
    )

    actual = expected_reward(
        table(spark, "state int, target int, weight long, gain long", transitions)
    )
    expected = np.linalg.solve(np.diag(weights.sum(axis=1) + 60) - weights, rewards)
    assert dict(collect_rows(actual)) == pytest.approx(
        dict(enumerate(expected)), abs=1e-11
    )
    assert len(step_calls) <= 20


def test_expected_reward_solves_cycle_between_hubs_too_costly_to_eliminate(spark):
    transitions = [(0, 1, 10**9, 0), (1, 0, 10**9, 0), (0, None, 4, 1)]
    for leaf, hub in product(range(2, 3000), (0, 1)):
        transitions += [(hub, leaf, 1000, 0), (leaf, hub, 1000, 0)]
    transitions_df = table(
        spark, "state int, target int, weight long, gain long", transitions
    )
    assert_rows_equal(
        expected_reward(transitions_df, shortcuts_per_pass=0),
        [(n, 0.25) for n in range(3000)],
    )


def test_expected_visits_are_solved_without_collecting_chain_into_one_task(
    spark, monkeypatch
):
    for method_name in ("applyInPandas", "applyInArrow"):
        monkeypatch.setattr(f"pyspark.sql.GroupedData.{method_name}", None)
    rows = [("a", "a", 2, 0), ("a", "b", 1, 0), ("a", None, 1, 0)]
    rows += [("b", "a", 1, 0), ("b", None, 9, 9)]
    transitions_df = spark.createDataFrame(
        rows, "state string, target string, weight long, gain long"
    )
    assert_rows_equal(
        expected_visits_and_rewards(transitions_df),
        [("a", 40 / 19, 9 / 19), ("b", 20 / 19, 18 / 19)],
    )
