"""Distributed solvers for absorbing Markov chains.

Each row of `transitions` goes from `state` to `target` with probability proportional to its
`weight`. A null target absorbs the walk, and only such rows have a reward (`gain`), on the same
scale as the weights. Absorption must be reachable from every state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import as_double, clamp, zero_if_null, safe_divide
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ordered import with_window_measures, sum_before
from tillscope.sources.folders import materialize

_STEPS_PER_PASS = 10

# A state is slow if more than this fraction of its walks remains unabsorbed after a pass.
_SLOW_STATE_THRESHOLD = 0.05

# Once at most this fraction of the values is still changing, only their residuals are propagated.
_SPARSE_UPDATE_FRACTION = 0.1


def expected_reward(
    transitions: DataFrame,
    tolerance: float = 1e-11,
    shortcuts_per_pass: int = 5_000_000,
) -> DataFrame:
    """Compute the expected reward (`value`) of a random walk starting from each `state`.

    Uses value iteration and also tracks the fraction of unabsorbed walks (`open`). That fraction
    bounds the error, as does the last step's residual times the expected walk length. Iteration
    stops only when one of these bounds is below `tolerance` for every state.

    After a pass that converges slowly, some slow states are bypassed, adding transitions up to the
    larger of `shortcuts_per_pass` and the chain's initial size. After a pass that converges
    quickly, the values are extrapolated, which saves about half of the steps.
    """
    chain = _normalize_transitions(transitions)
    shortcut_budget = max(shortcuts_per_pass, chain.count())
    values = (
        chain.select("state")
        .distinct()
        .withColumns({"value": lit(0.0), "open": lit(1.0)})
    )
    prev_max_open, steps, extrapolations = 1.0, 0, 0
    while True:
        values = _run_iteration_pass(chain, values)
        steps = steps + _STEPS_PER_PASS
        max_open, num_states = values.agg(
            zero_if_null(F.max("open")), count("*")
        ).first()
        if max_open * (1 + extrapolations) <= tolerance:
            return values.select("state", "value")
        if max_open <= _SLOW_STATE_THRESHOLD * prev_max_open:
            # The expected walk length is at most steps / (1 - max_open). Half of the tolerance
            # covers residuals that are already negligible, and half those that become so later.
            is_unconverged = F.abs("gained") > tolerance / 2 * (1 - max_open) / steps
            if (
                values.filter(is_unconverged).count()
                <= _SPARSE_UPDATE_FRACTION * num_states
            ):
                return _propagate_residuals(chain, values, is_unconverged)
            values = _extrapolate_values(values)
            extrapolations = extrapolations + 1
        else:
            slow_states = values.filter(
                col("open") > _SLOW_STATE_THRESHOLD * prev_max_open
            ).select("state")
            chain = _bypass_slow_states(chain, slow_states, shortcut_budget)
        prev_max_open = max_open


def expected_visits_and_rewards(
    transitions: DataFrame, states_per_block: int = 256
) -> DataFrame:
    """Compute the expected `visits` to each `state` and expected `gain` of a walk starting there.

    A state's visit count equals the expected reward in a copy of the chain with a reward of 1 per
    visit. The copies are solved one block at a time using joins, so no task holds a whole chain.
    """
    totals = transitions.groupBy("state").agg(F.sum("weight").alias("total"))
    states = materialize(totals.withColumn("number", monotonically_increasing_id()))
    targets = states.select(col("state").alias("target"), col("number").alias("next"))
    indexed = lookup_join(
        lookup_join(transitions, states, ["state"]), targets, ["target"]
    )
    indexed = materialize(indexed.select("number", "next", "weight", "gain"))

    def build_state_key(copy_id: Column, id_column: str) -> Column:
        return concat(copy_id.cast("string"), lit(":"), col(id_column).cast("string"))

    state_id = col("number")
    base_copy_id = lit(-1)
    endpoint_keys = {
        "state": build_state_key(col("copy"), "number"),
        "target": build_state_key(col("copy"), "next"),
    }
    result_keys = union_all(
        states.select(
            "number",
            lit(name).alias("name"),
            build_state_key(copy_id, "number").alias("state"),
        )
        for name, copy_id in (("visits", state_id), ("gain", base_copy_id))
    )
    num_blocks = max(1, -(-states.count() // states_per_block))
    block_results = []
    for block in range(num_blocks):
        block_states = states.filter(pmod(F.hash("state"), lit(num_blocks)) == block)
        block_states = block_states.withColumn("copy", state_id)
        chain_copies = [
            indexed.drop("gain").crossJoin(broadcast(block_states.select("copy"))),
            block_states.select(
                "copy", "number", lit(0).alias("weight"), col("total").alias("gain")
            ),
        ]
        if block == 0:
            chain_copies.append(indexed.withColumn("copy", base_copy_id))
        values = expected_reward(union_all(chain_copies).withColumns(endpoint_keys))
        block_results.append(materialize(result_keys.join(values, "state")))

    results = (
        union_all(block_results)
        .groupBy("number")
        .pivot("name", ["visits", "gain"])
        .sum("value")
    )
    return states.join(results, "number").select("state", "visits", "gain")


def _run_iteration_pass(chain: DataFrame, values: DataFrame) -> DataFrame:
    """Run one pass, adding the last step's residual (`gained`) and absorbed fraction (`ended`)."""
    for _ in range(_STEPS_PER_PASS - 1):
        values = _step(chain, values)
    values = materialize(values)
    combined = union_all(
        [_step(chain, values), values.toDF("state", "old_value", "old_open")]
    )
    current, previous = (
        {name: zero_if_null(F.sum(prefix + name)) for name in ("value", "open")}
        for prefix in ("", "old_")
    )
    return materialize(
        combined.groupBy("state").agg(
            *[total.alias(name) for name, total in current.items()],
            (current["value"] - previous["value"]).alias("gained"),
            (previous["open"] - current["open"]).alias("ended"),
        )
    )


def _extrapolate_values(values: DataFrame) -> DataFrame:
    """Extrapolate values, assuming unabsorbed walks earn the same reward as those just absorbed.

    The error is at most the unabsorbed fraction.
    """
    estimated_reward = clamp(zero_if_null(safe_divide("gained", "ended")), -1.0, 1.0)
    return values.withColumn("value", col("value") + col("open") * estimated_reward)


def _propagate_residuals(
    chain: DataFrame, values: DataFrame, is_unconverged: Column
) -> DataFrame:
    """Propagate residuals (`gained`) of unconverged states to predecessors until all converge."""
    deltas = values.filter(is_unconverged).select(
        "state", lit(0.0).alias("value"), "gained"
    )
    deltas = materialize(deltas)
    weighted_residuals = [
        (col("weight") * col("gained")).alias(name) for name in ("value", "gained")
    ]
    while not deltas.filter(is_unconverged).isEmpty():
        residuals = deltas.filter(is_unconverged).select(
            col("state").alias("target"), "gained"
        )
        propagated = lookup_join(chain, residuals, ["target"], "inner").select(
            "state", *weighted_residuals
        )
        deltas = materialize(
            union_all(
                [
                    propagated,
                    deltas.withColumn("gained", when(~is_unconverged, col("gained"))),
                ]
            )
            .groupBy("state")
            .agg(F.sum("value").alias("value"), F.sum("gained").alias("gained"))
        )
    return (
        union_all([values, deltas]).groupBy("state").agg(F.sum("value").alias("value"))
    )


def _step(chain: DataFrame, values: DataFrame) -> DataFrame:
    """Run one value iteration step, prepending one transition to every walk."""
    non_absorbing = chain.filter(all_not_null("target")).select(
        "state", "target", "weight"
    )
    joined = lookup_join(
        non_absorbing, values.withColumnRenamed("state", "target"), ["target"], "inner"
    )
    weighted = [(col("weight") * col(name)).alias(name) for name in ("value", "open")]
    absorbing = chain.filter(col("target").isNull()).withColumnRenamed("gain", "value")
    return (
        union_all([joined.select("state", *weighted), absorbing])
        .groupBy("state")
        .agg(F.sum("value").alias("value"), F.sum("open").alias("open"))
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay a walk, and normalize each state's weights to sum to 1."""
    merged = (
        transitions.filter(~is_true(col("state") == col("target")))
        .groupBy("state", "target")
        .agg(F.sum("weight").alias("weight"), F.sum("gain").alias("gain"))
    )
    totals = merged.groupBy("state").agg(F.sum("weight").alias("total"))
    normalized = {name: col(name) / col("total") for name in ("weight", "gain")}
    return materialize(
        lookup_join(merged, totals, ["state"]).withColumns(normalized).drop("total")
    )


def _bypass_slow_states(
    chain: DataFrame, slow_states: DataFrame, shortcut_budget: int
) -> DataFrame:
    """Replace transitions into some slow states with shortcuts to their successors, cheapest first.

    The solution is unchanged, but long paths and cycles converge in fewer steps. A state with no
    incoming transition from a slow state is not on a slow cycle, so its transitions are kept. This
    makes a hub cheap to bypass once its low-degree neighbours have been bypassed.
    """

    def flag_states(
        df: DataFrame, endpoint: str, states: DataFrame, flag: str
    ) -> DataFrame:
        return lookup_join(
            df, states.toDF(endpoint).withColumn(flag, lit(True)), [endpoint]
        )

    flagged = flag_states(
        flag_states(chain, "state", slow_states, "from_slow"),
        "target",
        slow_states,
        "to_slow",
    )
    slow_targets = (
        flagged.filter(all_not_null("from_slow", "to_slow")).select("target").distinct()
    )
    flagged = materialize(flag_states(flagged, "state", slow_targets, "from_entered"))

    in_degrees = (
        flagged.filter(all_not_null("from_entered", "to_slow"))
        .groupBy("target")
        .count()
    )
    out_degrees = chain.groupBy(col("state").alias("target")).agg(
        count("*").alias("exits")
    )
    costs = in_degrees.join(out_degrees, "target").select(
        "target", (as_double("count") * col("exits")).alias("cost"), lit(0).alias("all")
    )
    selected = with_window_measures(
        materialize(costs), ["all"], ["cost", "target"], {"spent": sum_before("cost")}
    )
    selected = selected.filter(
        (col("spent") == 0) | (col("spent") + col("cost") <= shortcut_budget)
    )

    flagged = flag_states(flagged, "target", selected.select("target"), "to_chosen")
    is_replaced = all_not_null("from_entered", "to_chosen")
    shortcuts = (
        flagged.filter(is_replaced)
        .select("state", col("target").alias("via"), col("weight").alias("share"))
        .join(chain.withColumnRenamed("state", "via"), "via")
        .withColumns({name: col(name) * col("share") for name in ("weight", "gain")})
    )
    return _normalize_transitions(union_all([flagged.filter(~is_replaced), shortcuts]))
