"""Session path analysis across funnel stages and between products."""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    length,
    lit,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillscope.domain import ADD, FFL_SUBMITTED, PURCHASE, REMOVE, VIEW
from tillscope.functions.labels import all_not_null, is_true, map_lookup
from tillscope.functions.numbers import clamp, safe_divide
from tillscope.operators.chains import expected_reward
from tillscope.operators.joins import union_all
from tillscope.operators.ordered import with_window_measures, following, previous
from tillscope.preparation.events import deduplicate_events, has_event_type
from tillscope.sources.folders import materialize

_EVENT_SORT_COLUMNS = ["event_timestamp", "event_id"]

# Paths are encoded as one letter per step. The codes preserve the sort order of the event types.
_EVENT_TYPE_CODES = dict(
    zip(sorted([VIEW, ADD, REMOVE, FFL_SUBMITTED, PURCHASE]), ascii_lowercase)
)


def get_top_session_paths(events: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most common event type sequences, collapsing consecutive repeats."""
    fragments = materialize(_build_path_fragments(events))
    complete_paths = fragments.filter(col("slice").isNull()).select(
        col("piece").alias("path"), "sessions"
    )
    partial_paths = fragments.filter(all_not_null("slice"))
    split_sessions = partial_paths.groupBy("session_id").agg(
        F.sum(length("piece")).alias("steps")
    )
    path_lengths = union_all(
        [
            complete_paths.withColumn("steps", length("path")),
            split_sessions.withColumn("sessions", lit(1)),
        ]
    )

    # Reassemble an oversized session's path only if it could rank in the top k. A path's frequency
    # is bounded by the total number of sessions with the same path length.
    top_counts = [
        row.sessions
        for row in complete_paths.select("sessions").sort(desc("sessions")).head(k)
    ]
    candidate_lengths = (
        path_lengths.groupBy("steps")
        .agg(F.sum("sessions").alias("sessions"))
        .filter(col("sessions") >= (top_counts[-1] if len(top_counts) == k else 0))
    )
    candidate_sessions = split_sessions.join(candidate_lengths, "steps", "left_semi")
    reassembled_paths = (
        partial_paths.join(candidate_sessions, "session_id", "left_semi")
        .groupBy("session_id")
        .agg(
            _concat_ordered("piece", ["slice"]).alias("path"), lit(1).alias("sessions")
        )
    )

    order_by = [desc("sessions"), "path"]
    event_type_by_code = {
        code: event_type for event_type, code in _EVENT_TYPE_CODES.items()
    }
    decoded_path = transform(
        split("path", ""), lambda c: map_lookup(c, event_type_by_code, "string")
    )
    return (
        union_all([complete_paths, reassembled_paths])
        .groupBy("path")
        .agg(F.sum("sessions").alias("sessions"))
        .orderBy(*order_by)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
        .select(
            "position",
            array_join(decoded_path, ">").alias("path"),
            "sessions",
            safe_divide("sessions", path_lengths.agg(F.sum("sessions")).scalar()).alias(
                "share"
            ),
        )
    )


def _concat_ordered(column: str, order_by: list[str]) -> Column:
    """Concatenate the group's values of `column`, sorted by `order_by`."""
    return array_join(sort_array(collect_list(struct(*order_by, column)))[column], "")


def _build_path_fragments(events: DataFrame) -> DataFrame:
    """Return session counts per complete path, plus one fragment per `slice` of each oversized session."""
    valid_events = events.filter(
        has_event_type(*_EVENT_TYPE_CODES)
        & all_not_null("session_id", "event_timestamp")
    )
    event_code = map_lookup(col("event_type"), _EVENT_TYPE_CODES, "string")
    steps = deduplicate_events(
        valid_events.withColumn("letter", event_code),
        "session_id",
        "event_timestamp",
        "letter",
    )
    return (
        with_window_measures(
            steps,
            ["session_id"],
            _EVENT_SORT_COLUMNS,
            {"letter_before": previous("letter")},
        )
        .filter(~col("letter").eqNullSafe(col("letter_before")))
        .groupBy("session_id", "slice")
        .agg(_concat_ordered("letter", _EVENT_SORT_COLUMNS).alias("piece"))
        .withColumn("session_id", when(all_not_null("slice"), col("session_id")))
        .groupBy("session_id", "slice", "piece")
        .agg(count("*").alias("sessions"))
    )


def compute_purchase_probability(events: DataFrame) -> DataFrame:
    """Estimate the probability that a view of each product eventually leads to a purchase.

    Browsing is modelled as a Markov chain: each view transitions to another view, a purchase or an
    exit. `direct_chance` is the one-step purchase probability; `chance` allows any number of steps.
    """
    columns = ["session_id", "product_id", "event_timestamp"]
    valid_events = events.filter(
        has_event_type(VIEW, PURCHASE) & all_not_null(*columns)
    )
    steps = valid_events.select(
        "event_id", *columns, has_event_type(PURCHASE).alias("buys")
    )
    lead_measures = {
        f"next_{name}": following(name) for name in ("event_id", "product_id", "buys")
    }
    # Duplicate events are adjacent after sorting, so keeping the last deduplicates without another shuffle.
    is_last_occurrence = ~col("event_id").eqNullSafe(col("next_event_id"))
    transitions = materialize(
        with_window_measures(steps, ["session_id"], _EVENT_SORT_COLUMNS, lead_measures)
        .filter(is_last_occurrence & ~col("buys"))
        .groupBy(
            col("product_id").alias("state"),
            when(~col("next_buys"), col("next_product_id")).alias("target"),
        )
        .agg(count("*").alias("weight"), count_if(is_true("next_buys")).alias("gain"))
    )
    direct_probabilities = transitions.groupBy("state").agg(
        F.sum("weight").alias("views"),
        safe_divide(F.sum("gain"), F.sum("weight")).alias("direct_chance"),
    )
    return direct_probabilities.join(
        expected_reward(transitions), "state", "left"
    ).select(
        col("state").alias("product_id"),
        "views",
        "direct_chance",
        clamp(greatest("value", "direct_chance"), 0.0, 1.0).alias("chance"),
    )
