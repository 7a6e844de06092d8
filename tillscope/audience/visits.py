"""Inactivity-based sessionization, for analyses that cannot rely on the tracker's session ids."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
)

from tillscope.domain import PURCHASE
from tillscope.functions.clock import time_bucket_index
from tillscope.functions.labels import all_not_null, is_true
from tillscope.operators.joins import lookup_join
from tillscope.preparation.events import deduplicate_events, has_event_type
from tillscope.sources.folders import materialize


def sessionize(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Return one row per user and visit, where inactivity longer than `gap` starts a new visit.

    A user's events in the same `gap`-wide time bucket always belong to the same visit. Visits are
    therefore numbered over active buckets rather than events, so the window partition size is
    bounded by the time range regardless of how many events a user has.
    """
    event_time = col("event_timestamp")
    bucket_keys = ["user_id", "slot"]
    valid_events = events.filter(all_not_null("user_id", "event_timestamp")).withColumn(
        "purchased", is_true(has_event_type(PURCHASE))
    )
    session_buckets = materialize(
        deduplicate_events(
            valid_events, "user_id", "session_id", "event_timestamp", "purchased"
        )
        .groupBy(
            "user_id", time_bucket_index(event_time, gap).alias("slot"), "session_id"
        )
        .agg(
            F.min(event_time).alias("start"),
            F.max(event_time).alias("end"),
            count("*").alias("events"),
            bool_or("purchased").alias("purchased"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_visit = is_true(col("start") - lag("end").over(user_window) <= lit(gap))
    visit_numbers = (
        session_buckets.groupBy(*bucket_keys)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("opens_visit", ~is_same_visit)
        .select(
            *bucket_keys,
            count_if("opens_visit").over(user_window).alias("visit_number"),
        )
    )
    return (
        lookup_join(session_buckets, visit_numbers, bucket_keys)
        .groupBy("user_id", "visit_number")
        .agg(
            F.min("start").alias("visit_start"),
            F.max("end").alias("visit_end"),
            F.sum("events").alias("events"),
            count_distinct("session_id").alias("tracked_sessions"),
            bool_or("purchased").alias("purchased"),
        )
    )
