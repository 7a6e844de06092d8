"""Session-level and user-level fact tables for dashboards.

Each source is pre-aggregated by session or user before it is joined, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, datediff, struct, when

from tillscope.domain import STAGE_FLAGS
from tillscope.functions.clock import date_of, seconds_between
from tillscope.functions.labels import all_not_null, is_true
from tillscope.functions.numbers import (
    as_double,
    to_money_total,
    money_sum,
    zero_if_null,
)
from tillscope.funnels.stages import event_flags, stage_flag_aggs, rollup_flag_aggs
from tillscope.preparation.events import deduplicate_events


def _aggregate_orders(orders: DataFrame, group_key: str) -> DataFrame:
    return orders.groupBy(group_key).agg(
        count("*").alias("orders"),
        money_sum("revenue").alias("revenue"),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )


def session_facts(
    sessions: DataFrame, users: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per session with its source, user attributes, stage flags and order totals."""
    session_activity = (
        deduplicate_events(events, "session_id", "product_id", "event_type")
        .groupBy("session_id", "product_id")
        .agg(count("*").alias("events"), *stage_flag_aggs(event_flags()))
        .groupBy("session_id")
        .agg(
            F.sum("events").alias("events"),
            count("product_id").alias("products"),
            *rollup_flag_aggs(STAGE_FLAGS),
        )
    )
    duration = as_double(seconds_between("session_start", "session_end"))
    return (
        sessions.join(
            users.select("user_id", "state", "acquisition_channel"), "user_id", "left"
        )
        .join(session_activity, "session_id", "left")
        .join(_aggregate_orders(orders, "session_id"), "session_id", "left")
        .select(
            "session_id",
            "user_id",
            date_of("session_start").alias("session_date"),
            when(duration >= 0, duration).alias("duration_seconds"),
            "traffic_source",
            "state",
            "acquisition_channel",
            zero_if_null("events").alias("events"),
            zero_if_null("products").alias("products"),
            *[is_true(flag).alias(flag) for flag in STAGE_FLAGS],
            zero_if_null("orders").alias("orders"),
            to_money_total("revenue").alias("revenue"),
        )
    )


def user_facts(users: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per user with activity, first source, order totals and days to first order."""
    session_struct = struct("session_start", "session_id", "traffic_source")
    first_session = F.min(when(all_not_null("session_start"), session_struct))
    user_activity = sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        count_distinct(date_of("session_start")).alias("active_days"),
        first_session["traffic_source"].alias("first_source"),
    )
    return (
        users.join(user_activity, "user_id", "left")
        .join(_aggregate_orders(orders, "user_id"), "user_id", "left")
        .select(
            "user_id",
            "acquisition_channel",
            "signup_date",
            zero_if_null("sessions").alias("sessions"),
            zero_if_null("active_days").alias("active_days"),
            "first_source",
            zero_if_null("orders").alias("orders"),
            to_money_total("revenue").alias("revenue"),
            "first_order_at",
            "last_order_at",
            datediff(date_of("first_order_at"), "signup_date").alias(
                "days_to_first_order"
            ),
        )
    )
