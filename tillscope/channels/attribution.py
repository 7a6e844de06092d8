"""Attribute orders to the traffic sources of the sessions that preceded them.

An order's touchpoints are its user's sessions in the lookback window. Joining orders to sessions
would produce a per-user cross product, which explodes for shared logins. Instead, a sweep-line
approach adds each window's start and end to the user's timeline and computes running totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from tillscope.channels.acquisition import CHANNEL_COLUMN
from tillscope.functions.labels import all_not_null
from tillscope.functions.numbers import as_double, zero_if_null, safe_divide
from tillscope.operators.joins import union_all
from tillscope.operators.ordered import (
    WindowMeasure,
    with_window_measures,
    following,
    previous,
    sum_before,
)
from tillscope.sources.folders import materialize

LOOKBACK = timedelta(days=30)

# Timeline marker types. Rows with equal timestamps sort in this order, which makes both bounds of
# the lookback window inclusive.
_START, _SESSION, _END = -1, 0, 1

# Sum shares as decimals so that a window's end delta cancels its start delta exactly.
_SHARE_TYPE = "decimal(27,18)"


def _build_lookback_boundaries(orders: DataFrame, lookback: timedelta) -> DataFrame:
    order_time = col("order_timestamp")
    boundaries = stack(
        lit(2), lit(_START), order_time - lit(lookback), lit(_END), order_time
    )
    return orders.filter(all_not_null("user_id", "order_timestamp")).select(
        "*", col("order_id").alias("id"), boundaries.alias("mark", "at")
    )


def _scan_user_timelines(
    boundaries: DataFrame, sessions: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    touchpoints = sessions.filter(
        all_not_null("user_id", "session_start", "traffic_source")
    ).select(
        "user_id",
        "traffic_source",
        col("session_id").alias("id"),
        lit(_SESSION).alias("mark"),
        col("session_start").alias("at"),
        lit(1).alias("touch"),
    )
    return with_window_measures(
        union_all([touchpoints, boundaries]),
        ["user_id"],
        ["at", "mark", "id"],
        measures,
    )


def with_touchpoints(
    orders: DataFrame, sessions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Add each order's touchpoint count (`touches`), `first_source` and `last_source`."""
    measures = {
        "seen": sum_before("touch"),
        "first_source": following("traffic_source"),
        "last_source": previous("traffic_source"),
    }

    def value_at_boundary(boundary: int, column: str) -> Column:
        return F.max(when(col("mark") == boundary, col(column)))

    touch_count = value_at_boundary(_END, "seen") - value_at_boundary(_START, "seen")
    order_touchpoints = (
        _scan_user_timelines(
            _build_lookback_boundaries(orders, lookback), sessions, measures
        )
        .filter(col("mark") != _SESSION)
        .groupBy(col("id").alias("order_id"))
        .agg(
            touch_count.alias("touches"),
            value_at_boundary(_START, "first_source").alias("first_source"),
            value_at_boundary(_END, "last_source").alias("last_source"),
        )
        .filter(col("touches") > 0)
    )
    return orders.join(order_touchpoints, "order_id", "left").withColumn(
        "touches", zero_if_null("touches")
    )


def first_last_touch(
    orders: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each order with its first- and last-touch sources and the buyer's signup channel."""
    return (
        with_touchpoints(orders, sessions, lookback)
        .join(users, "user_id", "left")
        .select(
            "order_id",
            "revenue",
            CHANNEL_COLUMN,
            "touches",
            "first_source",
            "last_source",
        )
    )


def compute_linear_attribution(
    orders: DataFrame, sessions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute orders and revenue to sources, splitting each order equally across its touchpoints.

    The per-touchpoint share is added at the start of the order's lookback window and subtracted at
    its end, so a session's credit is the running total at its position in the timeline. Orders
    with no touchpoints are attributed to the null source.
    """
    credit_cols = {
        "credited_orders": lit(1),
        "credited_revenue": zero_if_null("revenue"),
    }
    orders_with_touches = materialize(
        with_touchpoints(orders, sessions, lookback).select(
            "order_id", "user_id", "order_timestamp", "revenue", "touches"
        )
    )
    sign = when(col("mark") == _START, 1).otherwise(-1)
    credit_deltas = _build_lookback_boundaries(
        orders_with_touches.filter(col("touches") > 0), lookback
    ).withColumns(
        {
            f"switch_{name}": safe_divide(sign * total_credit, "touches").cast(
                _SHARE_TYPE
            )
            for name, total_credit in credit_cols.items()
        }
    )
    running_totals = {name: sum_before(f"switch_{name}") for name in credit_cols}
    credited_sessions = _scan_user_timelines(
        credit_deltas, sessions, running_totals
    ).filter((col("mark") == _SESSION) & (col("credited_orders") > 0))
    unattributed_orders = orders_with_touches.filter(col("touches") == 0).withColumns(
        credit_cols
    )
    return (
        union_all([credited_sessions, unattributed_orders])
        .groupBy("traffic_source")
        .agg(*[as_double(F.sum(name)).alias(name) for name in credit_cols])
    )
