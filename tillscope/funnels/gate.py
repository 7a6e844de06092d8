"""Analysis of the dealer (FFL) step required for regulated products between cart and purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    when,
)

from tillscope.domain import PENDING_FFL, FFL_SUBMITTED, FINAL_STATUSES, PURCHASE
from tillscope.functions.clock import date_of
from tillscope.functions.labels import all_not_null, first_matching_label, is_true
from tillscope.functions.numbers import to_money_total
from tillscope.funnels.stages import aggregate_stage_flags
from tillscope.operators.joins import lookup_join
from tillscope.operators.sizing import materialize_in_small_tasks
from tillscope.preparation.events import deduplicate_events, has_event_type

_SESSION_PRODUCT_KEYS = ["session_id", "product_id"]


def compute_strict_funnel_flags(events: DataFrame, products: DataFrame) -> DataFrame:
    """Flag the stages reached per session and known product, with each requiring all earlier stages.

    Event order is ignored because many sessions record the same timestamp for every event.
    """
    is_regulated = is_true("requires_ffl")
    added = col("viewed") & col("added")
    can_purchase = added & (col("ffl_submitted") | ~is_regulated)
    return materialize_in_small_tasks(
        aggregate_stage_flags(
            events.filter(all_not_null(*_SESSION_PRODUCT_KEYS)), *_SESSION_PRODUCT_KEYS
        )
        .join(products, "product_id")
        .select(
            *_SESSION_PRODUCT_KEYS,
            "viewed",
            added.alias("added"),
            (can_purchase & is_regulated).alias("ffl_submitted"),
            (can_purchase & col("purchased")).alias("purchased"),
        )
    )


def audit_regulated_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return regulated purchases with no verifiable prior FFL submission, with the reason in `finding`."""
    columns = ["session_id", "user_id", "product_id", "event_timestamp"]
    event_time = col("event_timestamp")
    regulated_purchases = deduplicate_events(events, *columns, of_type=PURCHASE).join(
        products.filter("requires_ffl"), "product_id", "left_semi"
    )
    ffl_submissions = (
        events.filter(has_event_type(FFL_SUBMITTED))
        .groupBy(*_SESSION_PRODUCT_KEYS)
        .agg(
            F.min(event_time).alias("first_form"),
            bool_or(event_time.isNull()).alias("untimed_form"),
        )
    )
    finding = first_matching_label(
        {
            "no_session": col("session_id").isNull(),
            "no_form": col("untimed_form").isNull(),
            "time_unknown": event_time.isNull() | col("untimed_form"),
            "form_after_purchase": col("first_form") > event_time,
        }
    )
    return (
        lookup_join(regulated_purchases, ffl_submissions, _SESSION_PRODUCT_KEYS)
        .filter(~is_true(col("first_form") <= event_time))
        .select("event_id", *columns, finding.alias("finding"))
    )


def compute_dealer_backlog(orders: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Compute the daily dealer backlog: orders opened, closed and still pending.

    An order closes on its first change to a final status, but no earlier than the day it opened.
    """
    final_status_dates = (
        order_feed.filter(
            col("order_status").isin(*FINAL_STATUSES) & all_not_null("changed_at")
        )
        .groupBy("order_id")
        .agg(F.min(date_of("changed_at")).alias("final_on"))
    )
    opened_on = date_of("order_timestamp")
    closed_on = when(all_not_null("final_on"), greatest("final_on", opened_on))
    backlog_deltas = stack(lit(2), opened_on, lit(1), closed_on, lit(-1)).alias(
        "day", "change"
    )
    daily_deltas = (
        orders.filter(
            (col("order_status") == PENDING_FFL) & all_not_null("order_timestamp")
        )
        .join(final_status_dates, "order_id", "left")
        .select("revenue", backlog_deltas)
        .filter(all_not_null("day"))
        .groupBy("day")
        .agg(
            count_if(col("change") > 0).alias("opened"),
            count_if(col("change") < 0).alias("closed"),
            F.sum(col("change") * col("revenue")).alias("revenue_change"),
        )
    )
    # An unpartitioned window is safe here because there is at most one row per calendar day.
    # Running totals are then forward-filled across days with no activity.
    day_window = Window.orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "waiting": F.sum(col("opened") - col("closed")).over(day_window),
            "waiting_revenue": to_money_total(F.sum("revenue_change").over(day_window)),
            "holds_until": coalesce(date_sub(lead("day").over(day_window), 1), "day"),
        }
    )
    has_activity = col("backlog_date") == col("day")
    return running_totals.withColumn(
        "backlog_date", explode(sequence("day", "holds_until"))
    ).select(
        "backlog_date",
        *[
            when(has_activity, col(c)).otherwise(0).alias(c)
            for c in ("opened", "closed")
        ],
        "waiting",
        "waiting_revenue",
    )
