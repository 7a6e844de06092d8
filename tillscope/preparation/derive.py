"""Derive orders, events and visit times from other shop records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tillscope.domain import (
    PENDING_FFL,
    COMPLETED,
    PURCHASE,
    REGULATED_TYPES,
    STAGE_FLAGS,
)
from tillscope.functions.clock import (
    add_days,
    add_minutes,
    date_of,
    timestamp_literal,
    null_if_out_of_range,
)
from tillscope.functions.labels import all_not_null, is_one_of
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ordered import with_window_measures, following, sum_before
from tillscope.operators.ranking import first_per_key
from tillscope.preparation.events import deduplicate_events, with_user_and_product
from tillscope.sources import schemas
from tillscope.sources.folders import materialize

# Session ids below this magnitude yield one event id per stage without 64-bit overflow.
_SAFE_SESSION_ID_LIMIT = 2**63 // len(STAGE_FLAGS)


def with_order_attributes(
    df: DataFrame, regulated_types: Sequence[str] = REGULATED_TYPES
) -> DataFrame:
    """Add the initial `order_status` and `shipped_to_ffl` based on the product type."""
    is_regulated = is_one_of("product_type", regulated_types)
    status = when(is_regulated, PENDING_FFL).otherwise(COMPLETED)
    return df.withColumns({"order_status": status, "shipped_to_ffl": is_regulated})


def orders_from_purchases(
    events: DataFrame,
    products: DataFrame,
    regulated_types: Sequence[str] = REGULATED_TYPES,
) -> DataFrame:
    """Build one order per purchase of a known product, at list price and keyed by the event id."""
    purchases = deduplicate_events(
        events,
        "user_id",
        "session_id",
        "product_id",
        "event_timestamp",
        of_type=PURCHASE,
    )
    column_mapping = {
        "event_id": "order_id",
        "event_timestamp": "order_timestamp",
        "price": "revenue",
    }
    return (
        with_order_attributes(purchases.join(products, "product_id"), regulated_types)
        .withColumnsRenamed(column_mapping)
        .select(*schemas.column_names(schemas.ORDERS))
    )


def order_history(orders: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order `version` and its validity period.

    The original order comes first, followed by its changes sorted by `changed_at` (nulls first)
    and `feed_id`. A change that has no timestamp or predates its order takes effect at the order
    timestamp. An order with no timestamp starts at its earliest dated change, falling back to
    0001-01-01. Periods therefore never overlap, and only the current version has a null `valid_to`.
    """
    tracked_columns = ["order_status", "revenue"]
    changes = order_feed.filter(all_not_null("order_id")).distinct()
    versions = union_all([orders, changes])
    booked_at = when(col("feed_id").isNull(), col("order_timestamp"))
    start_time = coalesce(
        F.min(booked_at),
        F.min("order_timestamp"),
        F.min("changed_at"),
        timestamp_literal("0001-01-01"),
    )
    order_start_times = versions.groupBy("order_id").agg(start_time.alias("began"))
    versions = lookup_join(versions, order_start_times, ["order_id"]).withColumns(
        {"one": lit(1), "valid_from": greatest("changed_at", "began")}
    )
    window_measures = {
        "earlier": sum_before("one"),
        "valid_to": following("valid_from"),
    }
    return with_window_measures(
        versions, ["order_id"], ["changed_at", "feed_id"], window_measures
    ).select(
        "order_id",
        (col("earlier") + 1).alias("version"),
        *tracked_columns,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def enrich_visits(
    visits: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich session-product rows with the user's state and the product's type and price."""
    id_columns = ["session_id", "user_id", "product_id"]
    enriched = with_user_and_product(visits.select(*id_columns), users, products)
    return enriched.select(*id_columns, "state", "product_type", "price")


def flags_to_events(visits: DataFrame) -> DataFrame:
    """Explode each visit into one event per true stage flag, timestamped at the visit's start.

    Each visit is assigned a block of event ids, one per stage, so ids are unique and deterministic.
    A visit's ids depend on other visits only if its session id is beyond 2^61 in magnitude.
    """
    stages = array(
        *[when(col(flag), event_type) for flag, event_type in STAGE_FLAGS.items()]
    )
    return (
        _with_id_block(visits)
        .select("*", posexplode(stages).alias("stage", "event_type"))
        .filter(col("event_type").isNotNull())
        .withColumn("event_id", col("id_block") * len(STAGE_FLAGS) + col("stage"))
        .withColumnRenamed("session_start", "event_timestamp")
        .select(*schemas.column_names(schemas.EVENTS))
    )


def _with_id_block(visits: DataFrame) -> DataFrame:
    """Set `id_block` to the session id, rehashing out-of-range ids until there is no collision."""
    in_range = col("session_id").between(
        -_SAFE_SESSION_ID_LIMIT, _SAFE_SESSION_ID_LIMIT - 1
    )
    assigned = [visits.filter(in_range).withColumn("id_block", col("session_id"))]
    unassigned = visits.filter(~in_range)
    while not unassigned.isEmpty():
        salted_hash = (
            xxhash64("session_id", lit(len(assigned))) % _SAFE_SESSION_ID_LIMIT
        )
        candidates = first_per_key(
            unassigned.withColumn("id_block", salted_hash), ["id_block"], ["session_id"]
        )
        assigned.append(
            materialize(candidates.join(union_all(assigned), "id_block", "left_anti"))
        )
        unassigned = unassigned.join(assigned[-1], "session_id", "left_anti")
    return union_all(assigned)


def offset_visit_times(visits: DataFrame) -> DataFrame:
    """Compute each visit's end time, date and reservation deadline from its start and offsets."""
    visit_date = null_if_out_of_range(date_of("session_start"))
    return visits.select(
        "session_id",
        "session_start",
        add_minutes("session_start", "duration_minutes").alias("session_end"),
        visit_date.alias("visit_date"),
        add_days(visit_date, "hold_days").alias("hold_until"),
    )
