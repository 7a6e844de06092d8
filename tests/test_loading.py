"""Tests for which rows the load and merge jobs write and which they quarantine."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.shops import T0, at, make_events, make_records
from tillscope.experiments.queries import variant_conversion
from tillscope.funnels.queries import funnel_report
from tillscope.plans import ingest, load, merge, queries
from tillscope.sources import jdbc, schemas


def read_quarantine(warehouse, table: str, *columns: str):
    return warehouse.quarantine(table).read().select(*columns)


def test_rejections_cascade_and_primary_key_violation_leaves_tables_unchanged(
    spark, shop, warehouse
):
    extracts_dir = shop(
        users=make_records("user_id state", (1, "TX"), (2, "far too long a state")),
        sessions=make_records("session_id user_id", (10, 1), (20, 2), (30, None)),
        events=2 * make_events("session_id user_id", (10, 1), (20, 1), (30, None)),
    )
    queries.reload_shop_tables(spark, extracts_dir, warehouse.location)
    for table, rejected in (
        (schemas.USERS, (2, "too_long")),
        (schemas.SESSIONS, (20, "orphaned")),
        (schemas.EVENTS, (2, "orphaned")),
    ):
        key_columns = schemas.primary_key(table)
        assert_rows_equal(
            read_quarantine(warehouse, table, *key_columns, "reject_reason"), [rejected]
        )

    conflicting_dir = shop(
        orders=make_records("order_id order_status", (7, "completed"), (7, "cancelled"))
    )
    with pytest.raises(load.LoadError, match="shop_orders.*7"):
        queries.reload_shop_tables(spark, conflicting_dir, warehouse.location)
    queries.create_shop_tables(spark, extracts_dir, warehouse.location)
    assert_rows_equal(
        load.read_loaded_tables(warehouse)[schemas.EVENTS].select("event_id"),
        [(1,), (3,)],
    )


def test_rejected_order_is_not_replaced_by_later_feed_row(frame, warehouse):
    warehouse.store(
        schemas.ORDERS, frame("orders", make_records("order_id user_id", (1, 1)))
    )
    feed = make_records(
        "feed_id order_id user_id", (1, 1, None), (2, 2, 404), (3, 2, 1), (4, 3, None)
    )
    parent_tables = frame("users", [{"user_id": 1}]), frame("sessions", [])
    for _ in range(2):
        load.append_new_orders(
            warehouse, frame("order_feed", feed + feed), *parent_tables
        )
    stored = warehouse.table(schemas.ORDERS).read()
    assert_rows_equal(stored.select("order_id", "user_id"), [(1, 1), (3, None)])
    assert_rows_equal(
        read_quarantine(warehouse, "order_feed", "feed_id", "reject_reason"),
        [(2, "orphaned")],
    )


def test_upsert_ignores_quarantined_user_changes(frame, warehouse):
    warehouse.store(
        schemas.USERS,
        frame("users", make_records("user_id state", (1, "TX"), (2, "TX"))),
    )
    feed = make_records(
        "feed_id user_id change_type changed_at state",
        (1, 1, "upsert", T0, "CA"),
        (2, 1, "DELETE", at(days=1), None),
        (3, 2, "upsert", T0, "CA"),
        (4, 2, "delete", T0, None),
        (5, None, "upsert", T0, "NY"),
    )
    merge.upsert_users(warehouse, frame("user_feed", feed))
    assert_rows_equal(
        warehouse.table(schemas.USERS).read().select("user_id", "state"), [(1, "CA")]
    )
    assert_rows_equal(
        read_quarantine(warehouse, "user_feed", "feed_id", "reject_reason"),
        [(2, "unknown_change"), (5, "null_key")],
    )


def test_rejected_catalog_row_keeps_raw_amounts(frame, warehouse):
    feed = make_records(
        "feed_id product_id price cost", (1, 1, 2.675, math.nan), (2, 1, 1e9, 0.004)
    )
    for _ in range(2):
        ingest.ingest_catalog_feed(warehouse, frame("catalog_feed", feed))
    accepted = warehouse.table(ingest.PREPARED_CATALOG).read()
    assert_rows_equal(accepted.select("price", "cost"), [(Decimal("2.68"), None)])
    rejected = read_quarantine(
        warehouse, ingest.PREPARED_CATALOG, "raw_price", "raw_cost"
    )
    assert_rows_equal(rejected, [(1e9, 0.004)])


def test_user_field_lengths_are_measured_in_code_points(frame, warehouse):
    rows = [(length, 1, "upsert", "😀" * length) for length in (10, 11)]
    feed = frame("user_feed", make_records("feed_id user_id change_type state", *rows))
    ingest.ingest_user_feed(warehouse, feed)
    assert_rows_equal(
        warehouse.table(ingest.CONFORMED_USERS).read().select("feed_id"), [(10,)]
    )
    assert_rows_equal(
        read_quarantine(warehouse, ingest.CONFORMED_USERS, "failed_column"),
        [("state",)],
    )


def test_event_file_ingestion_is_idempotent(frame, warehouse):
    lines = make_records(
        "line_id file_name raw_line",
        (1, "monday.tsv", "1\t2\t3\tsearch\t\\N\t\\N"),
        (2, "monday.tsv", "a line that is cut off on purpose"),
        (3, "tuesday.tsv", "9\t2\t3\tsearch\t\\N\t\\N"),
    )
    ingest.ingest_event_lines(warehouse, frame("event_export", lines[:2]))
    ingest.ingest_event_lines(warehouse, frame("event_export", lines))
    assert_rows_equal(
        warehouse.table(ingest.APP_EVENTS).read().select("event_id"), [(1,), (9,)]
    )
    assert_rows_equal(
        read_quarantine(warehouse, ingest.APP_EVENTS, "*"),
        [(*lines[1].values(), "bad_shape")],
    )
