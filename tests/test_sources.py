"""Tests for stored tables, shared folders, CSV export, JDBC and raw event line parsing."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from itertools import count, cycle
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import T0, make_records
from tillscope.sources import jdbc
from tillscope.sources.csv_export import MonthlyCsvTable
from tillscope.sources.event_lines import parse_event_lines
from tillscope.sources.extracts import Extracts
from tillscope.sources.folders import (
    SHARED_FOLDER_SETTING,
    Folder,
    materialize,
    shared_folder,
)
from tillscope.sources.stored import KeyedTable

# Synthetic strings that often fail to round-trip through file formats and databases.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " x ",
    "a,b",
    '"',
    '""',
    "\\",
    '\\"',
    "\\N",
    "null",
    "#",
    "😀é",
]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "a\rb", "\t", "\x00", "﻿", "y" * 40_000]

# Timestamps in DST gaps and overlaps, in the Julian-Gregorian cutover gap, and at the min and max.
EDGE_CASE_TIMESTAMPS = [
    None,
    T0,
    datetime(2026, 11, 1, 1, 30),
    datetime(2026, 11, 1, 8, 30, 0, 1),
]
EDGE_CASE_TIMESTAMPS += [datetime(1582, 10, 10), datetime.min, datetime.max]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3), batch=0)
    failing_df = spark.range(100).select(
        when(col("id") < 90, 1).otherwise(raise_error("no"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df.toDF("id"), batch=1)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])
    assert table.progress == {"batch": 0}


def test_replace_keeps_old_snapshot_readable_and_lists_stale_folders(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    snapshot_folders = table.folders
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert table.stale_folders() == snapshot_folders


def test_append_matches_columns_by_name(spark, warehouse):
    table = warehouse.table("pairs")
    table.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    table.append_missing(
        spark.sql("SELECT * FROM VALUES (9, 1), (4, 3) AS t(b, a)"), ["a"]
    )
    assert_rows_equal(table.read(), [(1, 2), (3, 4)])


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first é"


def test_concurrent_write_conflict_fails_without_losing_rows(
    spark, warehouse, monkeypatch
):
    slow_writer = warehouse.table("numbers")
    fast_writer = warehouse.table("numbers")
    fast_writer.append(spark.range(1))
    monkeypatch.setattr(
        slow_writer, "_save", lambda *_: fast_writer.append(spark.range(1, 2))
    )
    with pytest.raises(FileExistsError):
        slow_writer.append(spark.range(2, 3))
    assert_rows_equal(warehouse.table("numbers").read(), [(0,), (1,)])


def test_latest_upsert_wins_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"], max_overlays=2)
    expected = {}
    for version in range(5):
        table.upsert(
            spark.range(version, version + 3).withColumn("version", lit(version))
        )
        expected.update(dict.fromkeys(range(version, version + 3), version))
        assert_rows_equal(table.read(), expected.items())
    assert len(table.folders) == 2


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_uses_configured_shared_folder_without_local_fallback(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {SHARED_FOLDER_SETTING: "hdfs:///work/"}
    assert (
        shared_folder(SimpleNamespace(conf=conf, sparkContext=context))
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_extract_missing_declared_column_raises(spark, tmp_path):
    spark.range(1).toDF("user_id").write.parquet(str(tmp_path / "shop_users.parquet"))
    with pytest.raises(ValueError, match="shop_users lacks acquisition_channel"):
        Extracts(spark, str(tmp_path)).require_declared_columns()


def test_csv_export_round_trips_and_overwrites_previous_export(spark, frame, tmp_path):
    rows = zip(
        count(), cycle(EDGE_CASE_TIMESTAMPS), EDGE_CASE_STRINGS, EDGE_CASE_STRINGS
    )
    columns = "session_id session_start traffic_source device_type"
    sessions = frame("sessions", make_records(columns, *rows))
    export = MonthlyCsvTable(spark, str(tmp_path / "export"), "session_start")
    export.replace(
        frame("sessions", [{"session_id": 99, "session_start": datetime(2020, 1, 1)}])
    )
    export.replace(sessions)

    assert_rows_equal(export.read(), collect_rows(sessions))
    assert_rows_equal(export.read().select("device_type"), zip(EDGE_CASE_STRINGS))
    assert export.read().count() == len(EDGE_CASE_STRINGS)
    files = list(Path(export.folders[0]).glob("*/*.csv"))
    months = {file.parent.name.removeprefix("month=") for file in files}
    assert months == {"undated", "2026-03", "2026-11", "1582-10", "0001-01", "9999-12"}
    assert all(file.read_text().startswith("session_id,user_id,") for file in files)


def test_jdbc_round_trip_preserves_rows_with_extreme_and_null_ids(spark, frame):
    ids = [-(2**63), 2**63 - 1, None, *range(len(EDGE_CASE_STRINGS))]
    rows = [
        (
            ids[n],
            EDGE_CASE_TIMESTAMPS[n % len(EDGE_CASE_TIMESTAMPS)],
            text,
            n % 2 == 0,
            Decimal("-99999999.99"),
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    columns = "order_id order_timestamp order_status shipped_to_ffl revenue"
    orders = frame("orders", make_records(columns, *rows))
    with jdbc.embedded_database(spark) as database:
        database.replace("orders", orders.limit(2))
        database.replace("orders", orders)
        assert_rows_equal(
            database.read("orders", orders.schema, "order_id"), collect_rows(orders)
        )
        database.append("orders", orders.select(*reversed(orders.columns)))
        assert_rows_equal(
            database.read("orders", orders.schema, "order_id"), 2 * collect_rows(orders)
        )


def test_jdbc_replace_retries_when_rows_are_duplicated(spark, monkeypatch):
    original_write = jdbc.Database._write
    df = spark.range(3)
    attempt_dfs = iter([df.union(df), df])
    monkeypatch.setattr(
        jdbc.Database,
        "_write",
        lambda db, table, _, mode: original_write(db, table, next(attempt_dfs), mode),
    )
    with jdbc.embedded_database(spark) as database:
        database.replace("numbers", df)
        assert_rows_equal(database.read("numbers", df.schema, "id"), zip(range(3)))


def test_jdbc_password_is_read_from_environment_and_hidden_from_repr(
    spark, monkeypatch
):
    # The URL and password are dummy values.
    monkeypatch.setenv(jdbc.PASSWORD_VARIABLE, "made-up")
    database = jdbc.Database.at(spark, "jdbc:mysql://db.example/shop")
    assert database.properties["password"] == "made-up" and "made-up" not in repr(
        database
    )


def test_parse_event_lines_assigns_first_matching_outcome(frame):
    def make_line(event_id="1", event_type="search", time="2026-03-08 02:30:00"):
        return "\t".join([event_id, "\\N", "-7", event_type, "008", time])

    # Most of these lines are intentionally malformed.
    cases = [
        (None, "bad_shape"),
        (make_line() + "\t", "bad_shape"),
        (make_line(event_id=""), "bad_value"),
        (make_line(event_id="+1"), "bad_value"),
        (make_line(event_id=str(2**63)), "bad_value"),
        (make_line(time="2026-02-29 00:00:00"), "bad_value"),
        (make_line(time="0999-01-01 00:00:00", event_id="\\N"), "bad_value"),
        (make_line() + "\n", "bad_value"),
        (make_line(event_id="\\N", event_type="x" * 51), "null_key"),
        (make_line(event_type="x" * 51), "too_long"),
        (make_line(event_type="😀" * 50), "loaded"),
        (make_line(event_id="0" * 30 + "1"), "duplicate_key"),
        (make_line(event_id=str(-(2**63)), event_type="", time="\\N"), "loaded"),
    ]
    lines = [(n, "app.tsv", text) for n, (text, _) in enumerate(cases)]
    parsed_df = parse_event_lines(
        frame("event_export", make_records("line_id file_name raw_line", *lines))
    )
    assert_rows_equal(parsed_df.select("raw_line", "outcome"), cases)
    assert_rows_equal(
        parsed_df.filter("user_id IS NOT NULL").drop(
            "line_id", "file_name", "raw_line", "outcome"
        ),
        [
            (1, None, -7, "😀" * 50, 8, datetime(2026, 3, 8, 2, 30)),
            (-(2**63), None, -7, "", 8, None),
        ],
    )
