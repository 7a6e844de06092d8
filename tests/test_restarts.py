"""Tests that jobs which write tables are idempotent and recover from interruptions."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, collect_rows
from tests.shops import make_events, make_records
from tillscope.catalog import discover_jobs
from tillscope.channels.acquisition import create_budget_df
from tillscope.plans import load, queries, reports
from tillscope.sources.stored import StoredTable
from tillscope.statements import get_job_sql

STOP_MESSAGE = "stopped by the test"
STREAMING_JOBS = list(discover_jobs("streaming"))
BATCH_JOBS = [
    "merge_order_changes",
    "refresh_daily_funnel",
    "append_new_orders",
    "upsert_users",
    "upsert_catalog",
    "ingest_event_export",
    "conform_user_feed",
    "prepare_catalog",
]


@pytest.fixture(scope="module")
def commits_left():
    """Yield a map of warehouse location to commits allowed before a failure is injected."""
    original_commit = StoredTable._commit
    remaining_commits = {}

    def commit_or_raise(table, *args):
        for location in list(remaining_commits):
            if table.path.startswith(f"{location}/"):
                remaining_commits[location] -= 1
                if remaining_commits[location] < 0:
                    raise InterruptedError(STOP_MESSAGE)
        original_commit(table, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_commit", commit_or_raise)
        yield remaining_commits


def test_reports_are_not_published_from_incomplete_load(
    spark, shop, odd_dir, warehouse, commits_left
):
    queries.reload_shop_tables(
        spark, shop(users=[{"user_id": 4242}]), warehouse.location
    )
    quarantine_and_partial_load_commits = 9
    commits_left[warehouse.location] = quarantine_and_partial_load_commits
    with pytest.raises(InterruptedError):
        queries.run_all_reports(spark, odd_dir, warehouse.location)
    with pytest.raises(load.LoadError, match="did not finish"):
        reports.publish_reports(warehouse, create_budget_df(spark))
    assert not warehouse.table("reports/variants").exists()
    with pytest.raises(load.LoadError, match="did not finish"):
        queries.sql_over_shop_tables(spark, warehouse.location)

    commits_left[warehouse.location] = math.inf
    summary_df = queries.run_all_reports(spark, odd_dir, warehouse.location)
    assert_matches_sql(
        summary_df.toArrow(), get_job_sql(queries.run_all_reports), odd_dir
    )
    assert warehouse.table("shop_users").read().filter("user_id = 4242").isEmpty()


def test_rerunning_interrupted_erasure_leaves_no_dangling_references(
    spark, shop, warehouse, commits_left
):
    data_dir = shop(
        user_feed=make_records("feed_id user_id change_type", (1, 1, "delete")),
        users=make_records("user_id", (1,), (2,)),
        sessions=make_records("session_id user_id", (10, 1), (20, 2)),
        events=make_events("user_id session_id", (1, 20), (2, 10), (2, 20)),
        orders=make_records("order_id user_id session_id", (1, 1, 20), (2, 2, 10)),
    )
    for max_commits in (6, 3):
        commits_left[warehouse.location] = max_commits
        with pytest.raises(InterruptedError):
            queries.erase_deleted_users(spark, data_dir, warehouse.location)
    commits_left[warehouse.location] = math.inf
    queries.erase_deleted_users(spark, data_dir, warehouse.location)

    def get_user_session_ids(table_name: str) -> set[tuple]:
        return set(
            collect_rows(
                warehouse.table(table_name).read().select("user_id", "session_id")
            )
        )

    assert get_user_session_ids("shop_orders") == {(None, 20), (2, None)}
    assert get_user_session_ids("shop_events") == {(2, None), (2, 20)}
    assert get_user_session_ids("shop_sessions") == {(2, 20)}
