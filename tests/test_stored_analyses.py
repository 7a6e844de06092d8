"""Tests for loading a warehouse and running analyses with caller-supplied parameters."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import make_records
from tillscope.channels.queries import channel_cac, channel_report
from tillscope.experiments.queries import assign_variants
from tillscope.plans import queries

USERS = make_records(
    "user_id acquisition_channel", (1, "email"), (2, "email"), (3, "radio")
)


def test_warehouse_analyses_include_upserted_rows(spark, shop, warehouse):
    changes = [(1, 2, "upsert", "radio"), (2, 4, "upsert", "radio")]
    feed = make_records("feed_id user_id change_type acquisition_channel", *changes)
    data_dir = shop(users=USERS, user_feed=feed)
    warehouse_dir = warehouse.location
    queries.reload_shop_tables(spark, data_dir, warehouse_dir)
    queries.upsert_users(spark, data_dir, warehouse_dir)

    report = channel_report(spark, warehouse_dir, budget="email=10, radio=12")
    expected = [("email", 1, 10.0), ("radio", 3, 4.0)]
    assert_rows_equal(report.select("acquisition_channel", "users", "cac"), expected)
    count_df = queries.sql_over_shop_tables(
        spark, warehouse_dir, "SELECT count(*) FROM shop_users"
    )
    assert collect_rows(count_df) == [(4,)]


@pytest.mark.parametrize(
    "job",
    [
        queries.reload_shop_tables,
        queries.run_all_reports,
        queries.analyse_updated_tables,
    ],
)
def test_renamed_column_fails_load_before_any_write(spark, shop, warehouse, job):
    data_dir = shop(users=USERS)
    orders_path = Path(data_dir, "shop_orders.parquet")
    pq.write_table(
        pq.read_table(orders_path).rename_columns({"revenue": "amount"}), orders_path
    )
    with pytest.raises(ValueError, match="shop_orders lacks revenue"):
        job(spark, data_dir, warehouse.location)
    assert not Path(warehouse.location).exists()


def test_malformed_budget_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="a budget reads like"):
        channel_cac(spark, empty_dir, budget="email:450")


def test_assign_variants_accepts_custom_experiment(spark, shop):
    assignments = assign_variants(
        spark, shop(users=USERS), "banner", "only", "2026-05-01"
    )
    actual = assignments.selectExpr(
        "experiment_name", "variant", "string(assignment_date)"
    )
    assert collect_rows(actual) == [("banner", "only", "2026-05-01")] * 3
