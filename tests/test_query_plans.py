"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from tillscope.catalog import discover_jobs
from tillscope.funnels import queries as funnels
from tillscope.operators.ordered import SLICE_ROWS_SETTING

ANALYSIS_JOBS = discover_jobs("experiments", "funnels", "channels", "preparation")


@pytest.fixture
def plan_of(spark, settings, empty_dir):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }

    def get_plan(job) -> str:
        with settings(no_broadcast_conf):
            return job(spark, empty_dir)._jdf.queryExecution().executedPlan().toString()

    return get_plan


@pytest.mark.parametrize("name", ANALYSIS_JOBS)
def test_analyses_avoid_cartesian_joins_and_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(ANALYSIS_JOBS[name])
    )


def test_funnel_counts_prune_columns_and_push_down_filters(plan_of):
    plan = plan_of(funnels.funnel_counts)
    assert "ReadSchema: struct<session_id:bigint,event_type:string>" in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\(event_type,purchase\)", plan)


def test_distinct_counts_avoid_expand_operator(plan_of):
    assert "Expand" not in plan_of(funnels.funnel_report)


def test_unbounded_tables_are_not_force_broadcast(plan_of):
    assert "Broadcast" not in plan_of(funnels.funnel_by_segment)


def test_top_n_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(funnels.leakiest_products))


@pytest.mark.parametrize("slice_rows, most", [("100000", 2), ("3", 4)])
@pytest.mark.parametrize(
    "name, table",
    [("abandoned_carts", "shop_events"), ("first_last_touch", "shop_orders")],
)
def test_sliced_windows_limit_input_scans(
    spark, settings, sample_dir, name, table, slice_rows, most
):
    with settings(
        {SLICE_ROWS_SETTING: slice_rows, "spark.sql.maxMetadataStringLength": "999"}
    ):
        plan = (
            ANALYSIS_JOBS[name](spark, sample_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert 0 < plan.count(f"{table}.parquet") <= most
