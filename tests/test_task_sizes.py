"""Tests that task count, rather than task size, scales with input size without changing results."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tillscope.catalog import discover_jobs
from tillscope.operators.sizing import TASK_BYTES_SETTING, with_small_tasks
from tillscope.sources.extracts import Extracts

NUM_TASKS = 24

GROUPING_JOBS = [
    "funnel_by_segment",
    "funnel_cube",
    "strict_funnel_flags",
    "format_report_lines",
    "funnel_report",
    "refresh_daily_funnel",
]


@pytest.fixture
def tiny_tasks(odd_dir) -> dict[str, str]:
    """Return Spark settings that make the events table in `odd_dir` count as a large input."""
    return {
        TASK_BYTES_SETTING: str(
            Path(odd_dir, "shop_events.parquet").stat().st_size // NUM_TASKS
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@pytest.mark.parametrize("name", GROUPING_JOBS)
def test_scan_and_aggregation_task_counts_scale_with_input_size(
    spark, settings, odd_dir, tiny_tasks, name
):
    job = discover_jobs()[name]
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    expected = collect_rows(job(spark, odd_dir))
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with settings(tiny_tasks):
            result = job(spark, odd_dir)
            assert result.sparkSession is spark
            assert_rows_equal(result, expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    task_counts = [
        info.numCompletedTasks for info in map(tracker.getStageInfo, stage_ids) if info
    ]
    assert sum(count >= NUM_TASKS for count in task_counts) >= 2


def test_with_small_tasks_inherits_caller_conf_without_modifying_it(
    spark, settings, odd_dir, tiny_tasks
):
    with settings({**tiny_tasks, "spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        resized_session = with_small_tasks(Extracts(spark, odd_dir).events).sparkSession
        assert resized_session is not spark and spark.conf.getAll == original_conf
        assert resized_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
