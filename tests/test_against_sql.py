"""Run every job on sample, edge-case and empty tables, and compare it with its reference SQL, if any."""

from __future__ import annotations

import math

import pytest

from tests.comparing import assert_matches_sql
from tillscope.catalog import discover_jobs
from tillscope.operators.ordered import SLICE_ROWS_SETTING
from tillscope.statements import get_job_sql

JOBS = discover_jobs()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, settings, side_by_side, folder):
    def run_job(name):
        return JOBS[name](spark, folder).toArrow()

    # Use a tiny slice size so that even these small tables exercise the code path for skewed groups.
    with settings({SLICE_ROWS_SETTING: "3"}), side_by_side(
        test_job, run_job
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job(name, folder, results):
    result = results[name].result()
    reference_sql = get_job_sql(JOBS[name])
    if reference_sql:
        assert_matches_sql(result, reference_sql, folder)
    values = [value for column in result.columns for value in column.to_pylist()]
    assert all(math.isfinite(value) for value in values if isinstance(value, float))
