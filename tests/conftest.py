"""Shared fixtures: the Spark session, sample datasets, and factories for small test tables."""

from __future__ import annotations

import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.shops import arrow_table, generate_edge_case_tables, write_shop_tables
from tillscope.session import build_session
from tillscope.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def side_by_side(request):
    """Return a context manager that runs `run_case(name)` concurrently for a test's selected cases.

    Query planning dominates the runtime on tables this small, so this speeds up the suite a lot.
    """

    @contextmanager
    def run_concurrently(test_func, run_case):
        cases = [item for item in request.session.items if item.function is test_func]
        names = dict.fromkeys(item.callspec.params["name"] for item in cases)
        with ThreadPoolExecutor(6) as pool:
            yield {name: pool.submit(run_case, name) for name in names}
            pool.shutdown(cancel_futures=True)

    return run_concurrently


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_shop_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_shop_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path):
    """Return a factory that writes the given tables to a new folder and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_shop_tables(
        tmp_path / f"shop-{next(counter)}", **tables
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame with the named table's schema."""

    def create_df(table_name: str, rows) -> DataFrame:
        arrow_data = arrow_table(table_name, rows)
        return spark.createDataFrame(
            arrow_data, from_arrow_schema(arrow_data.schema, True)
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
