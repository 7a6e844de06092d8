"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, using Arrow to avoid conversion to the local time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row: tuple) -> list:
    return [repr(value) for value in row if not isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing for floating-point error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _cast_temporal_to_numeric(table: pa.Table) -> pa.Table:
    """Cast dates and timestamps to integers.

    Python only supports years 1 to 9999, and a window or deadline can fall outside that range.
    """
    numeric_types = {pa.timestamp("us"): pa.int64(), pa.date32(): pa.int32()}
    return table.cast(
        pa.schema([(f.name, numeric_types.get(f.type, f.type)) for f in table.schema])
    )


def assert_matches_sql(actual: pa.Table, statement: str, folder: str | Path) -> None:
    """Assert that the result has the same schema and rows as the SQL statement run in DuckDB."""
    expected = connect_duckdb(folder).sql(statement).to_arrow_table()
    schemas = [[(f.name, f.type) for f in table.schema] for table in (actual, expected)]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows_equal(
        *[
            collect_rows(_cast_temporal_to_numeric(table))
            for table in (actual, expected)
        ]
    )
