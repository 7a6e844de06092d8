"""Fixtures for the corpus operator tests: factories for small DataFrames and on-disk corpora."""

from __future__ import annotations

import itertools

import pytest

from tests.llm.corpora import arrow_table, write_corpus


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory for DataFrames with a corpus table's schema. Rows may omit trailing columns."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def corpus(tmp_path):
    """Return a factory that writes the given corpus tables to a new folder and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_corpus(tmp_path / f"corpus-{next(counter)}", **tables)
