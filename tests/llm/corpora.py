"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import string
from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.comparing import assert_rows_equal
from tillscope.statements import get_job_sql

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
}

# Synthetic edge cases: no words, unusual whitespace, mixed scripts, special tokens, control bytes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "?!",
    "One",
    "one  two\n\n\nthree  four  　five  ",
    "İstanbul ΟΔΟΣ straße é ́x 漢字かな 🙂🙂 ~ a~b",
    "it's <|endoftext|> I'll'd <|startoftext|>x<|endoftext|><|endoftext|>  ",
    "nul\x00 sep\x1c\x1f \x85 del\x7f",
]

# Names that the operators use for their output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "key node row words kept slot shard copy n_removed n_tokens sketch count others a.b"
)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with null."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet. Tables that are not provided are written empty."""
    folder.mkdir()
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names collide with those used by the operators."""
    return df.withColumns({name: lit("mine") for name in _CONFLICTING_COLUMNS.split()})


def words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a word."""
    random = Random(seed)
    lengths = random.choices(range(5, 9), k=count)
    return [
        "".join(random.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(seed: int, count: int) -> str:
    """Generate a single line of random words."""
    return " ".join(words(seed, count))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new random words."""
    tokens = text.split(" ")
    for index, word in zip(
        Random(seed).sample(range(len(tokens)), num_edits), words(seed, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def union_find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def assert_job_matches_sql(spark, job, folder: str) -> None:
    """Assert that the job returns the same columns and rows as its reference SQL in DuckDB."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    expected = connection.sql(get_job_sql(job))
    actual = job(spark, folder)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
