"""Readers for the corpus tables in a data directory.

- `documents`: doc_id, text, lang, source, n_chars
- `labels`: doc_id, quality and toxic (each 0 or 1), for a subset of the documents
- `benchmark`: item_id, text
- `pages`: page_id, url, html
- `embeddings`: vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` from the `labels` table, renaming the label to `grade`."""
    return (
        read_table(spark, data_dir, "labels")
        .select("doc_id", label_col)
        .toDF("doc_id", "grade")
    )
