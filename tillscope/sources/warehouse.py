"""Access to the tables that jobs store under a warehouse location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.sources import schemas
from tillscope.sources.folders import new_shared_path
from tillscope.sources.stored import KeyedTable, StoredTable


class LoadError(Exception):
    """Raised when extracts cannot be loaded or stored tables are not from one completed load."""


class Warehouse:
    """Named tables under `location`, which defaults to a new folder in shared storage."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_shared_path(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table or folder."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which need not exist yet."""
        return StoredTable(self.spark, self.path(name))

    def store(self, name: str, rows: DataFrame, **progress: object) -> DataFrame:
        """Overwrite the named table with `rows` and return a DataFrame that reads them back."""
        table = self.table(name)
        table.replace(rows, **progress)
        return table.read()

    def keyed_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a handle to the named table that supports upserts on `key`."""
        return KeyedTable(self.spark, self.path(name), key)

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for `name`, which stores rejected rows with their reasons."""
        return self.table(f"quarantine/{name}")

    def require_one_load(self) -> str | None:
        """Return the load ID shared by the shop tables, raising LoadError if their IDs differ."""
        load_ids = {
            self.table(name).progress.get("load_id") for name in schemas.SHOP_TABLES
        }
        if len(load_ids) > 1:
            raise LoadError(f"the last load into {self.location} did not finish")
        return load_ids.pop()
