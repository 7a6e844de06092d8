"""Read raw extracts and feeds, and build small configuration tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillscope.functions.labels import typed_literal
from tillscope.operators.sizing import read_in_small_tasks
from tillscope.sources import schemas
from tillscope.sources.folders import Folder
from tillscope.sources.jdbc import Database
from tillscope.sources.warehouse import Warehouse


def _path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def scan_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet`, a file or a folder of files, with its declared schema."""
    return spark.read.schema(schemas.get_extract_schema(table)).parquet(
        _path(folder, table)
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as a literal.

    Unlike `createDataFrame` on a list, this starts no Python workers.
    """
    rows_literal = typed_literal(list(rows), f"array<struct<{schema_ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def _table_property(table: str) -> property:
    return property(
        lambda extracts: extracts.table(table), doc=f"A fresh scan of {table}."
    )


@dataclass(frozen=True)
class Extracts:
    """Reader for the raw tables and feeds in one folder.

    `folder` can also be a warehouse location or a JDBC URL, to analyse the data loaded and merged
    there. Both contain the six shop tables but no feeds.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Return a new DataFrame for the named table or feed."""
        if self._is_database:
            return Database.at(self.spark, self.folder).read_shop_table(name)
        if self._is_stored(name):
            self._warehouse.require_one_load()
            return self._warehouse.table(name).read()
        return scan_table(self.spark, self.folder, name)

    @property
    def split_events(self) -> DataFrame:
        """`events` in small input splits, to limit memory use in high-cardinality aggregations."""
        return read_in_small_tasks(
            self.spark, lambda spark: Extracts(spark, self.folder).events
        )

    def shop_tables(self) -> dict[str, DataFrame]:
        """Return the six shop tables by name, parent tables first."""
        return {name: self.table(name) for name in schemas.SHOP_TABLES}

    def require_declared_columns(self, *tables: str) -> None:
        """Raise ValueError if a table lacks a declared column, which would be read as all nulls.

        Checks the six shop tables by default.
        """
        for name in tables or schemas.SHOP_TABLES:
            expected = (schemas.SHOP_TABLES | schemas.FEEDS)[name].fieldNames()
            missing = set(expected) - {
                column.lower() for column in self._columns_found(name)
            }
            if missing:
                raise ValueError(
                    f"the extract of {name} lacks {', '.join(sorted(missing))}"
                )

    def _columns_found(self, name: str) -> list[str]:
        if self._is_database:
            return Database.at(self.spark, self.folder).shop_table_columns(name)
        if self._is_stored(name):
            return self.table(name).columns
        return self.spark.read.parquet(_path(self.folder, name)).columns

    @property
    def _is_database(self) -> bool:
        return str(self.folder).startswith("jdbc:")

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, str(self.folder))

    @cached_property
    def _entries(self) -> Folder:
        return Folder(self.spark, str(self.folder))

    def _is_stored(self, name: str) -> bool:
        return self._entries.has(name) and not self._entries.has(f"{name}.parquet")

    users = _table_property(schemas.USERS)
    products = _table_property(schemas.PRODUCTS)
    assignments = _table_property(schemas.ASSIGNMENTS)
    sessions = _table_property(schemas.SESSIONS)
    events = _table_property(schemas.EVENTS)
    orders = _table_property(schemas.ORDERS)
    ad_spend = _table_property("ad_spend")
    user_feed = _table_property("user_feed")
    catalog_feed = _table_property("catalog_feed")
    order_feed = _table_property("order_feed")
    kiosk_visits = _table_property("kiosk_visits")
    event_export = _table_property("event_export")
    market_spend = _table_property("market_spend")
    market_results = _table_property("market_results")
