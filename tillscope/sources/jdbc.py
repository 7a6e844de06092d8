"""Parallel reads and bulk writes against a relational database."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, TimestampNTZType

from tillscope.sources import schemas

URL_SETTING = "spark.tillscope.jdbc.url"
PREFIX_SETTING = "spark.tillscope.jdbc.tablePrefix"
USER_VARIABLE = "TILLSCOPE_DB_USER"
PASSWORD_VARIABLE = "TILLSCOPE_DB_PASSWORD"

_LOAD_ATTEMPTS = 3

# Derby signals a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` limits the number of concurrent connections from Spark."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def at(cls, spark: SparkSession, url: str) -> Database:
        """Return a `Database` for a JDBC URL, with credentials from environment variables."""
        env_vars = {"user": USER_VARIABLE, "password": PASSWORD_VARIABLE}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        return cls(spark, url, credentials)

    def append(self, table: str, rows: DataFrame) -> None:
        """Insert the rows with columns matched by name, creating the table if it is missing."""
        self._write(table, rows, "append")

    def replace(self, table: str, rows: DataFrame) -> None:
        """Truncate the table, preserving its definition, and insert the rows."""
        self._until_exact({table: rows}, lambda: self._write(table, rows, "overwrite"))

    def replace_shop_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Reload shop tables without violating foreign keys. `tables` must list parents first.

        Tables with foreign keys cannot be truncated, so their rows are deleted, children first.
        """
        dfs_by_table = {self._shop_table(name): df for name, df in tables.items()}

        def reload() -> None:
            for table, df in reversed(dfs_by_table.items()):
                self.append(table, df.limit(0))
                self.execute(f"DELETE FROM {table}")
            for table, df in dfs_by_table.items():
                self.append(table, df)

        self._until_exact(dfs_by_table, reload)

    def read_shop_table(self, name: str) -> DataFrame:
        """Read a shop table in parallel, range-partitioned on its first primary key column."""
        key = schemas.primary_key(name)[0]
        return self.read(self._shop_table(name), schemas.SHOP_TABLES[name], key)

    def shop_table_columns(self, name: str) -> list[str]:
        """Return a shop table's actual column names in the database."""
        return self._reader().option("dbtable", self._shop_table(name)).load().columns

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        jvm_sql = self.spark._jvm.org.apache.spark.sql
        settings = {**self.properties, "url": self.url, "query": statement}
        options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
            self.spark._jvm.PythonUtils.toScalaMap(settings)
        )
        factory = jvm_sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(
            options
        )
        with closing(factory.apply(-1)) as connection:
            connection.createStatement().executeUpdate(statement)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return self._reader().option("query", statement).load()

    def read(self, table: str, schema: StructType, split_on: str) -> DataFrame:
        """Read a table, range-partitioned on the integer column `split_on` and cast to `schema`.

        The outer ranges are unbounded and one includes nulls, so each row is read exactly once.
        """
        reader = self._reader().option("dbtable", table)
        db_columns = {name.lower(): name for name in reader.load().columns}
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        key = dialect.quoteIdentifier(db_columns[split_on.lower()])
        lower, upper = self.query(
            f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}"
        ).first()
        if lower is not None:
            reader = reader.options(
                partitionColumn=split_on,
                lowerBound=lower,
                upperBound=upper,
                numPartitions=self.connections,
            )
        return reader.load().select(
            *[col(f.name).cast(f.dataType).alias(f.name) for f in schema]
        )

    def _until_exact(
        self, tables: Mapping[str, DataFrame], load: Callable[[], None]
    ) -> None:
        """Run `load` until row counts match, since a retried task may insert its rows twice."""
        expected = {table: df.count() for table, df in tables.items()}
        for _ in range(_LOAD_ATTEMPTS):
            load()
            actual = {
                t: self.query(f"SELECT COUNT(*) AS n FROM {t}").first()[0]
                for t in tables
            }
            if actual == expected:
                return
        raise RuntimeError(f"the database holds {actual} rows instead of {expected}")

    def _shop_table(self, name: str) -> str:
        return schemas.replace_table_prefix(
            name, self.spark.conf.get(PREFIX_SETTING, schemas.PREFIX)
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "url": self.url,
            "fetchsize": self.batch_rows,
            "preferTimestampNTZ": True,
            # Filter in Spark because the database's collation may ignore case and whitespace.
            "pushDownPredicate": False,
        }
        return self.spark.read.format("jdbc").options(**{**options, **self.properties})

    def _write(self, table: str, rows: DataFrame, mode: str) -> None:
        # JDBC timestamps pass through the JVM's time zone, which cannot represent every wall-clock
        # time. Send strings instead; the database converts them for date-time columns.
        timestamp_cols = [
            f.name for f in rows.schema if isinstance(f.dataType, TimestampNTZType)
        ]
        (
            rows.withColumns(
                {name: col(name).cast("string") for name in timestamp_cols}
            )
            .repartition(self.connections)
            .write.options(truncate=True, batchsize=self.batch_rows)
            .jdbc(self.url, table, mode, dict(self.properties))
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in the driver JVM, with no server or port."""
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"executors cannot share an embedded database; set {URL_SETTING}"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:tillscope_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED:
                raise
