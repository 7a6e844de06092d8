"""Month-partitioned CSV exports for reporting tools, in a format that round-trips losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, when, year
from pyspark.sql.types import StructType

from tillscope.functions.clock import date_of
from tillscope.sources.stored import StoredTable

UNDATED_FOLDER = "undated"

# RFC 4180 quoting. Null is an empty field and an empty string is "". A fixed line separator keeps
# the parser from rewriting line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read exported CSV files with `schema`, failing on malformed lines or mismatched headers."""
    # Spark turns any field that equals `nullValue` into null, even a quoted one. With a random
    # sentinel that matches no real value, only unquoted empty fields become null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        recursiveFileLookup=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(list(paths))


class MonthlyCsvTable(StoredTable):
    """A CSV-backed stored table, partitioned by the month of `time_column` (`month=YYYY-MM`)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        rows_per_file: int = 1_000_000,
    ):
        super().__init__(spark, path)
        self.time_column = time_column
        self.rows_per_file = rows_per_file

    def _save(self, rows: DataFrame, path: str) -> None:
        # Avoid repartitioning by month, which would send each month to a single task. Cap the file
        # size because multiline CSV is not splittable.
        day = date_of(self.time_column)
        month = when(
            day.isNotNull(), format_string("%04d-%02d", year(day), F.month(day))
        )
        (
            rows.withColumn("month", month.otherwise(UNDATED_FOLDER))
            .write.partitionBy("month")
            .options(**_CSV_OPTIONS, maxRecordsPerFile=self.rows_per_file)
            .csv(path)
        )

    def _load(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return read_csv(self.spark, paths, schema)
