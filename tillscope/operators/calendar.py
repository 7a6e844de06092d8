"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, sequence


def build_date_spine(df: DataFrame, series_col: str, date_col: str) -> DataFrame:
    """Return one row per `series_col` value and date, covering the overall date range of `df`."""
    calendar = df.agg(sequence(F.min(date_col), F.max(date_col)))
    with_calendar = (
        df.select(series_col).distinct().withColumn(date_col, calendar.scalar())
    )
    return with_calendar.withColumn(date_col, explode(date_col))
