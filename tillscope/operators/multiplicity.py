"""Multiple-testing corrections for a family of p-values. Input is one row per test."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, rank, try_divide, when


def with_holm(tests: DataFrame, family: str) -> DataFrame:
    """Add `p_holm`, the Holm-adjusted `p_value`, which controls the family-wise error rate."""
    p_value = col("p_value")
    asc_window = Window.partitionBy(family).orderBy(p_value.asc_nulls_last())
    num_remaining = (
        count(p_value).over(Window.partitionBy(family)) - rank().over(asc_window) + 1
    )
    capped_running_max = least(F.max("p_holm").over(asc_window), lit(1.0))
    return tests.withColumn("p_holm", p_value * num_remaining).withColumn(
        "p_holm", when(p_value.isNotNull(), capped_running_max)
    )


def with_benjamini_hochberg(tests: DataFrame, family: str) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value`, which controls each family's false discovery rate."""
    p_value = col("p_value")
    desc_window = Window.partitionBy(family).orderBy(p_value.desc_nulls_last())
    num_tests = count(p_value).over(Window.partitionBy(family))
    asc_rank = num_tests - rank().over(desc_window) + 1
    return tests.withColumn(
        "q_value", try_divide(p_value * num_tests, asc_rank)
    ).withColumn(
        "q_value", when(p_value.isNotNull(), F.min("q_value").over(desc_window))
    )
