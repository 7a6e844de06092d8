"""Data quality checks: key constraints that Parquet cannot enforce, and order reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit, lower, trim

from tillscope.domain import PURCHASE
from tillscope.functions.labels import all_not_null, any_of, first_matching_label
from tillscope.functions.numbers import money_sum
from tillscope.operators.joins import join_null_safe, lookup_join, union_all
from tillscope.preparation.events import deduplicate_events
from tillscope.sources import schemas
from tillscope.sources.folders import materialize

# Target shop table for each change feed.
FEED_TARGETS = {
    "user_feed": schemas.USERS,
    "catalog_feed": schemas.PRODUCTS,
    "order_feed": schemas.ORDERS,
}


def _violates_primary_key(key_columns: Sequence[str]) -> Column:
    return (col("n_rows") > 1) | any_of(col(name).isNull() for name in key_columns)


def find_invalid_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with `n_rows`. Reads only key columns."""
    return (
        df.groupBy(*key_columns)
        .agg(count("*").alias("n_rows"))
        .filter(_violates_primary_key(key_columns))
    )


def check_primary_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the result of `find_invalid_keys` with each key's distinct row count, `n_versions`.

    This distinguishes exact duplicates from conflicts. Full rows are compared only for invalid keys.
    """
    invalid_keys = materialize(find_invalid_keys(df, key_columns).select(*key_columns))
    return (
        join_null_safe(df, invalid_keys, key_columns, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_columns)
        .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_versions"))
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return child rows whose `column` has no match in `parent`. Null foreign keys are allowed."""
    return lookup_join(
        child.filter(all_not_null(column)), parent.select(column), [column], "left_anti"
    )


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each shop table or change feed against the primary key of its target table."""
    violations = []
    for name, df in tables.items():
        key_columns = schemas.primary_key(FEED_TARGETS.get(name, name))
        key_id, key_name = _key_id_and_name(key_columns)
        violations.append(
            check_primary_key(df, key_columns).select(
                lit(name).alias("table_name"),
                key_id.alias("key_id"),
                key_name.alias("key_name"),
                "n_rows",
                "n_versions",
            )
        )
    return union_all(violations)


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per child row and violated foreign key across the six shop tables."""
    violations = []
    for name, df in tables.items():
        row_id, experiment_name = _key_id_and_name(schemas.primary_key(name))
        violations.extend(
            check_foreign_key(df, tables[parent], column).select(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                row_id.alias("row_id"),
                experiment_name.alias("experiment_name"),
                col(column).alias("missing_id"),
            )
            for column, parent in schemas.get_foreign_keys(name).items()
        )
    return union_all(violations).distinct()


def _key_id_and_name(key_columns: Sequence[str]) -> tuple[Column, Column]:
    """Return a primary key's id and name columns. The name is null except for assignments."""
    return col(key_columns[0]), (
        col(key_columns[1]) if len(key_columns) > 1 else lit(None).cast("string")
    )


def find_label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent `usual_label` only in case or surrounding spaces.

    Reports match text exactly, so each variant's `n_rows` rows are left out of their intended group.
    """
    labels = union_all(
        df.withColumn("table_name", lit(name)).unpivot(
            "table_name",
            list(schemas.get_max_text_lengths(name)),
            "column_name",
            "label",
        )
        for name, df in tables.items()
    )
    group_columns = ["table_name", "column_name"]
    label_window = Window.partitionBy(*group_columns, lower(trim("label")))
    most_frequent_label = first("label").over(
        label_window.orderBy(desc("n_rows"), "label")
    )
    return (
        labels.groupBy(*group_columns, "label")
        .agg(count("*").alias("n_rows"))
        .withColumn("usual_label", most_frequent_label)
        .filter(col("label") != col("usual_label"))
    )


def reconcile_orders(
    events: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return sessions whose orders and purchase events differ in count or amount."""
    purchases = deduplicate_events(
        events, "session_id", "product_id", of_type=PURCHASE
    ).join(products.select("product_id", "price"), "product_id", "left")
    mismatch_type = first_matching_label(
        {
            "missing_order": col("purchases") > col("orders"),
            "missing_event": col("orders") > col("purchases"),
            "amount_differs": col("list_value") != col("revenue"),
        }
    )
    return (
        union_all([purchases, orders.select("session_id", "order_id", "revenue")])
        .filter(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            count("event_id").alias("purchases"),
            count("order_id").alias("orders"),
            money_sum("price").alias("list_value"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("finding", mismatch_type)
        .filter(all_not_null("finding"))
    )
