"""Creating the shop database and loading it with rows that satisfy its constraints."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, struct, to_json

from tillscope.functions.labels import all_not_null, any_of, first_matching_label
from tillscope.functions.numbers import zero_if_null
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ranking import first_per_key
from tillscope.preparation.checks import find_invalid_keys, check_foreign_key
from tillscope.preparation.conform import conform_types, over_limit
from tillscope.sources import schemas
from tillscope.sources.extracts import create_literal_table
from tillscope.sources.folders import materialize
from tillscope.sources.stored import StagedWrite
from tillscope.sources.warehouse import LoadError, Warehouse

REJECT_REASON_COLUMN = "reject_reason"


def create_tables(warehouse: Warehouse) -> None:
    """Create the six shop tables empty, skipping any that already exist."""
    for name, schema in schemas.SHOP_TABLES.items():
        warehouse.table(name).create(schema)


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the stored schemas, with its type and constraints."""
    columns = [
        {
            "table_name": name,
            "column_name": field.name,
            "ordinal": ordinal,
            "data_type": field.dataType.simpleString(),
            "max_length": field.metadata.get("max_length"),
            "in_primary_key": field.metadata.get("primary_key", False),
            "parent_table": field.metadata.get("parent"),
        }
        for name in schemas.SHOP_TABLES
        for ordinal, field in enumerate(warehouse.table(name).schema, start=1)
    ]
    return create_literal_table(
        warehouse.spark,
        columns,
        "table_name string, column_name string, ordinal int, data_type string,"
        " max_length int, in_primary_key boolean, parent_table string",
    )


def reload_tables(warehouse: Warehouse, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Overwrite the six shop tables with the extracts' valid rows and return reconciliation counts.

    Exact duplicates are loaded once. Rows that exceed a text length limit are quarantined, followed
    by orphans whose parent was not loaded. Null or conflicting primary keys cannot be repaired
    safely and fail the load. No table is modified until all six have been validated.
    """
    create_tables(warehouse)
    load_id = uuid.uuid4().hex
    staging_futures: dict[str, Future[StagedWrite]] = {}

    def stage_table(name: str) -> StagedWrite:
        parents = {
            p: staging_futures[p].result().accepted
            for p in schemas.get_foreign_keys(name).values()
        }
        validated = _validate_extract(extracts[name], name, parents)
        return warehouse.table(name).stage(
            validated, accept=col(REJECT_REASON_COLUMN).isNull()
        )

    def quarantine_rejected(name: str) -> None:
        warehouse.quarantine(name).replace(
            staging_futures[name].result().rejected, load_id=load_id
        )

    # Each table waits only for its own parents, so that small tables do not leave the cluster idle.
    with ThreadPoolExecutor(len(schemas.SHOP_TABLES)) as pool:

        def submit_step(step: Callable, name: str) -> Future:
            # PySpark does not return a decorator when pinned thread mode is disabled.
            decorator = inheritable_thread_target(warehouse.spark)
            return pool.submit(decorator(step) if callable(decorator) else step, name)

        for name in schemas.SHOP_TABLES:
            staging_futures[name] = submit_step(stage_table, name)
        staged_writes = {
            name: future.result() for name, future in staging_futures.items()
        }
        _require_valid_primary_keys(staged_writes)
        for quarantine_future in [
            submit_step(quarantine_rejected, name) for name in staged_writes
        ]:
            quarantine_future.result()

    for name, staged_write in staged_writes.items():
        warehouse.table(name).publish(staged_write, load_id=load_id)
    return _summarize_row_counts(warehouse, staged_writes)


def read_loaded_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the six shop tables, failing unless they all come from the same load."""
    if warehouse.require_one_load() is None:
        raise LoadError(f"the last load into {warehouse.location} did not finish")
    return {name: warehouse.table(name).read() for name in schemas.SHOP_TABLES}


def store_unchecked(warehouse: Warehouse, extracts: Mapping[str, DataFrame]) -> None:
    """Overwrite the six shop tables with the extracts' distinct rows, without validation."""
    create_tables(warehouse)
    load_id = uuid.uuid4().hex
    for name, df in extracts.items():
        deduplicated = df.select(*schemas.column_names(name)).distinct()
        warehouse.table(name).replace(deduplicated, load_id=load_id)


def append_new_orders(
    warehouse: Warehouse, order_feed: DataFrame, users: DataFrame, sessions: DataFrame
) -> None:
    """Append the earliest feed record of each order that is not yet in the orders table.

    Orders referencing an unknown user or session are quarantined. Existing orders never change.
    """
    orders = warehouse.table(schemas.ORDERS)
    new_orders = first_per_key(
        order_feed.filter(all_not_null("order_id")), ["order_id"], ["feed_id"]
    ).join(orders.read(), "order_id", "left_anti")
    parents = {schemas.USERS: users, schemas.SESSIONS: sessions}
    flagged = _with_orphan_flag(new_orders, order_feed, schemas.ORDERS, parents)
    reason = lit("orphaned").alias(REJECT_REASON_COLUMN)
    rejected = flagged.filter("orphaned").select(*order_feed.columns, reason)
    warehouse.quarantine("order_feed").append_missing(rejected, ["feed_id"])
    orders.append(flagged.filter(~col("orphaned")))


def _with_orphan_flag(
    df: DataFrame, source: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `orphaned` flag, true when any foreign key has no match in its parent table.

    Unmatched keys are computed first from the distinct keys of `source`, which `df` derives from.
    There are few of them, so `df` does not need a shuffle regardless of the parent tables' size.
    """
    foreign_keys = schemas.get_foreign_keys(table_name)
    df = df.withColumn("orphaned", lit(False))
    if not foreign_keys:
        return df
    unmatched_keys = materialize(
        union_all(
            check_foreign_key(source.select(column).distinct(), parents[parent], column)
            for column, parent in foreign_keys.items()
        )
    )
    for column in foreign_keys:
        df = lookup_join(
            df, unmatched_keys.select(column, lit(True).alias("_unknown")), [column]
        )
        df = df.withColumn("orphaned", coalesce("_unknown", "orphaned")).drop(
            "_unknown"
        )
    return df


def _validate_extract(
    extract: DataFrame, table_name: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate the extract, adding each row's `occurrences` count and reject reason, if any."""
    typed = conform_types(extract, table_name)
    deduplicated = typed.groupBy(*schemas.column_names(table_name)).agg(
        F.count("*").alias("occurrences")
    )
    reason = first_matching_label(
        {
            "too_long": any_of(over_limit(table_name).values()),
            "orphaned": col("orphaned"),
        }
    )
    flagged = _with_orphan_flag(deduplicated, typed, table_name, parents)
    return flagged.withColumn(REJECT_REASON_COLUMN, reason).drop("orphaned")


def _require_valid_primary_keys(staged_writes: Mapping[str, StagedWrite]) -> None:
    violations = []
    for name, staged_write in staged_writes.items():
        key = schemas.primary_key(name)
        key_label = concat(lit(f"{name} "), to_json(struct(*key))).alias("key")
        violations.append(
            find_invalid_keys(staged_write.accepted, key).select(key_label)
        )
    count, example = union_all(violations).agg(F.count("*"), F.min("key")).first()
    if count:
        raise LoadError(
            f"{count} primary keys are null or ambiguous, such as {example}"
        )


def _summarize_row_counts(
    warehouse: Warehouse, staged_writes: Mapping[str, StagedWrite]
) -> DataFrame:
    combined = union_all(
        df.withColumn("table_name", lit(name))
        for name, staged_write in staged_writes.items()
        for df in (
            staged_write.accepted.select("occurrences"),
            staged_write.rejected.select("occurrences", REJECT_REASON_COLUMN),
            warehouse.table(name).read().select(lit(True).alias("stored")),
        )
    )
    table_names = [{"table_name": name} for name in staged_writes]
    all_tables = create_literal_table(warehouse.spark, table_names, "table_name string")
    rows_in = zero_if_null(F.sum("occurrences"))
    per_table = union_all([combined, all_tables]).groupBy("table_name")
    return per_table.agg(
        rows_in.alias("rows_in"),
        (rows_in - F.count("occurrences")).alias("copies"),
        *[
            count_if(col(REJECT_REASON_COLUMN) == reason).alias(reason)
            for reason in ("too_long", "orphaned")
        ],
        F.count("stored").alias("loaded"),
    )
