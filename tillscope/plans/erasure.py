"""Erasure of deleted accounts from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tillscope.functions.labels import all_not_null, any_of, is_one_of
from tillscope.operators.joins import lookup_join, union_all
from tillscope.operators.ranking import last_per_key
from tillscope.plans.merge import VERSION_COLUMNS
from tillscope.sources import schemas
from tillscope.sources.folders import materialize
from tillscope.sources.warehouse import Warehouse

# Child tables come first, so a rerun after an interruption can still look up the sessions to erase.
TABLES = (
    schemas.ORDERS,
    schemas.EVENTS,
    schemas.SESSIONS,
    schemas.ASSIGNMENTS,
    schemas.USERS,
)


def find_deleted_users(user_feed: DataFrame) -> DataFrame:
    """Return the `user_id` of each account whose latest change (upsert or delete) is a delete."""
    is_valid_change = all_not_null("user_id") & is_one_of(
        "change_type", ["upsert", "delete"]
    )
    changes = user_feed.filter(is_valid_change)
    latest = last_per_key(
        changes.select("user_id", "change_type", *VERSION_COLUMNS),
        ["user_id"],
        VERSION_COLUMNS,
    )
    return latest.filter(col("change_type") == "delete").select("user_id")


def erase_users(warehouse: Warehouse, users: DataFrame) -> DataFrame:
    """Delete the users and their assignments, sessions and events; return row counts per table.

    Orders are retained to preserve revenue, with erased user IDs set to null. All remaining
    references to deleted sessions are also set to null. Earlier table versions remain on disk until
    their `stale_folders` are deleted. Quarantine and derived tables are not modified.
    """
    users = materialize(users)
    sessions = lookup_join(
        warehouse.table(schemas.SESSIONS).read(), users, ["user_id"], "left_semi"
    )
    erased_ids = {
        "user_id": users,
        "session_id": materialize(sessions.select("session_id")),
    }
    return union_all(
        [_erase_from_table(warehouse, name, erased_ids) for name in TABLES]
    )


def _erase_from_table(
    warehouse: Warehouse, name: str, erased_ids: dict[str, DataFrame]
) -> DataFrame:
    table = warehouse.table(name)
    df, is_erased = table.read(), {}
    for key in erased_ids.keys() & {"user_id", *schemas.get_foreign_keys(name)}:
        df = lookup_join(
            df, erased_ids[key].withColumn(f"gone_{key}", lit(True)), [key]
        )
        is_erased[key] = all_not_null(f"gone_{key}")
    should_delete = lit(False) if name == schemas.ORDERS else is_erased["user_id"]
    retained = df.filter(~should_delete).withColumns(
        {k: when(~is_erased[k], col(k)) for k in is_erased}
    )
    table.replace(retained.select(*schemas.column_names(name)), **table.progress)

    updated = table.read()
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("rows_before"),
        count_if(should_delete).alias("removed"),
        count_if(~should_delete & any_of(is_erased.values())).alias("detached"),
    ).withColumns(
        {
            "rows_after": updated.agg(count("*")).scalar(),
            "users_after": updated.agg(count_distinct("user_id")).scalar(),
        }
    )
