"""Conform raw feed rows to the target schema and tag invalid rows with a reject reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from tillscope.domain import REGULATED_TYPES
from tillscope.functions.clock import date_of
from tillscope.functions.labels import any_of, first_matching_label, is_one_of
from tillscope.functions.numbers import nan_to_null, round_to_cents
from tillscope.sources import schemas

_AMOUNT_COLUMNS = ("price", "cost")


def over_limit(table: str) -> dict[str, Column]:
    """Map each text column of a shop table to a predicate for exceeding its maximum length."""
    return {
        name: length(name) > max_length
        for name, max_length in schemas.get_max_text_lengths(table).items()
    }


def conform_types(df: DataFrame, table: str) -> DataFrame:
    """Select the table's declared columns by name and cast them to their declared types."""
    return df.select(
        *[col(f.name).cast(f.dataType) for f in schemas.SHOP_TABLES[table]]
    )


def flag_regulated(
    products: DataFrame, regulated_types: Sequence[str] = REGULATED_TYPES
) -> DataFrame:
    """Set `requires_ffl` from the product type. Products with a null type are not regulated."""
    return products.withColumn(
        "requires_ffl", is_one_of("product_type", regulated_types)
    )


def with_signup_date(user_feed: DataFrame) -> DataFrame:
    """Derive the users table's `signup_date` column from the feed's `signup_at` timestamp."""
    return user_feed.withColumn("signup_date", date_of("signup_at"))


def conform_users(user_feed: DataFrame) -> DataFrame:
    """Convert feed upserts to user rows, with the first invalid column in `failed_column`."""
    failed_column = first_matching_label(
        {"user_id": col("user_id").isNull(), **over_limit(schemas.USERS)}
    )
    return with_signup_date(user_feed.filter(col("change_type") == "upsert")).select(
        "feed_id",
        *schemas.column_names(schemas.USERS),
        failed_column.alias("failed_column"),
    )


def conform_catalog(catalog_feed: DataFrame) -> DataFrame:
    """Round amounts to cents, flag regulated products and set `reject_reason` on invalid rows.

    The original amounts are preserved in `raw_price` and `raw_cost`.
    """
    out_of_range = [
        nan_to_null(f"raw_{name}").isNotNull() & col(name).isNull()
        for name in _AMOUNT_COLUMNS
    ]
    reject_reason = first_matching_label(
        {
            "null_key": col("product_id").isNull(),
            "too_long": any_of(over_limit(schemas.PRODUCTS).values()),
            "out_of_range": any_of(out_of_range),
        }
    )
    return (
        flag_regulated(catalog_feed)
        .withColumnsRenamed({name: f"raw_{name}" for name in _AMOUNT_COLUMNS})
        .withColumns({name: round_to_cents(f"raw_{name}") for name in _AMOUNT_COLUMNS})
        .withColumn("reject_reason", reject_reason)
    )
