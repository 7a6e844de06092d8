"""Shared helpers for the event log, which may contain exact duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def has_event_type(*event_types: str) -> Column:
    """Return a predicate that matches events of any of the given types."""
    return col("event_type").isin(*event_types)


def deduplicate_events(
    events: DataFrame, *columns: str, of_type: str | None = None
) -> DataFrame:
    """Return distinct `event_id` and `columns` rows, deduplicating map-side before the shuffle."""
    if of_type is not None:
        events = events.filter(has_event_type(of_type))
    return events.select("event_id", *columns).distinct()


def with_user_and_product(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join events to products and users, dropping rows with an unknown product or user."""
    return events.join(products, "product_id").join(users, "user_id")
