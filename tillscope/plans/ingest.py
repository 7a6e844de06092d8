"""Ingestion of raw feeds into typed tables, with invalid rows sent to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillscope.functions.labels import all_not_null
from tillscope.preparation.conform import conform_catalog, conform_users
from tillscope.sources import schemas
from tillscope.sources.event_lines import LOADED, parse_event_lines
from tillscope.sources.warehouse import Warehouse

APP_EVENTS = "app_events"
CONFORMED_USERS = "conformed_users"
PREPARED_CATALOG = "prepared_catalog"


def ingest_event_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse exported lines, store their events, and return the outcome of each line.

    Idempotent: events and lines stored by an earlier run are not written again.
    """
    event_columns = schemas.column_names(schemas.EVENTS)
    is_loaded = col("outcome") == LOADED
    parsed = parse_event_lines(lines)
    rejected = parsed.filter(~is_loaded).drop(*event_columns)
    warehouse.quarantine(APP_EVENTS).append_missing(rejected, ["file_name", "line_id"])
    events = warehouse.table(APP_EVENTS)
    events.create(schemas.SHOP_TABLES[schemas.EVENTS])
    events.append_missing(parsed.filter(is_loaded), ["event_id"])
    return parsed.select("line_id", "outcome", *event_columns)


def ingest_user_feed(warehouse: Warehouse, user_feed: DataFrame) -> DataFrame:
    """Store the feed's valid upserts, and return all upserts with their `failed_column`."""
    conformed = conform_users(user_feed)
    is_rejected = all_not_null("failed_column")
    warehouse.quarantine(CONFORMED_USERS).append_missing(
        conformed.filter(is_rejected), ["feed_id"]
    )
    accepted = conformed.filter(~is_rejected).drop("failed_column")
    warehouse.table(CONFORMED_USERS).append_missing(accepted, ["feed_id"])
    return conformed


def ingest_catalog_feed(warehouse: Warehouse, catalog_feed: DataFrame) -> DataFrame:
    """Store the feed's valid rows, and return all rows, typed and with their `reject_reason`."""
    conformed = conform_catalog(catalog_feed)
    is_rejected = all_not_null("reject_reason")
    output_columns = ["feed_id", *schemas.column_names(schemas.PRODUCTS)]
    warehouse.quarantine(PREPARED_CATALOG).append_missing(
        conformed.filter(is_rejected), ["feed_id"]
    )
    accepted = conformed.filter(~is_rejected).select(*output_columns)
    warehouse.table(PREPARED_CATALOG).append_missing(accepted, ["feed_id"])
    return conformed.select(*output_columns, "reject_reason")
