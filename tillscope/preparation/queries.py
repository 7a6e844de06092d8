"""Data quality checks and derived tables for a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.preparation import checks, derive
from tillscope.preparation.pricing import sales_facts
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null primary keys in the extracts and feeds before loading."""
    extracts = Extracts(spark, data_dir)
    feeds = {name: extracts.table(name) for name in checks.FEED_TARGETS}
    return checks.primary_key_violations({**extracts.shop_tables(), **feeds})


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that reference a nonexistent user, session or product."""
    return checks.foreign_key_violations(Extracts(spark, data_dir).shop_tables())


def check_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that reports treat as distinct but differ only in case or surrounding spaces."""
    return checks.find_label_variants(Extracts(spark, data_dir).shop_tables())


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose orders and purchase events differ in count or amount."""
    extracts = Extracts(spark, data_dir)
    return checks.reconcile_orders(extracts.events, extracts.orders, extracts.products)


def orders_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive orders from purchase events, with list prices and FFL dealer status."""
    extracts = Extracts(spark, data_dir)
    return derive.orders_from_purchases(extracts.events, extracts.products)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's status and revenue history for point-in-time reporting."""
    extracts = Extracts(spark, data_dir)
    return derive.order_history(extracts.orders, extracts.order_feed)


def enrich_session_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich kiosk visits with the user's state and the product's type and price."""
    extracts = Extracts(spark, data_dir)
    return derive.enrich_visits(
        extracts.kiosk_visits, extracts.users, extracts.products
    )


def flags_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each kiosk visit's stage flags to event log rows."""
    return derive.flags_to_events(Extracts(spark, data_dir).kiosk_visits)


def offset_visit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each kiosk visit's end time, date and reservation deadline."""
    return derive.offset_visit_times(Extracts(spark, data_dir).kiosk_visits)


def build_sales_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one row per purchase with its point-in-time price, cost and margin."""
    extracts = Extracts(spark, data_dir)
    facts = sales_facts(extracts.events, extracts.products, extracts.catalog_feed)
    return Warehouse(spark, output).store("sales_facts", facts)
