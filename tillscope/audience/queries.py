"""Jobs that build audience tables and estimates from the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.audience import estimates, facts, identity, visits
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse


def build_session_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per session, with its source, user, funnel stages, orders and revenue."""
    extracts = Extracts(spark, data_dir)
    facts_df = facts.session_facts(
        extracts.sessions, extracts.users, extracts.events, extracts.orders
    )
    return Warehouse(spark, output).store("session_facts", facts_df)


def build_user_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user, with their activity, orders, revenue and time to first order."""
    extracts = Extracts(spark, data_dir)
    facts_df = facts.user_facts(extracts.users, extracts.sessions, extracts.orders)
    return Warehouse(spark, output).store("user_facts", facts_df)


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event log into visits using a 30-minute inactivity timeout."""
    return visits.sessionize(Extracts(spark, data_dir).events)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share sessions, and flag groups in both arms of an experiment."""
    extracts = Extracts(spark, data_dir)
    return identity.find_linked_accounts(
        extracts.users, extracts.sessions, extracts.events, extracts.assignments
    )


def approx_segment_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write compact daily funnel sketches and estimate each segment's monthly funnel from them."""
    extracts = Extracts(spark, data_dir)
    daily_sketches = estimates.daily_funnel_sketches(
        extracts.events, extracts.users, extracts.products
    )
    return estimates.estimate_monthly_funnel(
        Warehouse(spark, output).store("daily_funnel_sketches", daily_sketches)
    )


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users per acquisition channel."""
    extracts = Extracts(spark, data_dir)
    return estimates.estimate_rolling_users(extracts.events, extracts.users)


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap between each pair of budgeted channels."""
    return estimates.estimate_source_overlap(Extracts(spark, data_dir).sessions)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per channel and shipping method."""
    extracts = Extracts(spark, data_dir)
    return estimates.estimate_order_quantiles(extracts.orders, extracts.users)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent users, sessions and products in the event log, such as crawlers."""
    return estimates.find_heavy_hitters(Extracts(spark, data_dir).events)
