"""Channel analysis jobs for a data directory. `budget` has the format `email=450,social=900`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.channels import (
    acquisition,
    attribution,
    cohorts,
    journeys,
    sales,
    spend,
    traffic,
)
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse


def channel_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: str | None = None,
) -> DataFrame:
    """Report CAC, CAC rank, revenue and profit for each budgeted channel, lowest CAC first.

    The report is written under `output`, along with a summary of the best and worst channels.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output)
    budget_df = acquisition.create_budget_df(spark, budget)
    report = acquisition.build_channel_report(
        extracts.users, extracts.orders, budget_df
    )
    stored_report = warehouse.store("reports/channels", report)
    warehouse.store(
        "reports/channel_highlights",
        acquisition.build_channel_highlights(stored_report),
    )
    return acquisition.sort_by_cac_rank(stored_report)


def channel_cac(
    spark: SparkSession, data_dir: str, budget: str | None = None
) -> DataFrame:
    """Compute each channel's budgeted spend per acquired user."""
    budget_df = acquisition.create_budget_df(spark, budget)
    return acquisition.compute_channel_cac(Extracts(spark, data_dir).users, budget_df)


def channel_highlights(
    spark: SparkSession, data_dir: str, budget: str | None = None
) -> DataFrame:
    """Return the channels with the best and worst CAC and the highest profit and revenue."""
    extracts = Extracts(spark, data_dir)
    budget_df = acquisition.create_budget_df(spark, budget)
    return acquisition.build_channel_highlights(
        acquisition.build_channel_report(extracts.users, extracts.orders, budget_df)
    )


def users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups per channel, including channels with no budget."""
    return acquisition.count_users_by_channel(Extracts(spark, data_dir).users)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per channel, including channels with no budget."""
    extracts = Extracts(spark, data_dir)
    return acquisition.sum_revenue_by_channel(extracts.users, extracts.orders)


def union_spend_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union overlapping marketing spend exports into one deduplicated table."""
    return spend.union_exports(Extracts(spark, data_dir).ad_spend)


def monthly_channel_cac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CAC and CAC rank per channel and month from actual spend."""
    extracts = Extracts(spark, data_dir)
    return spend.compute_monthly_cac(extracts.ad_spend, extracts.users)


def channel_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's profit after cost of goods and marketing, and its return on spend."""
    extracts = Extracts(spark, data_dir)
    return sales.margin(
        extracts.events, extracts.users, extracts.products, extracts.ad_spend
    )


def top_products_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's top ten products by list-price revenue."""
    extracts = Extracts(spark, data_dir)
    return sales.get_top_products(extracts.events, extracts.users, extracts.products)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per channel, flagging anomalies against a trailing 28-day baseline."""
    extracts = Extracts(spark, data_dir)
    return sales.detect_revenue_anomalies(extracts.orders, extracts.users)


def cohort_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly signup cohort's cumulative revenue and when it pays back its cost."""
    extracts = Extracts(spark, data_dir)
    return cohorts.compute_cohort_payback(
        extracts.users, extracts.orders, extracts.ad_spend
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly retention of signup cohorts per acquisition channel."""
    extracts = Extracts(spark, data_dir)
    return cohorts.retention(extracts.users, extracts.sessions)


def time_to_first_order(
    spark: SparkSession,
    data_dir: str,
    log_start: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Estimate time to first order per channel, accounting for right-censored recent signups."""
    extracts = Extracts(spark, data_dir)
    return cohorts.estimate_time_to_first_order(
        extracts.users, extracts.orders, log_start, as_of
    )


def conversion_change_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose month-over-month conversion changes into traffic mix and within-source effects."""
    extracts = Extracts(spark, data_dir)
    return traffic.decompose_conversion_change(extracts.sessions, extracts.orders)


def first_last_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its first- and last-touch sources in a 30-day lookback window."""
    extracts = Extracts(spark, data_dir)
    return attribution.first_last_touch(
        extracts.orders, extracts.sessions, extracts.users
    )


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders and revenue to sources, split equally over the prior 30 days' sessions."""
    extracts = Extracts(spark, data_dir)
    return attribution.compute_linear_attribution(extracts.orders, extracts.sessions)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traffic source's removal effect: the share of conversions lost without it."""
    extracts = Extracts(spark, data_dir)
    return journeys.compute_markov_attribution(extracts.sessions, extracts.orders)
