"""Funnel queries over the extracts in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.funnels import baskets, carts, gate, paths, rates, reports, timing, waits
from tillscope.sources.extracts import Extracts


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts per stage, including the dealer step, and five conversion rates."""
    extracts = Extracts(spark, data_dir)
    return reports.funnel_report(
        extracts.split_events, extracts.users, extracts.products
    )


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions at the view, add-to-cart and purchase stages using only the event log."""
    return reports.compute_funnel_counts(Extracts(spark, data_dir).split_events)


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and conversion rates, including the dealer step, by state and product type."""
    extracts = Extracts(spark, data_dir)
    segment_columns = ["state", "product_type"]
    return reports.funnel_report(
        extracts.split_events, extracts.users, extracts.products, segment_columns
    )


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session conversion and drop-off rates per stage, flagging the largest drop-off."""
    return reports.dropoff(Extracts(spark, data_dir).split_events)


def funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts by state, channel and product type, with exact subtotals for drill-down."""
    extracts = Extracts(spark, data_dir)
    return reports.build_funnel_cube(
        extracts.split_events, extracts.users, extracts.products
    )


def experiment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's funnel, including the dealer step, to show which step a treatment affects."""
    extracts = Extracts(spark, data_dir)
    return reports.compute_funnel_by_arm(
        extracts.assignments, extracts.split_events, extracts.products
    )


def strict_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the stages reached per session and product, with each requiring all earlier stages."""
    extracts = Extracts(spark, data_dir)
    return gate.compute_strict_funnel_flags(extracts.split_events, extracts.products)


def gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases of regulated products with no verifiable prior FFL submission."""
    extracts = Extracts(spark, data_dir)
    return gate.audit_regulated_purchases(extracts.events, extracts.products)


def gated_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and value of orders pending at the dealer step."""
    extracts = Extracts(spark, data_dir)
    return gate.compute_dealer_backlog(extracts.orders, extracts.order_feed)


def leakiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by abandoned cart value for each product type."""
    extracts = Extracts(spark, data_dir)
    return carts.get_top_abandoned_products(extracts.split_events, extracts.products)


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart items, with the recovery time for those purchased within a week."""
    return carts.abandoned_carts(Extracts(spark, data_dir).events)


def funnel_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who viewed, added and purchased each product, in that order, within seven days."""
    return timing.compute_ordered_funnel(Extracts(spark, data_dir).events)


def funnel_step_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time between funnel stages per product type, with exact percentiles."""
    extracts = Extracts(spark, data_dir)
    return timing.compute_step_times(extracts.events, extracts.products)


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty most common session paths through the funnel."""
    return paths.get_top_session_paths(Extracts(spark, data_dir).events)


def purchase_chance_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a view of each product eventually leads to a purchase."""
    return paths.compute_purchase_probability(Extracts(spark, data_dir).events)


def score_stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session and product with its planned view, add-to-cart and purchase rates."""
    extracts = Extracts(spark, data_dir)
    return rates.score_sessions(
        extracts.events, extracts.sessions, extracts.users, extracts.products
    )


def restricted_state_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the reduction in add-to-cart and purchase rates in restricted states, per product type."""
    extracts = Extracts(spark, data_dir)
    step_outcomes = rates.count_step_outcomes(
        extracts.split_events, extracts.users, extracts.products
    )
    return rates.compute_restricted_state_friction(step_outcomes)


def fit_stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the stage conversion rates used for planning to observed traffic."""
    extracts = Extracts(spark, data_dir)
    return rates.fit_rates(
        rates.count_step_outcomes(
            extracts.split_events, extracts.users, extracts.products
        )
    )


def dealer_wait_times(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-06-29"
) -> DataFrame:
    """Return the time orders spend waiting for and at the dealer by state, including open orders."""
    extracts = Extracts(spark, data_dir)
    return waits.dealer_wait_times(
        extracts.orders, extracts.order_feed, extracts.users, cutoff
    )


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-occurring cart products as cross-sell candidates."""
    extracts = Extracts(spark, data_dir)
    return baskets.get_top_co_carted_products(extracts.events, extracts.products)
