"""Entry points that backfill the streaming jobs from a directory of extracts.

Each function replays its inputs as streams over several micro-batches, writes its tables and
checkpoints under `output`, and returns the final stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope.channels.acquisition import create_budget_df
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse
from tillscope.streaming.carts import CartTimeoutAlerter
from tillscope.streaming.experiments import ExperimentMonitor
from tillscope.streaming.funnel import HourlyFunnel
from tillscope.streaming.ingest import EventIngest
from tillscope.streaming.orders import ChannelProfit, PurchaseOrderMatcher
from tillscope.streaming.replay import ReplaySource, replay
from tillscope.streaming.traffic import SourceTraffic


def stream_event_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest events exactly once, routing late and future-dated events to a separate table."""
    job = EventIngest(Warehouse(spark, output))
    replay(job, ReplaySource.of_events(Extracts(spark, data_dir).events))
    return job.result()


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the gated funnel per event-time hour from the event stream."""
    extracts = Extracts(spark, data_dir)
    job = HourlyFunnel(Warehouse(spark, output), extracts.products)
    replay(job, ReplaySource.of_events(extracts.events))
    return job.result()


def stream_source_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events, sessions and purchases per traffic source over a 24-hour sliding window."""
    extracts = Extracts(spark, data_dir)
    job = SourceTraffic(Warehouse(spark, output), extracts.sessions)
    replay(job, ReplaySource.of_events(extracts.events))
    return job.result()


def stream_cart_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each cart item that is neither purchased nor removed within 30 minutes."""
    job = CartTimeoutAlerter(Warehouse(spark, output))
    replay(job, ReplaySource.of_events(Extracts(spark, data_dir).events))
    job.finish()
    return job.result()


def stream_experiment_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the conversion rate per experiment variant from the session and order streams."""
    extracts = Extracts(spark, data_dir)
    job = ExperimentMonitor(Warehouse(spark, output), extracts.assignments)
    sessions = ReplaySource.by_id(extracts.sessions, "session_id")
    replay(job, sessions, ReplaySource.by_id(extracts.orders, "order_id"))
    return job.result()


def stream_purchase_order_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match purchase events to booked orders as both arrive, to identify unmatched purchases."""
    extracts = Extracts(spark, data_dir)
    job = PurchaseOrderMatcher(Warehouse(spark, output))
    replay(
        job,
        ReplaySource.of_events(extracts.events),
        ReplaySource.by_id(extracts.orders, "order_id"),
    )
    return job.result()


def stream_channel_profit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: str | None = None,
) -> DataFrame:
    """Incrementally update channel revenue and profit from order updates, refunds and new orders."""
    extracts = Extracts(spark, data_dir)
    job = ChannelProfit(Warehouse(spark, output), extracts.users)
    job.start_from(extracts.orders, create_budget_df(spark, budget))
    replay(job, ReplaySource.by_id(extracts.order_feed, "feed_id"))
    return job.result()
