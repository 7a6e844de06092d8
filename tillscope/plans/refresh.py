"""Incrementally refresh the daily funnel table from new events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from tillscope.functions.clock import date_of, timestamp_literal
from tillscope.functions.labels import all_not_null
from tillscope.funnels.stages import basic_stages, event_flags, stage_flag_aggs
from tillscope.operators.sizing import materialize_in_small_tasks, with_small_tasks
from tillscope.preparation.events import deduplicate_events
from tillscope.sources.warehouse import Warehouse


class DailyFunnel:
    """Counts of events and of sessions that viewed, added and purchased, per `event_date`.

    Distinct session counts are not additive across runs, so each run first stores aggregates per
    date and session, then recomputes the affected dates from them. Both tables checkpoint their
    last run, so an interrupted run can resume at either step. Events at a run's watermark (its
    latest `received_at`) are stored with their ids, because more may arrive with that timestamp.
    """

    def __init__(self, warehouse: Warehouse):
        self.sessions = warehouse.table("daily_funnel_sessions")
        self.days = warehouse.keyed_table("daily_funnel", ["event_date"])

    def refresh(self, events: DataFrame, received_before: str | None = None) -> None:
        """Process the events received since the last run.

        If the log is still being written, set `received_before` to a time up to which it is complete.
        """
        progress = self.sessions.progress
        new_events = events
        if received_before is not None:
            new_events = new_events.filter(
                col("received_at") < timestamp_literal(received_before)
            )
        if progress.get("read_through"):
            since_watermark = col("received_at") >= timestamp_literal(
                progress["read_through"]
            )
            processed = self.sessions.read().filter(since_watermark)
            new_events = new_events.filter(since_watermark).join(
                processed, "event_id", "left_anti"
            )
        new_events = new_events.filter(all_not_null("event_timestamp"))
        new_watermark = new_events.agg(F.max("received_at").cast("string")).first()[0]
        if new_watermark is not None or not self.sessions.exists():
            run_id = progress.get("run", 0) + 1
            session_days = _aggregate_session_days(
                new_events, timestamp_literal(new_watermark)
            ).withColumn("run", lit(run_id))
            self.sessions.append(
                with_small_tasks(session_days), read_through=new_watermark, run=run_id
            )
        if self.days.progress != self.sessions.progress:
            self.days.upsert(self._restated_days(), **self.sessions.progress)

    def _restated_days(self) -> DataFrame:
        stages = basic_stages()
        session_days = self.sessions.read()
        # Filter on literal dates to enable data skipping. Distinct dates are few enough to collect.
        new_rows = session_days.filter(col("run") > self.days.progress.get("run", 0))
        affected_dates = new_rows.agg(
            collect_set(col("event_date").cast("string"))
        ).first()[0]
        return materialize_in_small_tasks(
            session_days.filter(
                col("event_date").isin([date_of(lit(day)) for day in affected_dates])
            )
            .groupBy("event_date", "session_id")
            .agg(F.sum("events").alias("events"), *stage_flag_aggs(stages))
            .groupBy("event_date")
            .agg(
                F.sum("events").alias("events"),
                *[
                    count_if(col(s) & all_not_null("session_id")).alias(s)
                    for s in stages
                ],
            )
        )


def _aggregate_session_days(events: DataFrame, watermark: Column) -> DataFrame:
    """Aggregate deduplicated events by date and session, keeping event ids at the watermark.

    Duplicates of an event share the same `received_at`, so no event is counted by two runs.
    """
    dated_events = events.withColumn("event_date", date_of("event_timestamp"))
    columns = ["event_date", "session_id", "event_type", "received_at"]
    return (
        deduplicate_events(dated_events, *columns)
        .withColumn("event_id", when(col("received_at") == watermark, col("event_id")))
        .groupBy("event_date", "session_id", "event_id")
        .agg(
            count("*").alias("events"),
            F.max("received_at").alias("received_at"),
            *stage_flag_aggs(event_flags()),
        )
        .sortWithinPartitions("event_date")
    )
