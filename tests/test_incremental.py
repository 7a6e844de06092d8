"""Tests for streaming and incremental jobs, with batch boundaries chosen to expose edge cases."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.shops import T0, at, make_records
from tillscope.channels.acquisition import create_budget_df
from tillscope.plans.merge import CurrentOrders
from tillscope.plans.refresh import DailyFunnel
from tillscope.sources.extracts import Extracts
from tillscope.statements import get_job_sql
from tillscope.streaming.carts import CartTimeoutAlerter
from tillscope.streaming.experiments import ExperimentMonitor
from tillscope.streaming.funnel import HourlyFunnel
from tillscope.streaming.ingest import EventIngest
from tillscope.streaming.orders import ChannelProfit, PurchaseOrderMatcher
from tillscope.streaming.queries import stream_experiment_monitor
from tillscope.streaming.replay import ReplaySource, replay
from tillscope.streaming.traffic import SourceTraffic

VIEW = "view_product"
ADD = "add_to_cart"
BUY = "purchase"


def make_event(
    event_id, event_type, event_time, received_at=None, session_id=1
) -> dict:
    return {
        "event_id": event_id,
        "session_id": session_id,
        "product_id": 1,
        "event_type": event_type,
        "event_timestamp": event_time,
        "received_at": received_at or event_time,
    }


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a function that appends rows to a job's input streams and processes all available data."""

    def append_and_run(job, **batches):
        streams = []
        for table, rows in batches.items():
            landing_dir = str(tmp_path / "landing" / table)
            batch_df = frame(table, rows)
            batch_df.write.mode("append").parquet(landing_dir)
            streams.append(
                spark.readStream.schema(batch_df.schema).parquet(landing_dir)
            )
        query = job.start(*streams, availableNow=True)
        query.awaitTermination()
        return query

    return append_and_run


def test_ingest_deduplicates_redeliveries_but_keeps_out_of_order_events(
    warehouse, deliver
):
    job = EventIngest(warehouse)
    on_time = make_event(1, VIEW, T0, at(hours=24))
    late = make_event(2, VIEW, T0, at(days=40))
    deliver(job, events=[on_time, late])
    deliver(job, events=[on_time, late, make_event(3, VIEW, T0, at(days=-400))])
    assert_rows_equal(job.on_time.read().select("event_id"), [(1,)])
    assert_rows_equal(
        job.set_apart.read().select("event_id", "lane"), [(2, "late"), (3, "bad_time")]
    )


def test_second_replay_ingests_only_new_events(warehouse, frame):
    job = EventIngest(warehouse)
    events = [make_event(n, VIEW, at(days=n)) for n in range(4)]
    replay(job, ReplaySource.of_events(frame("events", events[:3])), min_batches=2)
    replay(job, ReplaySource.of_events(frame("events", events)), min_batches=2)
    assert_rows_equal(job.result().select("event_id"), zip(range(4)))
    assert job.on_time.progress == {"batch": 2}


def test_restart_between_events_with_same_timestamp_loses_no_data(warehouse, frame):
    job = EventIngest(warehouse)
    funnel = DailyFunnel(warehouse)
    events = [make_event(2, VIEW, T0), make_event(1, BUY, T0)]
    for available_events in (events[:1], events, events):
        replay(job, ReplaySource.of_events(frame("events", available_events)))
        funnel.refresh(frame("events", available_events))
    assert_rows_equal(job.result().select("event_id"), [(1,), (2,)])
    assert_rows_equal(funnel.days.read(), [(T0.date(), 2, 1, 0, 1)])


def test_partial_then_full_replay_matches_single_run(spark, sample_dir, warehouse):
    extracts = Extracts(spark, sample_dir)
    job = ExperimentMonitor(warehouse, extracts.assignments)
    orders = extracts.orders
    session_subset = extracts.sessions.filter("hash(session_id) > 0")
    replay(
        job,
        ReplaySource.by_id(session_subset, "session_id"),
        ReplaySource.by_id(orders, "order_id"),
        min_batches=1,
    )
    result = stream_experiment_monitor(spark, sample_dir, warehouse.location)
    assert_matches_sql(
        result.toArrow(), get_job_sql(stream_experiment_monitor), sample_dir
    )


def test_input_scans_do_not_grow_with_batch_count(spark, frame, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    job = EventIngest(warehouse)
    events_df = frame("events", [make_event(n, VIEW, at(days=n)) for n in range(6)])
    replay(
        job,
        ReplaySource.of_events(events_df.mapInArrow(count_rows, events_df.schema)),
        batch_rows=1,
    )
    assert job.on_time.progress == {"batch": 5} and rows_read.value <= 3 * 6


def test_hourly_funnel_accepts_events_one_day_late_then_evicts_state(
    warehouse, frame, deliver
):
    job = HourlyFunnel(warehouse, frame("products", [{"product_id": 1}]))
    end_of_hour = at(hours=1, microseconds=-1)
    one_day_later = at(hours=25, microseconds=-1)
    deliver(
        job, events=[make_event(1, VIEW, T0), make_event(2, "search", one_day_later)]
    )
    late_events = [
        make_event(2 + n, VIEW, end_of_hour, one_day_later, session_id=n)
        for n in (1, 2)
    ]
    deliver(job, events=late_events)
    query = deliver(job, events=[make_event(5, VIEW, at(days=9))])
    expected = [(T0, 2), (at(hours=24), 0), (at(days=9), 1)]
    assert_rows_equal(job.result().select("hour_start", "views"), expected)
    # Only the last event's two state rows remain: one for its stage and one for its hour.
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_initial_watermark_keeps_event_with_minimum_timestamp(
    warehouse, frame, deliver
):
    job = HourlyFunnel(warehouse, frame("products", [{"product_id": 1}]))
    deliver(job, events=[make_event(1, VIEW, datetime.min)])
    assert_rows_equal(job.result().select("hour_start", "views"), [(datetime.min, 1)])


def test_session_is_counted_once_per_sliding_window(warehouse, frame, deliver):
    job = SourceTraffic(warehouse, frame("sessions", [{"session_id": 1}]))
    purchase = make_event(1, BUY, T0)
    deliver(job, events=[purchase])
    deliver(job, events=[purchase, make_event(2, VIEW, at(hours=4))])
    counts = {
        -20: (1, 1, 1),
        -14: (2, 1, 1),
        -8: (2, 1, 1),
        -2: (2, 1, 1),
        4: (1, 1, 0),
    }
    assert_rows_equal(
        job.result(), [(at(hours=h), None, *values) for h, values in counts.items()]
    )


def test_traffic_retains_session_state_while_late_events_can_share_a_window(
    warehouse, frame, deliver
):
    job = SourceTraffic(warehouse, frame("sessions", [{"session_id": 1}]))
    now = at(hours=45)
    deliver(
        job, events=[make_event(1, VIEW, T0), make_event(2, VIEW, now, session_id=2)]
    )
    deliver(
        job,
        events=[
            make_event(3, VIEW, at(hours=21), now),
            make_event(4, VIEW, at(days=9)),
        ],
    )
    deliver(job, events=[make_event(1, VIEW, T0)])
    shared_window = job.result().filter(f"window_start = '{at(hours=-2)}'")
    assert_rows_equal(shared_window.select("events", "sessions"), [(2, 1)])
    assert_rows_equal(job.recent.read().select("event_id"), [(4,)])
    assert_rows_equal(job.out_of_turn.read().select("event_id"), [(1,)])


def test_cart_alert_waits_for_late_arriving_purchase(warehouse, deliver):
    job = CartTimeoutAlerter(warehouse)
    deadline = at(hours=24, minutes=30)
    cart_adds = [make_event(n, ADD, T0, session_id=n) for n in (1, 2)]
    deliver(job, events=[*cart_adds, make_event(3, ADD, deadline, session_id=3)])
    assert job.result().isEmpty()

    deliver(
        job,
        events=[
            make_event(4, BUY, at(minutes=30), deadline),
            make_event(5, BUY, at(hours=25)),
        ],
    )
    deliver(job, events=cart_adds)
    assert_rows_equal(job.result().select("event_id", "due_at"), [(2, at(minutes=30))])

    job.finish()
    job.finish()
    assert_rows_equal(job.result().select("event_id"), [(2,), (3,)])


def test_order_is_counted_whether_it_arrives_before_or_after_its_session(
    warehouse, frame, deliver
):
    assignments = frame("assignments", [{"user_id": 7, "experiment_name": "x"}])
    job = ExperimentMonitor(warehouse, assignments)
    deliver(
        job,
        sessions=[],
        orders=make_records("order_id session_id", (1, 1), (2, 99), (3, None)),
    )
    assert job.result().isEmpty()
    deliver(
        job, sessions=make_records("session_id user_id", (1, 7), (2, None)), orders=[]
    )
    deliver(
        job, sessions=[], orders=make_records("order_id session_id", (4, 1), (5, 2))
    )
    assert_rows_equal(job.result(), [("x", None, 1, 2, 2.0)])


def test_late_arriving_order_can_replace_existing_purchase_match(warehouse, deliver):
    job = PurchaseOrderMatcher(warehouse)
    columns = "order_id session_id order_timestamp"
    purchases = [
        make_event(1, BUY, T0),
        make_event(2, BUY, at(minutes=20, microseconds=1)),
    ]
    deliver(job, events=purchases, orders=make_records(columns, (8, 1, at(minutes=10))))
    assert_rows_equal(job.result().select("event_id", "order_id"), [(1, 8), (2, None)])
    deliver(
        job, events=purchases[1:], orders=make_records(columns, (5, 1, at(minutes=-10)))
    )
    assert_rows_equal(job.result().select("event_id", "order_id"), [(1, 5), (2, None)])


def test_order_reassigned_to_another_user_is_retracted_from_old_channel(
    spark, warehouse, frame, deliver
):
    users = make_records("user_id acquisition_channel", (1, "email"), (2, "social"))
    job = ChannelProfit(warehouse, frame("users", users))
    initial_orders = make_records("order_id user_id revenue", (1, 1, Decimal(100)))
    job.start_from(frame("orders", initial_orders), create_budget_df(spark))
    columns = "feed_id order_id changed_at user_id revenue"
    deliver(job, order_feed=make_records(columns, (1, 1, at(days=2), 2, Decimal(900))))
    deliver(job, order_feed=make_records(columns, (2, 1, at(days=1), 1, Decimal(5))))
    assert_rows_equal(
        job.result(), [("email", 300, 0, None, None), ("social", 800, 1, 900, 100)]
    )


def test_null_timestamp_change_overrides_initial_order_but_not_timestamped_change(
    warehouse, frame
):
    orders = CurrentOrders(warehouse)
    columns = "feed_id order_id changed_at order_status"
    orders.start_from(
        frame("orders", make_records("order_id order_status", (1, "new"), (2, "new")))
    )
    orders.merge(frame("order_feed", make_records(columns, (1, 1, T0, "dated"))))
    undated_changes = make_records(
        columns, (2, 1, None, "undated"), (3, 2, None, "undated")
    )
    for _ in range(2):
        orders.merge(frame("order_feed", undated_changes))
    current = orders.table.read().select("order_id", "order_status")
    assert_rows_equal(current, [(1, "dated"), (2, "undated")])


def test_refresh_needs_only_new_events_and_rewrites_only_affected_days(
    spark, warehouse, frame
):
    funnel = DailyFunnel(warehouse)
    funnel.refresh(
        frame("events", [make_event(1, VIEW, T0), make_event(2, VIEW, at(days=1))])
    )
    late_events = [
        make_event(3, VIEW, T0, at(days=5)),
        make_event(4, BUY, T0, at(days=5)),
    ]
    funnel.refresh(frame("events", late_events))
    updated_row = (T0.date(), 3, 1, 0, 1)
    unchanged_row = (at(days=1).date(), 1, 1, 0, 0)
    assert_rows_equal(funnel.days.read(), [updated_row, unchanged_row])
    assert_rows_equal(spark.read.parquet(funnel.days.folders[-1]), [updated_row])
