"""Tests for invariants of the analyses, independent of how they are implemented."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.comparing import assert_rows_equal, connect_duckdb
from tests.shops import T0, at, make_events, make_records
from tillscope.channels import cohorts
from tillscope.channels import queries as channel_jobs
from tillscope.experiments.outcomes import ARMS
from tillscope.experiments.over_time import run_sequential_test
from tillscope.experiments.planning import assign_variants
from tillscope.functions.labels import assign_arm_by_hash
from tillscope.funnels.paths import get_top_session_paths
from tillscope.operators.multiplicity import with_benjamini_hochberg, with_holm
from tillscope.operators.ordered import SLICE_ROWS_SETTING
from tillscope.preparation.queries import order_history
from tillscope.sources.extracts import Extracts, create_literal_table


def test_daily_peeking_inflates_false_positives_for_fixed_horizon_but_not_sequential_test(
    spark, large_dir
):
    extracts = Extracts(spark, large_dir)
    experiment_col = col("experiment_name")
    aa_assignments = extracts.users.select(
        "user_id",
        explode(sequence(lit(1), lit(100))).alias("experiment_name"),
        lit(T0.date()).alias("assignment_date"),
    ).withColumn("variant", assign_arm_by_hash(experiment_col, col("user_id"), ARMS))
    results = run_sequential_test(
        aa_assignments, extracts.sessions, extracts.orders
    ).toPandas()
    by_experiment = results.groupby("experiment_name")
    assert (by_experiment.p_value.min() < 0.05).sum() > 20
    assert by_experiment.can_stop.any().sum() <= 5


def test_sequential_test_detects_injected_ten_percent_drop_in_orders(spark, large_dir):
    extracts = Extracts(spark, large_dir)
    assignments = assign_variants(extracts.users)
    is_dropped = (col("variant") == "treatment") & (F.hash("order_id") % 10 == 0)
    results = run_sequential_test(
        assignments,
        extracts.sessions,
        extracts.orders.join(assignments, "user_id").where(~is_dropped),
    )
    assert results.toPandas().can_stop.any()


def test_adjusted_p_values_handle_ties_and_skip_nulls(spark):
    p_values = [0.01, 0.02, 0.02, 0.6, None]
    rows = [{"family": "a", "test": n, "p_value": p} for n, p in enumerate(p_values)]
    tests_df = create_literal_table(
        spark, rows, "family string, test int, p_value double"
    )
    adjusted_df = with_benjamini_hochberg(with_holm(tests_df, "family"), "family")
    holm_p_values = [0.04, 0.06, 0.06, 0.6, None]
    q_values = [0.08 / 3] * 3 + [0.6, None]
    assert_rows_equal(
        adjusted_df.select("test", "p_holm", "q_value"),
        zip(range(5), holm_p_values, q_values),
    )


def test_mix_and_rate_effects_sum_to_conversion_change(spark, sample_dir):
    expected_changes = connect_duckdb(sample_dir).sql("""
        SELECT month, rate - lag(rate) OVER (ORDER BY month) AS change
        FROM (
            SELECT date_trunc('month', session_start)::DATE AS month,
                count(order_id) / count(DISTINCT session_id) AS rate
            FROM shop_sessions LEFT JOIN shop_orders USING (session_id)
            WHERE session_start IS NOT NULL GROUP BY ALL
        ) QUALIFY change IS NOT NULL
    """)
    effects = channel_jobs.conversion_change_by_source(spark, sample_dir)
    total_effects = effects.groupBy("month").agg(
        F.sum("mix_effect") + F.sum("rate_effect")
    )
    assert_rows_equal(total_effects, expected_changes.fetchall())


def test_linear_attribution_preserves_order_and_revenue_totals(spark, large_dir):
    expected_totals = connect_duckdb(large_dir).sql(
        "SELECT count(*), sum(revenue)::DOUBLE FROM shop_orders"
    )
    attributed_totals = (
        channel_jobs.linear_attribution(spark, large_dir).groupBy().sum().first()
    )
    assert tuple(attributed_totals) == pytest.approx(
        expected_totals.fetchall()[0], rel=1e-12
    )


def test_time_to_first_order_right_censors_recent_signups(frame):
    signups = [(1, T0.date()), (2, T0.date()), (3, T0.date()), (4, at(days=8).date())]
    orders = [(1, 1, at(days=1)), (2, 2, at(days=10))]
    curve = cohorts.estimate_time_to_first_order(
        frame("users", make_records("user_id signup_date", *signups)),
        frame("orders", make_records("order_id user_id order_timestamp", *orders)),
    )
    assert_rows_equal(curve, [(None, 1, 4, 1, 0.25), (None, 10, 2, 1, 0.625)])


def test_users_are_at_risk_only_within_observation_window_despite_outlier_order(frame):
    signups = [(1, 0), (2, 0), (3, -5), (4, -5), (5, 8)]
    orders = [
        (1, 1, at(days=0)),
        (2, 3, at(days=1)),
        (3, 2, at(days=10)),
        (4, 5, at(days=1400)),
    ]
    curve = cohorts.estimate_time_to_first_order(
        frame(
            "users",
            [
                {"user_id": user_id, "signup_date": at(days=offset).date()}
                for user_id, offset in signups
            ],
        ),
        frame("orders", make_records("order_id user_id order_timestamp", *orders)),
    )
    # Users 3 and 4 enter the risk set 5 days after signup; user 5 is censored 2 days after signup.
    assert_rows_equal(
        curve, [(None, 0, 3, 1, 1 / 3), (None, 6, 3, 1, 5 / 9), (None, 10, 2, 1, 7 / 9)]
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_order_history_has_one_valid_version_at_a_time(spark, request, folder):
    versions = order_history(spark, request.getfixturevalue(folder)).toArrow()
    violations = duckdb.from_arrow(versions).query(
        "versions",
        """FROM versions QUALIFY valid_from IS NULL OR valid_to < valid_from
            OR is_current <> (valid_to IS NULL) OR valid_to IS DISTINCT FROM
            lead(valid_from) OVER (PARTITION BY order_id ORDER BY version)""",
    )
    assert versions.num_rows and violations.fetchall() == []


def test_top_session_paths_do_not_truncate_long_paths(frame, settings):
    long_path = ["view_product", "add_to_cart"] * 200
    session_paths = {
        1: long_path,
        2: long_path,
        3: ["purchase"],
        4: [*long_path, "purchase"],
    }
    rows = [
        (session_id, event_type, T0)
        for session_id, path in session_paths.items()
        for event_type in path
    ]
    events = frame(
        "events", make_events("session_id event_type event_timestamp", *rows)
    )
    with settings({SLICE_ROWS_SETTING: "10"}):
        assert_rows_equal(
            get_top_session_paths(events, k=1), [(1, ">".join(long_path), 2, 0.5)]
        )
