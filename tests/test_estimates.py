"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import connect_duckdb, collect_rows
from tests.shops import T0
from tillscope.audience import estimates, queries
from tillscope.functions.clock import timestamp_literal


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length: int) -> dict:
    rows_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_close_counts(estimated, exact, key_length: int) -> None:
    actual = index_by_key(collect_rows(estimated), key_length)
    expected = index_by_key(exact.fetchall(), key_length)
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.03)


def test_monthly_funnel_from_daily_sketches(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT date_trunc('month', event_timestamp)::DATE, state, product_type,
            count(DISTINCT session_id) FILTER (event_type = 'view_product'),
            count(DISTINCT session_id) FILTER (event_type = 'add_to_cart'),
            count(DISTINCT session_id) FILTER (event_type = 'purchase')
        FROM shop_events JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)
        WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
        GROUP BY ALL
    """)
    assert_close_counts(queries.approx_segment_funnel(spark, folder), exact, 3)


def test_rolling_users(spark, folder):
    exact = connect_duckdb(folder).sql("""
        WITH active AS (
            SELECT DISTINCT acquisition_channel AS channel, event_timestamp::DATE AS day, user_id
            FROM shop_events JOIN shop_users USING (user_id)
        )
        SELECT d.channel, d.day, count(DISTINCT user_id) FILTER (a.day = d.day),
            count(DISTINCT user_id) FILTER (a.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT channel, day FROM active) d
        JOIN active a
            ON a.channel IS NOT DISTINCT FROM d.channel AND a.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL
    """)
    assert_close_counts(queries.approx_rolling_users(spark, folder), exact, 2)


def test_source_overlap(spark, folder):
    users_by_source = connect_duckdb(folder).sql(
        "SELECT traffic_source, list(user_id) FROM shop_sessions GROUP BY ALL"
    )
    audiences = {
        source: set(users) - {None} for source, users in users_by_source.fetchall()
    }
    actual = collect_rows(queries.approx_source_overlap(spark, folder))
    assert len({(a, b) for a, b, *_ in actual if a < b}) == 6
    for a, b, union_size, intersection_size in actual:
        exact = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.02 * exact[0]
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    users = spark.range(600_000).select(col("id").alias("user_id"))
    sessions = users.filter("user_id < 400000").withColumn("traffic_source", lit("a"))
    sessions = sessions.union(
        users.filter("user_id >= 300000").withColumn("source", lit("b"))
    )
    overlap = estimates.estimate_source_overlap(sessions, ["a", "b"]).first()
    assert overlap[2:] == pytest.approx((600_000, 100_000), abs=9000)

    events = users.withColumn("event_timestamp", timestamp_literal(str(T0)))
    active_users = estimates.estimate_rolling_users(
        events, users.withColumn("acquisition_channel", lit("a"))
    )
    assert active_users.first()[2:] == pytest.approx((600_000,) * 3, rel=0.02)


def test_order_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT acquisition_channel, shipped_to_ffl, list(revenue)
        FROM shop_orders JOIN shop_users USING (user_id) WHERE revenue IS NOT NULL GROUP BY ALL
    """)
    groups = index_by_key(exact.fetchall(), 2)
    actual = index_by_key(
        collect_rows(queries.approx_order_quantiles(spark, folder)), 2
    )
    assert actual.keys() == groups.keys()
    for key, (order_count, *quantiles) in actual.items():
        (revenues,) = groups[key]
        assert order_count == len(revenues) and set(quantiles) <= set(revenues)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                sum(revenue < value for revenue in revenues)
                <= (probability + 0.002) * order_count
            )
            assert (
                sum(revenue <= value for revenue in revenues)
                >= (probability - 0.002) * order_count
            )


def test_heavy_hitters(spark, folder):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{name}', {name}, count(*) FROM shop_events WHERE {name} IS NOT NULL
        GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM shop_events)"""
        for name in ("user_id", "session_id", "product_id")
    )
    expected = connect_duckdb(folder).sql(counts_sql).fetchall()
    assert sorted(collect_rows(queries.approx_heavy_hitters(spark, folder))) == sorted(
        expected
    )
