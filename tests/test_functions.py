"""Tests for column expressions: statistics, date/time arithmetic, currency and formatting."""

from __future__ import annotations

import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import collect_rows
from tillscope.functions import clock, display, distributions
from tillscope.functions.inference import is_significant
from tillscope.functions.labels import assign_arm_by_hash
from tillscope.functions.numbers import safe_divide, round_to_cents


@pytest.fixture
def evaluate(spark):
    def evaluate_expressions(*expressions):
        columns = [
            expression.alias(f"c{n}") for n, expression in enumerate(expressions)
        ]
        return list(collect_rows(spark.range(1).select(*columns))[0])

    return evaluate_expressions


def test_two_sided_p_is_accurate_for_extreme_z_scores(evaluate):
    z_scores = [0.0, 1e-9, -0.5, 1.959964, -7.1, 20.0, 37.0]
    actual = evaluate(*[distributions.two_sided_p(lit(z)) for z in z_scores])
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)
    assert evaluate(distributions.two_sided_p(lit(None))) == [None]


def test_chi_square_tail_matches_closed_forms(evaluate):
    actual = evaluate(
        *[distributions.chi_square_p(lit(5.0), lit(k)) for k in (1, 2, 4)]
    )
    assert actual == pytest.approx(
        [math.erfc(math.sqrt(2.5)), math.exp(-2.5), 3.5 * math.exp(-2.5)]
    )


def test_is_significant_uses_strict_threshold_and_is_never_null(evaluate):
    actual = evaluate(*[is_significant(lit(p)) for p in (0.0499, 0.05, None)])
    assert actual == [True, False, False]


def test_safe_divide_returns_null_for_zero_denominator(evaluate):
    assert evaluate(safe_divide(lit(1), lit(0)), safe_divide(lit(0), lit(0))) == [
        None,
        None,
    ]


def test_round_to_cents_uses_shortest_decimal_representation(evaluate):
    amounts = [1.005, -2.675, 99999999.994, 99999999.995, math.nan, math.inf]
    expected = [
        Decimal("1.01"),
        Decimal("-2.68"),
        Decimal("99999999.99"),
        None,
        None,
        None,
    ]
    assert evaluate(*[round_to_cents(lit(amount)) for amount in amounts]) == expected


def test_formatting_rounds_half_to_even(evaluate):
    assert evaluate(
        display.format_dollars(lit(3.125)),
        display.format_dollars(safe_divide(lit(300), lit(20000))),
        display.percent(lit(-1), lit(800)),
        display.percent(lit(-1), lit(10**6)),
        display.percent(lit(1234), lit(1)),
        display.percent(lit(1), lit(0)),
        display.format_fixed(lit(1e-30), 4),
    ) == ["$3.12", "$0.02", "-0.12%", "0.00%", "123400.00%", None, "0.0000"]


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    before_dst = clock.timestamp_literal("2026-03-08 01:59:59.5")
    in_dst_gap = clock.timestamp_literal("2026-03-08 02:30:00")
    hour = timedelta(hours=1)
    assert evaluate(
        clock.seconds_between(before_dst, in_dst_gap),
        clock.time_bucket_start(clock.time_bucket_index(in_dst_gap, hour), hour),
        clock.add_minutes(before_dst, lit(1)),
    ) == [
        Decimal("1800.5"),
        datetime(2026, 3, 8, 2),
        datetime(2026, 3, 8, 2, 0, 59, 500000),
    ]


def test_calendar_helpers(evaluate):
    sunday = clock.timestamp_literal("2026-03-08 23:59:59")
    assert evaluate(
        clock.week_start(sunday),
        clock.month_start(sunday),
        clock.add_days(clock.date_of(sunday), lit(2**31 - 1)),
        clock.add_minutes(clock.timestamp_literal("9999-12-31 23:59:30"), lit(1)),
    ) == [date(2026, 3, 2), date(2026, 3, 1), None, None]


@pytest.mark.parametrize("arms", ["a", "ab", "abc", "abcdefg"])
def test_hash_assignment_is_reproducible_outside_spark(spark, arms):
    assignments = spark.range(-300, 300).select(
        "id", assign_arm_by_hash(lit("trial"), col("id"), list(arms))
    )
    for unit, arm in collect_rows(assignments):
        hash_value = int(hashlib.md5(f"trial:{unit}".encode()).hexdigest()[:8], 16)
        assert arm == arms[hash_value * len(arms) >> 32]
