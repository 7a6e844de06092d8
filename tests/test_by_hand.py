"""Small test cases with hand-computed results, covering each job's boundary conditions."""

from __future__ import annotations

import math
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.comparing import assert_rows_equal
from tests.shops import T0, at, make_events, make_records
from tillscope.catalog import discover_jobs

VIEW = "view_product"
ADD = "add_to_cart"
FORM = "ffl_submitted"
BUY = "purchase"
ONE_MICROSECOND = timedelta(microseconds=1)
MIDNIGHT = at(hours=-2)


def day(offset: int):
    """Return midnight `offset` days after the assignment date used by `make_assignments`."""
    return MIDNIGHT + timedelta(days=offset)


def make_assignments(control: list[int], treatment: list[int]) -> list[dict]:
    user_variants = [(n, "control") for n in control] + [
        (n, "treatment") for n in treatment
    ]
    rows = [(user_id, "x", variant, T0.date()) for user_id, variant in user_variants]
    return make_records("user_id experiment_name variant assignment_date", *rows)


def visits(*rows: tuple) -> dict[str, list[dict]]:
    """Build session and order records from (user_id, session_start, has_order) tuples."""
    sessions = [(n, user_id, start) for n, (user_id, start, _) in enumerate(rows)]
    orders = [(n, n) for n, (*_, has_order) in enumerate(rows) if has_order]
    return {
        "sessions": make_records("session_id user_id session_start", *sessions),
        "orders": make_records("order_id session_id", *orders),
    }


def make_orders(*rows: tuple) -> list[dict]:
    orders = [
        (n, user_id, ts, Decimal(amount))
        for n, (user_id, ts, amount) in enumerate(rows)
    ]
    return make_records("order_id user_id order_timestamp revenue", *orders)


def expected_two_sided_p(z: float) -> float:
    return math.erfc(z / math.sqrt(2))


@pytest.fixture
def run(spark, shop):
    return lambda job_name, **tables: discover_jobs()[job_name](spark, shop(**tables))


def test_scorecard_counts_sessions_from_start_of_assignment_day(run):
    control = [
        (1, day(0) - ONE_MICROSECOND, 1),
        (1, day(0), 1),
        *[(1, T0, 0)] * 3,
        (1, None, 1),
    ]
    tables = visits(*control, *[(2, T0, 1)] * 3, (2, T0, 0))
    result = run(
        "experiment_scorecard", assignments=make_assignments([1], [2]), **tables
    )
    margin = 1.959964 * math.sqrt(3 / 32)
    p = expected_two_sided_p(math.sqrt(2))
    assert_rows_equal(
        result, [("x", "treatment", 4, 1, 4, 3, 2.0, 0.5 - margin, 0.5 + margin, p, p)]
    )


def test_clustered_standard_errors_use_between_user_variance(run):
    rows = [
        (1, day(0), 1),
        (1, T0, 1),
        (2, T0, 0),
        (2, T0, 0),
        (3, day(0) - ONE_MICROSECOND, 1),
    ]
    tables = visits(*rows, (4, T0, 1), (5, T0, 1))
    result = run(
        "experiment_clustered_test",
        assignments=make_assignments([1, 2, 3], [4, 5]),
        **tables,
    )
    assert_rows_equal(
        result, [("x", 2, 2, 0.5, 1.0, 0.5, 1.0, expected_two_sided_p(1))]
    )


def test_adjusted_revenue_uses_28_day_pre_and_post_periods(run):
    in_window = [
        (1, day(-28), 2),
        (3, day(0) - ONE_MICROSECOND, 2),
        (1, day(0), 4),
        (3, day(28) - ONE_MICROSECOND, 8),
    ]
    orders = make_orders(
        *in_window, (4, T0, 2), (2, day(-28) - ONE_MICROSECOND, 99), (2, day(28), 99)
    )
    result = run(
        "experiment_adjusted_revenue",
        assignments=make_assignments([1, 2], [3, 4]),
        orders=orders,
    )
    # Pre-period: 2, 0, 2, 0. Post-period: 4, 0, 8, 2. Adjusted with a slope of 2.5: -1, 0, 3, 2.
    assert_rows_equal(result, [("x", 2, 2, 2.5, 3.0, 3.0, math.sqrt(0.5))])


def test_rank_test_counts_ties_as_half(run):
    orders = make_orders(
        (1, day(0) - ONE_MICROSECOND, 99), (2, day(0), 5), (3, T0, 5), (4, T0, 9)
    )
    result = run(
        "experiment_rank_test",
        assignments=make_assignments([1, 2], [3, 4]),
        orders=orders,
    )
    z = 1.5 / math.sqrt(1.5)
    assert_rows_equal(result, [("x", 2, 2, 3.5, 0.875, z, expected_two_sided_p(z))])


def test_effect_by_week_starts_second_week_after_seven_days(run):
    tables = visits(
        (1, day(0), 1),
        (2, day(7) - ONE_MICROSECOND, 0),
        (2, day(7), 1),
        (1, day(0) - ONE_MICROSECOND, 1),
    )
    result = run(
        "experiment_effect_by_week", assignments=make_assignments([1], [2]), **tables
    )
    counts = result.select(
        "week_number", "control_sessions", "treatment_orders", "lift"
    )
    assert_rows_equal(counts, [(0, 1, 0, -1.0), (1, 0, 1, None)])


def test_balance_check_flags_imbalanced_states(run):
    states = ["CA"] * 18 + ["TX"] * 20 + ["CA"] * 2
    result = run(
        "experiment_balance_check",
        assignments=make_assignments(range(20), range(20, 40)),
        users=make_records("user_id state", *enumerate(states)),
    )
    assert_rows_equal(
        result.select("segment", "control_share", "treatment_share", "imbalanced"),
        [
            ("CA", 0.9, 0.1, True),
            ("TX", 0.1, 0.9, True),
            *[(None, 1.0, 1.0, False)] * 2,
        ],
    )


def test_cube_subtotals_count_distinct_sessions(run):
    result = run(
        "funnel_cube",
        users=[{"user_id": 1}],
        products=make_records("product_id product_type", (1, "ammo"), (2, None)),
        events=make_events(
            "session_id user_id product_id event_type",
            *[
                (1, 1, 1, VIEW),
                (1, 1, 2, VIEW),
                (2, 1, 2, BUY),
                (3, 9, 1, ADD),
                (None, 1, 1, ADD),
            ],
        ),
    )
    by_type = result.filter("NOT by_state AND NOT by_channel")
    assert_rows_equal(
        by_type.select("by_type", "product_type", "views", "adds", "purchases"),
        [(True, "ammo", 1, 0, 0), (True, None, 1, 0, 1), (False, None, 1, 0, 1)],
    )


def test_gate_audit_accepts_ffl_form_submitted_at_purchase_time(run):
    forms = [
        (1, 1, FORM, T0),
        (2, 1, FORM, T0 + ONE_MICROSECOND),
        (3, 1, FORM, None),
        (4, 2, FORM, T0),
    ]
    purchases = [(session_id, 1, BUY, T0) for session_id in (1, 2, 3, 4, None)] + [
        (5, 2, BUY, T0)
    ]
    result = run(
        "gate_audit",
        products=make_records("product_id requires_ffl", (1, True), (2, False)),
        events=make_events(
            "session_id product_id event_type event_timestamp", *forms, *purchases
        ),
    )
    assert_rows_equal(
        result.select("session_id", "finding"),
        [
            (2, "form_after_purchase"),
            (3, "time_unknown"),
            (4, "no_form"),
            (None, "no_session"),
        ],
    )


def test_cart_recovery_window_is_seven_days_inclusive(run):
    purchase_times = dict(
        enumerate(
            [T0 - ONE_MICROSECOND, T0, at(hours=168), at(hours=168) + ONE_MICROSECOND]
        )
    )
    rows = [(1, 1, product_id, ADD, T0) for product_id in range(5)] + [
        (1, 1, 4, BUY, None)
    ]
    rows += [(2, 1, product_id, BUY, ts) for product_id, ts in purchase_times.items()]
    events = make_events(
        "session_id user_id product_id event_type event_timestamp", *rows
    )
    assert_rows_equal(
        run("abandoned_carts", events=events),
        [
            (1, n, 1, T0, ts if n in (1, 2) else None)
            for n, ts in purchase_times.items()
        ],
    )


def test_ordered_funnel_window_is_seven_days_inclusive(run):
    window_end = at(hours=168)
    paths = [
        (T0, T0, T0),
        (T0, window_end, window_end),
        (T0, window_end, window_end + ONE_MICROSECOND),
    ]
    paths += [
        (T0, window_end + ONE_MICROSECOND, window_end + ONE_MICROSECOND),
        (T0, T0 - ONE_MICROSECOND, T0),
    ]
    rows = [
        (n, 1, *step)
        for n, path in enumerate(paths)
        for step in zip((VIEW, ADD, BUY), path)
    ]
    events = make_events("user_id product_id event_type event_timestamp", *rows)
    assert_rows_equal(run("funnel_in_time_order", events=events), [(1, 5, 3, 2)])


def test_stage_rates_use_state_of_session_user(run):
    result = run(
        "score_stage_rates",
        users=make_records("user_id state", (1, "CA"), (2, "ca")),
        sessions=make_records("session_id user_id", (1, 1), (2, 2), (3, 9)),
        products=make_records("product_id product_type", (1, "handgun"), (2, None)),
        events=make_events(
            "session_id product_id user_id", (1, 1, 2), (2, 2, 1), (3, 1, 1)
        )
        * 2,
    )
    assert_rows_equal(result, [(1, 1, 0.7, 0.2975, 0.175), (2, 2, 0.85, 0.55, 0.5)])


def test_sessionize_does_not_split_on_exact_30_minute_gap(run):
    after_timeout = at(minutes=60) + ONE_MICROSECOND
    rows = [
        (1, 7, VIEW, T0),
        (1, 8, BUY, at(minutes=30)),
        (1, None, VIEW, after_timeout),
    ]
    rows += [(1, 7, BUY, None)]
    events = make_events("user_id session_id event_type event_timestamp", *rows)
    assert_rows_equal(
        run("sessionize_events", events=events * 2),
        [
            (1, 1, T0, at(minutes=30), 2, 2, True),
            (1, 2, after_timeout, after_timeout, 1, 0, False),
        ],
    )


def test_attribution_lookback_window_is_30_days_inclusive(run):
    starts = {
        "old": at(hours=-720) - ONE_MICROSECOND,
        "first": at(hours=-720),
        "tied": T0,
        "last": T0,
    }
    rows = [
        (n, 1, *touch)
        for n, touch in enumerate({**starts, "late": T0 + ONE_MICROSECOND}.items())
    ]
    result = run(
        "first_last_touch",
        sessions=make_records("session_id user_id traffic_source session_start", *rows),
        orders=make_orders((1, T0, 5), (1, None, 6)),
    )
    assert_rows_equal(
        result, [(0, 5, None, 3, "first", "last"), (1, 6, None, 0, None, None)]
    )


def test_order_status_depends_on_product_type_not_ffl_flag(run):
    product_rows = [(1, "rifle", False, Decimal(9)), (2, "Rifle", True, None)]
    result = run(
        "orders_from_purchases",
        products=make_records(
            "product_id product_type requires_ffl price", *product_rows
        ),
        events=make_events(
            "product_id event_type", (1, BUY), (2, BUY), (3, BUY), (1, ADD)
        )
        * 2,
    )
    assert_rows_equal(
        result.select("order_id", "order_status", "shipped_to_ffl", "revenue"),
        [(1, "pending_ffl", True, 9), (2, "completed", False, None)],
    )


def test_primary_key_check_distinguishes_exact_duplicates_from_conflicting_rows(run):
    result = run(
        "check_primary_keys",
        events=make_events("event_type", (VIEW,)) * 3,
        user_feed=make_records("feed_id user_id", (1, 5), (2, 5), (3, 6), (4, None)),
    )
    expected = [
        ("shop_events", 1, 3, 1),
        ("user_feed", 5, 2, 2),
        ("user_feed", None, 1, 1),
    ]
    assert_rows_equal(result.drop("key_name"), expected)


def test_foreign_key_violations_do_not_cascade(run):
    result = run(
        "check_foreign_keys",
        sessions=make_records("session_id user_id", (1, 7), (2, None)),
        events=make_events("session_id product_id", (1, None), (8, 9)) * 2,
    )
    assert_rows_equal(
        result.drop("experiment_name"),
        [
            ("shop_sessions", "user_id", 1, 7),
            ("shop_events", "session_id", 2, 8),
            ("shop_events", "product_id", 2, 9),
        ],
    )


def test_label_variant_maps_to_most_frequent_spelling(run):
    users = make_records("user_id state", *enumerate(["tx", "tx", "TX ", "CA", None]))
    result = run("check_label_variants", users=users)
    assert_rows_equal(result, [("shop_users", "state", "TX ", 1, "tx")])


def test_default_sql_query_does_not_double_count_rows(run):
    events = make_events(
        "user_id product_id event_type", (1, 1, ADD), (1, 2, ADD), (1, 1, BUY)
    )
    result = run(
        "sql_over_shop_tables",
        users=make_records("user_id state", (1, "CA"), (2, "CA"), (3, None)),
        assignments=make_records("user_id experiment_name", (1, "x"), (1, "y")),
        sessions=make_records("session_id user_id", (1, 1), (2, 1), (3, 9)),
        products=make_records("product_id requires_ffl", (1, True), (2, None)),
        events=events * 2,
        orders=make_orders((1, T0, 5), (1, T0, 5)),
    )
    assert_rows_equal(result, [("CA", 2, 1, 2, 1, 2, 10), (None, 1, 0, 0, 0, 0, None)])


def test_sales_facts_use_price_as_of_purchase_time(run):
    changes = [(1, 1, T0, 7.0, 1.0), (2, 1, T0, 2.675, 1.0), (3, 1, T0, 8.0, math.nan)]
    purchases = [(1, BUY, ts) for ts in (T0 - ONE_MICROSECOND, T0, None)]
    result = run(
        "build_sales_facts",
        products=make_records("product_id price cost", (1, Decimal(5), None)),
        catalog_feed=make_records("feed_id product_id changed_at price cost", *changes),
        events=make_events("product_id event_type event_timestamp", *purchases),
    )
    assert_rows_equal(
        result.select("event_id", "feed_id", "price", "margin"),
        [
            (1, None, 5, None),
            (2, 2, Decimal("2.68"), Decimal("1.68")),
            (3, None, 5, None),
        ],
    )


def test_censored_wait_stays_in_risk_set_at_censoring_time(spark, shop):
    start_hours = {1: 0, 2: 0, 3: 6, 4: 0}
    changes = [
        (1, 1, at(hours=2)),
        (2, 2, at(hours=4)),
        (3, 4, at(hours=10) + ONE_MICROSECOND),
    ]
    input_dir = shop(
        orders=[
            {
                "order_id": n,
                "order_status": "pending_ffl",
                "order_timestamp": at(hours=hour),
            }
            for n, hour in start_hours.items()
        ],
        order_feed=[
            {**change, "order_status": "completed"}
            for change in make_records("feed_id order_id changed_at", *changes)
        ],
    )
    result = discover_jobs()["dealer_wait_times"](
        spark, input_dir, cutoff=str(at(hours=10))
    )
    # Waits of 2, 4, 4 (censored) and 10 (censored) hours: survival falls to 3/4, then to 1/2.
    assert_rows_equal(result, [(None, "pending_ffl", 4, 2, 5.0, 4.0, None)])


def test_product_co_occurrence_includes_cart_with_entire_catalog(run):
    rows = [(1, product_id, ADD) for product_id in range(20_000)]
    rows += [
        (2, 1, ADD),
        (2, 2, ADD),
        (2, 2, ADD),
        (3, 1, ADD),
        (4, 5, ADD),
        (5, -1, ADD),
    ]
    result = run(
        "products_carted_together",
        products=[{"product_id": n} for n in range(20_000)],
        events=make_events("session_id product_id event_type", *rows),
    )
    assert_rows_equal(
        result, [(1, 1, 2, 2, 3, 2, 2 / 3, 4 / 3), (2, 1, 1, 2, 2, 3, 1.0, 4 / 3)]
    )


def test_report_lines_round_half_to_even_and_omit_undefined_percentages(run):
    rows = [(n, 0, 1, VIEW) for n in range(32)] + [(0, 0, 1, ADD), (0, 0, 1, BUY)]
    channels = ["email"] * 3 + ["organic"] * 5 + ["social"] * 8
    result = run(
        "format_report_lines",
        users=make_records("user_id acquisition_channel", *enumerate(channels)),
        products=make_records("product_id requires_ffl", (1, True)),
        events=make_events("session_id user_id product_id event_type", *rows),
    )
    expected = {
        "views": "32",
        "adds": "1 (3.12%)",
        "firearm_adds": "1 (3.12%)",
        "ffl": "0 (0.00%)",
        "firearm_purchases": "1",
        "purchases": "1 (100.00%)",
        "best_channel": "email ($100.00)",
        "worst_channel": "social ($100.00)",
    }
    assert_rows_equal(result, expected.items())
