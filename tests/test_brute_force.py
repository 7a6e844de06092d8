"""Compare jobs that have no SQL equivalent with brute-force Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.shops import T0, make_records
from tillscope.channels.journeys import compute_markov_attribution
from tillscope.domain import STAGE_FLAGS
from tillscope.experiments import bayesian, bootstrap
from tillscope.funnels import paths, rates
from tillscope.operators.ordered import SLICE_ROWS_SETTING
from tillscope.preparation.derive import flags_to_events
from tillscope.sources.extracts import Extracts, create_literal_table

START, WON, LOST = ("start",), ("won",), ("lost",)


@pytest.fixture
def odd(spark, settings, odd_dir):
    with settings({SLICE_ROWS_SETTING: "3"}):
        yield Extracts(spark, odd_dir)


def conversion_probabilities(
    transitions: Counter, removed_state: object = None
) -> dict:
    """Return each state's probability of reaching `WON`, treating transitions to `removed_state` as `LOST`."""
    index = {state: n for n, state in enumerate({state for state, _ in transitions})}
    coefficients = np.zeros((len(index), len(index)))
    conversions = np.zeros(len(index))
    for (state, target), count in transitions.items():
        coefficients[index[state], index[state]] += count
        if target == WON:
            conversions[index[state]] += count
        elif target not in (LOST, removed_state):
            coefficients[index[state], index[target]] -= count
    return dict(zip(index, np.linalg.solve(coefficients, conversions).tolist()))


def test_purchase_probability_by_product(odd):
    events = connect_duckdb(odd.folder).sql("""
        SELECT session_id, product_id, event_type FROM (SELECT DISTINCT * FROM shop_events)
        WHERE event_type IN ('view_product', 'purchase')
            AND session_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL
        ORDER BY session_id, event_timestamp, event_id
    """)
    transitions = Counter()
    for _, session_events in groupby(events.fetchall(), key=lambda event: event[0]):
        states = [
            WON if event_type == "purchase" else product
            for _, product, event_type in session_events
        ]
        transitions.update(
            transition
            for transition in pairwise([*states, LOST])
            if transition[0] != WON
        )
    views = Counter(product for product, _ in transitions.elements())
    assert_rows_equal(
        paths.compute_purchase_probability(odd.events),
        [
            (p, views[p], transitions[p, WON] / views[p], prob)
            for p, prob in conversion_probabilities(transitions).items()
        ],
    )


@pytest.mark.parametrize("sources_per_task", [500, 2])
def test_markov_attribution_matches_brute_force_removal_effects(odd, sources_per_task):
    sessions = connect_duckdb(odd.folder).sql("""
        SELECT user_id, traffic_source, session_id IN (SELECT session_id FROM shop_orders)
        FROM shop_sessions
        WHERE user_id IS NOT NULL AND session_start IS NOT NULL AND traffic_source IS NOT NULL
        ORDER BY user_id, session_start, session_id
    """)
    journeys = []
    for _, user_sessions in groupby(
        sessions.fetchall(), key=lambda session: session[0]
    ):
        journey = []
        for _, source, converted in user_sessions:
            journey.append(source)
            if converted:
                journeys.append([START, *journey, WON])
                journey = []
        journeys += [[START, *journey, LOST]] if journey else []
    transitions = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    journey_counts = Counter(
        source for journey in journeys for source in set(journey[1:-1])
    )
    baseline = conversion_probabilities(transitions)[START]
    effects = {
        s: 1 - conversion_probabilities(transitions, s)[START] / baseline
        for s in journey_counts
    }
    assert_rows_equal(
        compute_markov_attribution(odd.sessions, odd.orders, sources_per_task),
        [
            (s, journey_counts[s], effects[s], effects[s] / sum(effects.values()))
            for s in effects
        ],
    )


def test_markov_attribution_is_null_without_conversions(frame):
    columns = "session_id user_id session_start traffic_source"
    sessions_df = frame("sessions", make_records(columns, (1, 1, T0, "email")))
    assert_rows_equal(
        compute_markov_attribution(sessions_df, frame("orders", [])),
        [("email", 1, None, None)],
    )


def assert_margins_are_reproduced(fitted_df):
    rows = fitted_df.collect()
    assert rows and all(row.fitted_rate >= 0 for row in rows)
    residuals, cell_rates = defaultdict(float), {}
    for step, product_class, restricted, trials, successes, fitted_rate in rows:
        cell_rates[step, product_class, restricted] = fitted_rate
        for margin in (product_class, restricted):
            residuals[step, margin] += trials * fitted_rate - successes
    assert list(residuals.values()) == pytest.approx([0] * len(residuals), abs=1e-7)
    paired_keys = [
        (s, c)
        for s, c, restricted in cell_rates
        if restricted and (s, c, False) in cell_rates
    ]
    for (step, class_a), (next_step, class_b) in pairwise(sorted(paired_keys)):
        if step == next_step:
            cross_product = (
                cell_rates[step, class_a, True] * cell_rates[step, class_b, False]
            )
            assert cross_product == pytest.approx(
                cell_rates[step, class_a, False] * cell_rates[step, class_b, True]
            )


def test_fitted_stage_rates_reproduce_both_margins(spark, sample_dir):
    extracts = Extracts(spark, sample_dir)
    steps_df = rates.count_step_outcomes(
        extracts.events, extracts.users, extracts.products
    )
    assert_margins_are_reproduced(rates.fit_rates(steps_df))


def test_fitted_stage_rates_handle_missing_cells_and_zeros(spark):
    rng = np.random.default_rng(5)
    cells = [
        (f"case {case}", product_type, restricted, 3, int(rng.choice([0, 0, 1, 3])))
        for case in range(60)
        for product_type in ("rifle", "ammo", None)
        for restricted in (True, False)
        if rng.random() < 0.6
    ]
    steps_df = create_literal_table(
        spark,
        make_records("step product_type restricted trials successes", *cells),
        "step string, product_type string, restricted boolean, trials long, successes long",
    )
    assert_margins_are_reproduced(rates.fit_rates(steps_df))


def test_posterior_comparison_matches_monte_carlo_across_sample_sizes(spark):
    cases = [
        (1, 0, 1, 1),
        (3, 3, 2, 0),
        (40, 9, 45, 8),
        (10**5, 0, 10**5, 0),
        (2, 1, 10**9, 10**8),
    ]
    cases += [(10**10, 2 * 10**9 + 40_000, 10**10, 2 * 10**9), (5000, 5000, 7, 7)]
    columns = "users buyers control_users control_buyers"
    schema = ", ".join(f"{name} long" for name in columns.split())
    result_df = bayesian.with_posterior(
        create_literal_table(spark, make_records(columns, *cases), schema)
    )
    rng = np.random.default_rng(6)
    for (
        users,
        buyers,
        control_users,
        control_buyers,
        win_probability,
        loss,
    ) in collect_rows(result_df):
        treatment = rng.beta(1 + buyers, 1 + users - buyers, 1_000_000)
        control = rng.beta(
            1 + control_buyers, 1 + control_users - control_buyers, 1_000_000
        )
        assert win_probability == pytest.approx(np.mean(treatment > control), abs=0.002)
        assert loss == pytest.approx(
            np.maximum(control - treatment, 0).mean(), abs=0.0008
        )


def test_chance_to_beat_control_counts_buyers_since_assignment(odd):
    expected = connect_duckdb(odd.folder).sql("""
        WITH arms AS (
            SELECT experiment_name, variant,
                count(DISTINCT a.user_id) AS users, count(DISTINCT o.user_id) AS buyers
            FROM experiment_assignments a
            LEFT JOIN shop_orders o ON o.user_id = a.user_id AND order_timestamp >= assignment_date
            GROUP BY ALL
        )
        SELECT t.*, c.users, c.buyers FROM arms t JOIN arms c USING (experiment_name)
        WHERE t.variant IN ('treatment', 'treatment_b') AND c.variant = 'control'
    """)
    result_df = bayesian.compute_chance_to_beat_control(odd.assignments, odd.orders)
    assert_rows_equal(result_df.drop("chance", "expected_loss"), expected.fetchall())


def test_bootstrap_interval_matches_naive_user_level_resampling(spark, sample_dir):
    user_activity = connect_duckdb(sample_dir).sql("""
        SELECT experiment_name, variant, count(DISTINCT session_id), count(order_id)
        FROM experiment_assignments a
        JOIN shop_sessions s ON s.user_id = a.user_id AND session_start >= assignment_date
        LEFT JOIN shop_orders USING (session_id)
        GROUP BY experiment_name, variant, a.user_id ORDER BY ALL
    """)
    arms = defaultdict(list)
    for experiment, variant, *activity in user_activity.fetchall():
        arms[experiment, variant].append(activity)
    rng = np.random.default_rng(7)

    def bootstrap_rates(activity):
        resamples = rng.choice(activity, (3000, len(activity)))
        totals = np.vstack([np.sum(activity, axis=0), resamples.sum(axis=1)])
        return totals[:, 1] / totals[:, 0]

    extracts = Extracts(spark, sample_dir)
    actual = collect_rows(
        bootstrap.compute_lift_interval(
            extracts.assignments, extracts.sessions, extracts.orders
        )
    )
    assert {row[0] for row in actual} == {experiment for experiment, _ in arms}
    for experiment, lift, ci_lower, ci_upper in actual:
        if not arms[experiment, "control"]:
            assert (lift, ci_lower, ci_upper) == (None, None, None)
            continue
        treatment, control = (
            bootstrap_rates(arms[experiment, arm]) for arm in ("treatment", "control")
        )
        lifts = treatment / control - 1
        assert math.isclose(lift, lifts[0])
        assert (
            0.01 <= np.mean(lifts < ci_lower) <= 0.05
            and 0.01 <= np.mean(lifts > ci_upper) <= 0.05
        )

    repartitioned_df = bootstrap.compute_lift_interval(
        extracts.assignments, extracts.sessions.repartition(5), extracts.orders
    )
    assert sorted(collect_rows(repartitioned_df)) == sorted(actual)


@pytest.mark.parametrize("last_id", [2**61 - 1, 2**63 - 1])
def test_flags_to_events_assigns_unique_deterministic_ids(frame, last_id):
    visits = make_records(
        "session_id user_id session_start viewed added ffl_submitted purchased",
        (-last_id - 1, 1, T0, True, True, True, True),
        (0, None, None, False, None, False, True),
        (1, 2, T0, None, False, None, False),
        (last_id, 3, T0, True, False, False, True),
    )
    events = collect_rows(flags_to_events(frame("kiosk_visits", visits)))
    expected = [
        (
            visit["session_id"],
            visit["user_id"],
            event_type,
            None,
            visit["session_start"],
        )
        for visit in visits
        for flag, event_type in STAGE_FLAGS.items()
        if visit[flag]
    ]
    assert_rows_equal([event[1:] for event in events], expected)
    assert len({event[0] for event in events} - {None}) == len(events)
    assert_rows_equal(
        flags_to_events(frame("kiosk_visits", visits[::-1]).repartition(3)), events
    )


def test_large_session_id_collision_does_not_change_other_event_ids(frame):
    def get_event_ids(*session_ids: int) -> dict[int, int]:
        visits_df = frame(
            "kiosk_visits", [{"session_id": n, "viewed": True} for n in session_ids]
        )
        return dict(
            collect_rows(flags_to_events(visits_df).select("session_id", "event_id"))
        )

    colliding_session_id = get_event_ids(2**62)[2**62] // len(STAGE_FLAGS)
    all_event_ids = get_event_ids(7, colliding_session_id, 2**62)
    assert get_event_ids(7, colliding_session_id).items() < all_event_ids.items()
    assert len(set(all_event_ids.values())) == 3
