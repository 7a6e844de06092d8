"""Tests for the experiment, funnel and channel reports on a small, hand-verifiable dataset."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal, collect_rows
from tests.shops import make_events, make_records, write_shop_tables
from tillscope.channels import acquisition
from tillscope.channels import queries as channel_jobs
from tillscope.cli import main
from tillscope.experiments import conversion
from tillscope.experiments import queries as experiment_jobs
from tillscope.functions.display import format_dollars
from tillscope.funnels import gate, reports
from tillscope.plans.queries import sql_over_shop_tables
from tillscope.sources.extracts import Extracts, create_literal_table

SESSION_USERS = {100: 1, 101: 1, 102: 2, 103: 3, 104: 4, 105: 5, 106: 2}
BUDGET = {
    "email": 300,
    "organic": 150,
    "social": 800,
    "paid_search": 2000,
    "affiliate": 100,
}
VIEW = "view_product"
ADD = "add_to_cart"
FORM = "ffl_submitted"
BUY = "purchase"


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory) -> Extracts:
    events_by_session = {
        100: [(VIEW, 10), (VIEW, 10), (ADD, 10), (FORM, 10), (BUY, 10)],
        101: [(VIEW, 20)],
        102: [(VIEW, 20), (ADD, 20), (BUY, 20), (BUY, 20)],
        103: [(VIEW, 10), (VIEW, 20), (ADD, 10)],
        104: [(VIEW, None)],
        105: [(BUY, 20)],
    }
    channels = ["email", "email", "organic", "social", "referral", "paid_search", None]
    data_dir = write_shop_tables(
        tmp_path_factory.mktemp("small"),
        users=make_records(
            "user_id state acquisition_channel",
            *zip(range(1, 8), ["CA", "TX", "TX", "WA", "FL", "TX", "TX"], channels),
        ),
        products=make_records(
            "product_id product_type requires_ffl",
            (10, "handgun", True),
            (20, "ammo", False),
        ),
        assignments=make_records(
            "user_id experiment_name variant",
            *[
                (user_id, "a", "control" if user_id % 2 else "treatment")
                for user_id in (1, 2, 3, 4)
            ],
            (1, "b", "treatment"),
        ),
        sessions=make_records("session_id user_id", *SESSION_USERS.items()),
        events=make_events(
            "session_id user_id event_type product_id",
            *[
                (s, SESSION_USERS[s], *event)
                for s, events in events_by_session.items()
                for event in events
            ],
        ),
        orders=make_records(
            "order_id user_id session_id revenue",
            (1, 1, 100, Decimal("500.00")),
            (2, 2, 102, Decimal("25.50")),
            (3, 2, 102, Decimal("25.50")),
            (4, 5, 105, Decimal("25.50")),
        ),
    )
    return Extracts(spark, data_dir)


@pytest.mark.parametrize(
    ("treatment", "control", "lift", "z_stat", "p_value", "significant"),
    [
        ((191, 1234), (206, 1287), -0.032993, -0.363893, 0.715938, False),
        ((30, 100), (100, 1000), 2.0, 5.907025, 3.483413e-09, True),
        ((50, 500), (50, 500), 0.0, 0.0, 1.0, False),
        ((5, 100), (0, 100), None, 2.264554, 0.023540, True),
        ((0, 100), (0, 100), None, None, None, False),
        ((30, 10), (20, 10), 0.5, None, None, False),
        ((11, 10), (1, 10), 10.0, None, None, False),
        ((5, 100), (0, 0), None, None, None, False),
    ],
)
def test_z_test(spark, treatment, control, lift, z_stat, p_value, significant):
    rows = make_records(
        "variant orders sessions", ("treatment", *treatment), ("control", *control)
    )
    counts = create_literal_table(
        spark, rows, "variant string, orders long, sessions long"
    )
    actual = conversion.compare_variants(counts).first()
    expected = [
        None if x is None else pytest.approx(x, 1e-4) for x in (lift, z_stat, p_value)
    ]
    assert [actual.lift, actual.z_stat, actual.p_value] == expected
    assert actual.significant == significant


def test_swapping_arms_negates_z_stat_and_preserves_p_value(small):
    counts = conversion.count_by_variant(
        small.sessions, small.assignments, small.orders
    )
    original = conversion.compare_variants(counts).first()
    swapped = conversion.compare_variants(
        counts, control="treatment", treatment="control"
    ).first()
    assert (swapped.z_stat, swapped.p_value) == pytest.approx(
        (-original.z_stat, original.p_value)
    )


@pytest.mark.parametrize(("experiment", "treatment"), [("a", (3, 2)), (None, (5, 3))])
def test_user_in_two_experiments_counts_in_both_arms_unless_filtered_by_experiment(
    small, experiment, treatment
):
    counts = conversion.count_by_variant(
        small.sessions, small.assignments, small.orders, experiment
    )
    assert_rows_equal(counts, [("control", 3, 1), ("treatment", *treatment)])


def test_gated_funnel_requires_known_product_but_basic_funnel_does_not(small):
    duplicated_events = small.events.union(
        small.events.withColumn("event_id", -col("event_id"))
    )
    for events in (small.events, duplicated_events):
        assert_rows_equal(reports.compute_funnel_counts(events), [(5, 3, 3)])
        report = reports.funnel_report(events, small.users, small.products)
        assert_rows_equal(report, [(4, 3, 2, 1, 1, 3, 0.75, 0.5, 0.5, 1.0, 1.0)])


def test_session_counts_in_every_matching_segment(small):
    segment_cols = ["state", "product_type"]
    segments = reports.funnel_report(
        small.events, small.users, small.products, segment_cols
    )
    views = {
        (state, product_type): n
        for state, product_type, n in collect_rows(
            segments.select(*segment_cols, "views")
        )
    }
    assert views == {
        ("CA", "ammo"): 1,
        ("CA", "handgun"): 1,
        ("FL", "ammo"): 0,
        ("TX", "ammo"): 2,
        ("TX", "handgun"): 1,
    }


def test_strict_funnel_purchase_requires_earlier_stages(small):
    purchased_df = gate.compute_strict_funnel_flags(
        small.events, small.products
    ).filter("purchased")
    assert_rows_equal(
        purchased_df.select("session_id", "ffl_submitted"), [(100, True), (102, False)]
    )


def test_largest_dropoff_tie_resolves_to_earlier_stage(frame):
    rows = [
        (session_id, stage)
        for stage, n in ((VIEW, 4), (ADD, 2), (BUY, 1))
        for session_id in range(n)
    ]
    assert_rows_equal(
        reports.dropoff(frame("events", make_events("session_id event_type", *rows))),
        [
            (VIEW, 1, 4, 1.0, None, None, False),
            (ADD, 2, 2, 0.5, 0.5, 0.5, True),
            (BUY, 3, 1, 0.25, 0.5, 0.5, False),
        ],
    )


def test_channel_report_uses_dense_rank_and_null_profit_without_revenue(spark, small):
    budget = acquisition.create_budget_df(spark, BUDGET)
    report = acquisition.build_channel_report(small.users, small.orders, budget)
    assert collect_rows(report) == [
        ("email", 300, 2, 150.0, 1, Decimal("551.00"), Decimal("251.00")),
        ("organic", 150, 1, 150.0, 1, None, None),
        ("social", 800, 1, 800.0, 2, None, None),
        ("paid_search", 2000, 1, 2000.0, 3, None, None),
    ]


def test_cac_tie_selects_different_best_and_worst_channels(spark, small):
    budget = acquisition.create_budget_df(spark, {"email": 300, "organic": 150})
    assert_rows_equal(
        acquisition.build_channel_highlights(
            acquisition.build_channel_report(small.users, small.orders, budget)
        ),
        [
            ("best_cac", "email", 150.0),
            ("worst_cac", "organic", 150.0),
            ("top_profit", "email", 251.0),
            ("top_revenue", "email", 551.0),
        ],
    )


def test_channel_report_with_default_budget_and_1000_users(spark, shop):
    channels = {
        "email": (249, "9305.13"),
        "organic": (233, "8561.96"),
        "social": (256, "8900.25"),
        "paid_search": (262, "9906.62"),
    }
    signups = [
        name for name, (num_users, _) in channels.items() for _ in range(num_users)
    ]
    user_revenue = [
        (signups.index(name), Decimal(revenue))
        for name, (_, revenue) in channels.items()
    ]
    data_dir = shop(
        users=make_records("user_id acquisition_channel", *enumerate(signups)),
        orders=make_records(
            "order_id user_id revenue",
            *[(user_id, user_id, revenue) for user_id, revenue in user_revenue],
        ),
    )
    report = channel_jobs.channel_report(spark, data_dir)
    assert collect_rows(
        report.select(
            "acquisition_channel", format_dollars("cac"), "cac_rank", "profit"
        )
    ) == [
        ("email", "$1.20", 1, Decimal("9005.13")),
        ("organic", "$2.15", 2, Decimal("8061.96")),
        ("social", "$3.12", 3, Decimal("8100.25")),
        ("paid_search", "$7.63", 4, Decimal("7906.62")),
    ]
    highlights = acquisition.build_channel_highlights(report).select(
        "highlight", "acquisition_channel"
    )
    assert dict(collect_rows(highlights)) == {
        "best_cac": "email",
        "worst_cac": "paid_search",
        "top_profit": "email",
        "top_revenue": "paid_search",
    }


def test_ad_hoc_sql_supports_unprefixed_table_names(spark, small):
    statement = """
        WITH goals AS (SELECT 'CA' AS state, 4 AS goal UNION SELECT 'TX', 6 UNION SELECT 'TX', 6)
        SELECT g.state, count(*) / g.goal
        FROM goals g JOIN users u ON u.state = g.state JOIN sessions s ON s.user_id = u.user_id
        GROUP BY g.state, g.goal;
    """
    actual = sql_over_shop_tables(spark, small.folder, statement, prefix="")
    assert_rows_equal(actual, [("CA", 0.5), ("TX", 0.5)])


def test_report_jobs_also_write_variant_and_highlight_tables(spark, small, warehouse):
    experiment_jobs.experiment_report(spark, small.folder, warehouse.location)
    channel_jobs.channel_report(spark, small.folder, warehouse.location)
    variants = warehouse.table("reports/variants").read()
    assert_rows_equal(variants, [("control", 3, 1, 1 / 3), ("treatment", 5, 3, 0.6)])
    highlights = collect_rows(warehouse.table("reports/channel_highlights").read())
    assert {("best_cac", "email", 150.0), ("worst_cac", "paid_search", 2000.0)} < set(
        highlights
    )


def test_cli_passes_options_and_saves_result(spark, small, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    main(
        ["variant_conversion", small.folder, "--experiment", "b", "--save", output_path]
    )
    assert "treatment" in capsys.readouterr().out
    assert_rows_equal(spark.read.parquet(output_path), [("treatment", 2, 1, 0.5)])


def test_cli_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "run_all_reports" in capsys.readouterr().out
