"""Tests for ML models: accuracy on held-out data, absence of data leakage, and persistence."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lit, when

from tests.comparing import collect_rows
from tests.shops import at, make_records
from tillscope.models import marketing_mix, propensity, queries, user_value
from tillscope.models.rates import BINOMIAL, POISSON, RateModel
from tillscope.models.segments import MEASURES, Segmentation
from tillscope.sources.extracts import Extracts, create_literal_table
from tillscope.sources.folders import materialize

CUTOFF = date(2026, 6, 1)


def area_under_roc(is_positive: pd.Series, score: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (score.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def get_model_state(model: RateModel) -> tuple:
    return model.family, model.intercept, sorted(collect_rows(model.weights))


@pytest.mark.parametrize("family", [BINOMIAL, POISSON])
def test_rate_model_recovers_rate_per_category(spark, family):
    row_id = col("id")
    colour = when(row_id % 3 == 0, "red").when(row_id % 3 == 1, "")
    train_df = spark.range(30_000).select(
        colour.alias("colour"), (row_id % 10 <= row_id % 3).alias("hit")
    )
    features = {"colour": col("colour")}
    model = RateModel.fit(train_df, features, col("hit"), family)
    colours = [{"colour": value} for value in ("red", "", None, "new")]
    test_df = create_literal_table(spark, colours, "colour string")
    predictions = dict(collect_rows(model.with_prediction(test_df, features, "rate")))
    assert 0.1 < predictions.pop("new") < 0.3
    assert predictions == pytest.approx({"red": 0.1, "": 0.2, None: 0.3}, abs=0.002)


@pytest.mark.parametrize("outcome", [0, 1])
def test_rate_model_handles_constant_label(spark, outcome):
    train_df = spark.range(4)
    features = {"id": col("id")}
    model = RateModel.fit(train_df, features, lit(outcome), BINOMIAL)
    predicted = model.with_prediction(train_df, features, "rate").first().rate
    assert predicted == pytest.approx(outcome, abs=1e-6)


@pytest.mark.parametrize("family", [BINOMIAL, POISSON])
def test_rate_model_recovers_rates_for_high_cardinality_feature(spark, family):
    row_id = col("id")
    features = {"value": col("id") % 5000}
    label = (floor(row_id / 5000) % 10 == 0) == (row_id % 2 == 0)
    model = RateModel.fit(
        spark.range(5000 * 400), features, label, family, prior_examples=1
    )
    predictions = dict(
        collect_rows(model.with_prediction(spark.range(5000), features, "rate"))
    )
    assert predictions == pytest.approx(
        {v: 0.9 if v % 2 else 0.1 for v in range(5000)}, abs=0.01
    )


def test_propensity_ranks_holdout_sessions_and_saved_model_reproduces_scores(
    spark, sample_dir, warehouse
):
    scored = queries.purchase_propensity(
        spark, sample_dir, warehouse.location
    ).toPandas()
    assert area_under_roc(scored.ordered, scored.score) > 0.58
    assert scored.score.mean() == pytest.approx(scored.ordered.mean(), abs=0.025)
    assert scored.score.between(0, 1).all()

    extracts = Extracts(spark, sample_dir)
    saved_model = RateModel.load(warehouse.table("models/purchase_propensity"))
    rescored = propensity.score(
        saved_model, extracts.sessions.drop("session_end"), extracts.users
    )
    scores = dict(collect_rows(rescored.select("session_id", "score")))
    assert scored.score.tolist() == [
        scores[session_id] for session_id in scored.session_id
    ]

    train_sessions = extracts.sessions.where(
        col("session_start").cast("date") < CUTOFF
    ).repartition(3)
    train_orders = extracts.orders.join(train_sessions, "session_id", "left_semi")
    assert get_model_state(
        propensity.fit(train_sessions, extracts.users, train_orders)
    ) == get_model_state(saved_model)


def test_user_value_forecast_uses_only_pre_cutoff_data(spark, sample_dir, warehouse):
    forecast = queries.forecast_user_value(
        spark, sample_dir, warehouse.location
    ).toPandas()
    actual = forecast.actual_revenue.astype(float)
    predicted = forecast.predicted_revenue
    assert 0.7 < predicted.sum() / actual.sum() < 1.4
    assert area_under_roc(actual > 0, predicted) > 0.62
    assert np.isfinite(predicted).all() and (predicted >= 0).all()

    extracts = Extracts(spark, sample_dir)
    pre_cutoff_tables = (
        extracts.users.where(col("signup_date") < CUTOFF),
        extracts.sessions.where(col("session_start").cast("date") < CUTOFF),
        extracts.orders.where(col("order_timestamp").cast("date") < CUTOFF),
    )
    model = user_value.fit(*pre_cutoff_tables, CUTOFF)
    assert get_model_state(model) == get_model_state(
        RateModel.load(warehouse.table("models/user_value"))
    )
    pre_cutoff_forecast = user_value.predict(model, *pre_cutoff_tables, CUTOFF).select(
        "user_id", "predicted_revenue"
    )
    assert dict(collect_rows(pre_cutoff_forecast)) == dict(
        zip(forecast.user_id, predicted)
    )


def test_uplift_identifies_users_with_higher_treatment_effect(spark, large_dir):
    users = Extracts(spark, large_dir).users
    scored = (
        queries.treatment_uplift(spark, large_dir).join(users, "user_id").toPandas()
    )

    def estimate_effect(pdf: pd.DataFrame) -> float:
        conversion_rates = pdf.groupby("variant").bought.mean()
        return conversion_rates["treatment"] - conversion_rates["control"]

    is_high_uplift = scored.uplift > scored.uplift.mean()
    assert scored.uplift.mean() == pytest.approx(estimate_effect(scored), abs=0.005)
    assert (
        estimate_effect(scored[is_high_uplift])
        - estimate_effect(scored[~is_high_uplift])
        > 0.06
    )
    feature_groups = scored.groupby(
        ["state", "device_type", "acquisition_channel"], dropna=False
    )
    assert feature_groups.uplift.nunique().max() == 1


def test_segments_are_compact_deterministic_and_persisted(spark, sample_dir, warehouse):
    result = queries.shopper_segments(spark, sample_dir, warehouse.location)
    users = result.toPandas()
    log_features = np.log1p(users[list(MEASURES)].astype(float).clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(users)), users.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.mean(assigned_distances <= distances.min(axis=1)) > 0.995
    assert assigned_distances.sum() < 0.2 * (points.to_numpy() ** 2).sum()

    rescored = queries.shopper_segments(spark, sample_dir, trained=warehouse.location)
    assert sorted(collect_rows(rescored)) == sorted(collect_rows(result))
    saved_model = Segmentation.load(warehouse.table("models/shopper_segments"))
    assert Segmentation.fit(result.repartition(3)) == saved_model


@pytest.mark.parametrize(
    ("revenues", "segments"), [([-5, 0], 1), ([0, 1000, 1001, 1002, 9], 5)]
)
def test_few_distinct_points_each_get_their_own_segment(spark, revenues, segments):
    rows = [(1, 1, revenue) for revenue in revenues + revenues[:1] * 50]
    schema = "sessions long, orders long, revenue decimal(20,2)"
    users = create_literal_table(spark, make_records(" ".join(MEASURES), *rows), schema)
    actual = users.select(Segmentation.fit(users).segment()).distinct()
    assert sorted(collect_rows(actual)) == [(n,) for n in range(1, segments + 1)]


@pytest.fixture
def planted(shop):
    """Return a function that writes synthetic data where only one of two channels responds to spend."""

    def write_dataset(scrambled: bool) -> str:
        rng = np.random.default_rng(8)
        num_days = 200
        records = []
        for user_id, (channel, ceiling) in enumerate(
            {"works": 900.0, "idle": 0.0}.items()
        ):
            costs = rng.gamma(1.0, 100.0, num_days)
            adstock = pd.Series(costs).ewm(alpha=1 - 0.4).mean() / costs.mean()
            response = ceiling * adstock / (adstock + 1)
            revenues = 300 + np.arange(num_days) + response + rng.normal(0, 5, num_days)
            costs = rng.permutation(costs) if scrambled else costs
            for n, (cost, revenue) in enumerate(zip(costs, revenues)):
                records.append(
                    dict.fromkeys(["order_id", "line_id", "result_id"], len(records))
                    | dict.fromkeys(["spend_date", "result_date"], at(days=n).date())
                    | {
                        "user_id": user_id,
                        "market_id": 1,
                        "order_timestamp": at(days=n),
                    }
                    | {"channel": channel, "acquisition_channel": channel}
                    | {
                        "cost": Decimal(f"{cost:.2f}"),
                        "revenue": Decimal(f"{revenue:.2f}"),
                    }
                )
        date_outlier = {**records[0], "line_id": -1, "spend_date": date(1900, 1, 1)}
        spend_tables = dict.fromkeys(
            ["ad_spend", "market_spend"], [*records, date_outlier]
        )
        return shop(
            users=records[::num_days],
            orders=records,
            market_results=records[5:],
            **spend_tables,
        )

    return write_dataset


MIX_JOBS = [queries.marketing_mix_budget, queries.regional_mix_budget]


@pytest.mark.parametrize("job", MIX_JOBS)
def test_marketing_mix_recovers_known_response_and_reallocates_budget(
    spark, planted, job
):
    unresponsive, responsive = sorted(job(spark, planted(scrambled=False)).collect())
    assert (responsive.revenue_carry_over, responsive.revenue_half_point) == (0.4, 1.0)
    assert (responsive.revenue_ceiling, unresponsive.revenue_ceiling) == pytest.approx(
        (900, 0), abs=25
    )
    assert (
        responsive.revenue_responds
        and responsive.revenue_fit > 0.95
        and not unresponsive.revenue_responds
    )
    assert responsive.proposed_daily_spend > 1.2 * responsive.daily_spend
    assert responsive.daily_revenue_change + unresponsive.daily_revenue_change > 40


@pytest.mark.parametrize("job", MIX_JOBS)
def test_marketing_mix_predicts_no_gain_for_permuted_spend(spark, planted, job):
    for channel in job(spark, planted(scrambled=True)).collect():
        assert not channel.revenue_responds and channel.revenue_fit < 0.1
        assert channel.proposed_daily_spend == channel.daily_spend
        assert channel.daily_revenue_change == 0


def test_fit_response_curves_does_not_broadcast_daily_data(spark):
    days = spark.range(30).selectExpr(
        "'email' AS channel", "date_from_unix_date(int(id)) AS day"
    )
    spend = materialize(
        days.selectExpr("*", "double(day(day)) AS spend", "15.5D AS usual_spend")
    )
    outcomes = materialize(days.selectExpr("*", "'revenue' AS outcome", "1D AS value"))
    curves = marketing_mix.fit_response_curves(spend, outcomes)
    assert len(curves.collect()) == 1
    assert "Broadcast" not in curves._jdf.queryExecution().executedPlan().toString()


def test_proposed_budget_preserves_total_and_stays_near_observed_spend(
    spark, sample_dir
):
    budget = queries.marketing_mix_budget(spark, sample_dir).toPandas()
    assert budget.proposed_daily_spend.sum() == pytest.approx(budget.daily_spend.sum())
    assert (
        (budget.proposed_daily_spend / budget.daily_spend).between(0.699, 1.301).all()
    )
    assert budget.daily_revenue_change.sum() >= 0
