"""Training and scoring jobs over the extracts in a data directory.

Jobs that accept `output` save their model there. Pass a previous run's output as `trained` to skip
training and score with the saved model.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.audience.facts import user_facts
from tillscope.functions.clock import timestamp_literal
from tillscope.models import marketing_mix, propensity, uplift, user_value
from tillscope.models.rates import RateModel
from tillscope.models.segments import MEASURES, Segmentation
from tillscope.sources.extracts import Extracts
from tillscope.sources.warehouse import Warehouse

DEFAULT_CUTOFF = "2026-06-01"

Model = TypeVar("Model", RateModel, Segmentation)


def _fit_or_load_model(
    spark: SparkSession,
    name: str,
    model_cls: type[Model],
    fit: Callable[[], Model],
    output: str | None,
    trained: str | None,
) -> Model:
    table = Warehouse(spark, trained or output).table(f"models/{name}")
    if not trained:
        fit().save(table)
    return model_cls.load(table)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a purchase propensity model on sessions before the cutoff and score the rest."""
    extracts = Extracts(spark, data_dir)
    before_cutoff = col("session_start") < timestamp_literal(cutoff)
    fit = partial(
        propensity.fit,
        extracts.sessions.filter(before_cutoff),
        extracts.users,
        extracts.orders,
    )
    model = _fit_or_load_model(
        spark, "purchase_propensity", RateModel, fit, output, trained
    )
    scored = propensity.score(
        model, extracts.sessions.filter(~before_cutoff), extracts.users
    )
    return propensity.with_ordered_label(scored, extracts.orders).select(
        "session_id", "ordered", "score"
    )


def forecast_user_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return each user's predicted and actual revenue for the four weeks from the cutoff."""
    extracts = Extracts(spark, data_dir)
    cutoff_date = date.fromisoformat(cutoff)
    fit = partial(
        user_value.fit, extracts.users, extracts.sessions, extracts.orders, cutoff_date
    )
    model = _fit_or_load_model(spark, "user_value", RateModel, fit, output, trained)
    predictions = user_value.predict(
        model, extracts.users, extracts.sessions, extracts.orders, cutoff_date
    )
    return user_value.with_actual_revenue(
        predictions, extracts.orders, cutoff_date
    ).select("user_id", "acquisition_channel", "actual_revenue", "predicted_revenue")


def treatment_uplift(
    spark: SparkSession, data_dir: str, experiment: str = "dealer_picker"
) -> DataFrame:
    """Estimate each user's uplift in purchase probability from an experiment's treatment."""
    extracts = Extracts(spark, data_dir)
    return uplift.treatment_uplift(
        extracts.assignments, extracts.users, extracts.orders, experiment
    )


def shopper_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trained: str | None = None,
) -> DataFrame:
    """Cluster users into five segments by activity and spending."""
    extracts = Extracts(spark, data_dir)
    users = user_facts(extracts.users, extracts.sessions, extracts.orders).select(
        "user_id", *MEASURES
    )
    fit = partial(Segmentation.fit, users)
    model = _fit_or_load_model(
        spark, "shopper_segments", Segmentation, fit, output, trained
    )
    return users.withColumn("segment", model.segment())


def marketing_mix_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model how each channel's spend drives signups and revenue, and propose a budget allocation."""
    extracts = Extracts(spark, data_dir)
    return marketing_mix.budget_plan(extracts.ad_spend, extracts.users, extracts.orders)


def regional_mix_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a marketing mix model and propose a budget allocation for each regional market."""
    extracts = Extracts(spark, data_dir)
    return marketing_mix.market_budget_plan(
        extracts.market_spend, extracts.market_results
    )
