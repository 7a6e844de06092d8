"""Purchase propensity: predict whether a session converts from features known at session start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, hour, weekday

from tillscope.experiments.outcomes import with_order_count
from tillscope.functions.clock import date_of
from tillscope.models.rates import BINOMIAL, Features, RateModel


def _feature_columns() -> Features:
    return {
        "source": col("traffic_source"),
        "device": col("device_type"),
        "state": col("state"),
        "channel": col("acquisition_channel"),
        "quarter_of_day": floor(hour("session_start") / 6),
        "weekend": weekday(date_of("session_start")) >= 5,
    }


def _with_user_attributes(sessions: DataFrame, users: DataFrame) -> DataFrame:
    return sessions.join(
        users.select("user_id", "state", "acquisition_channel"), "user_id", "left"
    )


def with_ordered_label(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the `ordered` label, which is true if any order matches the session's id."""
    return with_order_count(sessions, orders).withColumn("ordered", col("orders") > 0)


def fit(sessions: DataFrame, users: DataFrame, orders: DataFrame) -> RateModel:
    """Fit a logistic regression on historical sessions and their orders."""
    examples = _with_user_attributes(with_ordered_label(sessions, orders), users)
    return RateModel.fit(examples, _feature_columns(), col("ordered"), BINOMIAL)


def score(model: RateModel, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add `score`, the predicted order probability. It needs no order data and is never null."""
    scored = model.with_prediction(
        _with_user_attributes(sessions, users), _feature_columns(), "score"
    )
    return scored.select(*sessions.columns, "score")
