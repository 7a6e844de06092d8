"""Per-user revenue forecasts for the next four weeks.

The model is trained on the four weeks before the forecast date, with user features as of the start
of that window and revenue during it as the target. It predicts revenue per unit of recent activity,
so it extrapolates to accounts far more active than any in the training data.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, floor, greatest, lit

from tillscope.functions.clock import date_of
from tillscope.functions.numbers import to_money_total, money_sum, zero_if_null
from tillscope.models.rates import POISSON, Features, RateModel, band

HORIZON = timedelta(days=28)

# Half-life of a session's contribution to the user's activity score.
_HALF_LIFE_DAYS = 42


def _feature_columns() -> Features:
    return {
        "channel": col("acquisition_channel"),
        "state": col("state"),
        "device": col("device_type"),
        "recent_sessions": band(zero_if_null("recent_sessions")),
        "recent_orders": band(zero_if_null("recent_orders")),
        "idle_weeks": band(floor(col("idle_days") / 7)),
        "is_new": col("tenure_days") <= HORIZON.days,
    }


def _user_snapshot_as_of(
    as_of_date: date, users: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return users who signed up before `as_of_date`, with point-in-time activity features."""

    def days_since(time_col: str) -> Column:
        return datediff(lit(as_of_date), date_of(time_col))

    session_age = days_since("session_start")
    session_stats = (
        sessions.filter(session_age > 0)
        .groupBy("user_id")
        .agg(
            count_if(session_age <= HORIZON.days).alias("recent_sessions"),
            F.min(session_age).alias("idle_days"),
            # Sum as decimals so the total does not depend on summation order.
            F.sum(F.pow(0.5, session_age / _HALF_LIFE_DAYS).cast("decimal(7,6)")).alias(
                "activity"
            ),
        )
    )
    order_counts = (
        orders.filter(days_since("order_timestamp").between(1, HORIZON.days))
        .groupBy("user_id")
        .agg(count("*").alias("recent_orders"))
    )
    return (
        users.filter(col("signup_date") < lit(as_of_date))
        .join(session_stats, "user_id", "left")
        .join(order_counts, "user_id", "left")
        .withColumns(
            {
                "tenure_days": days_since("signup_date"),
                "exposure": 1.0 + zero_if_null("activity"),
            }
        )
    )


def with_actual_revenue(users: DataFrame, orders: DataFrame, start: date) -> DataFrame:
    """Add `actual_revenue`, each user's total revenue in the four weeks from `start`."""
    day_offset = datediff(date_of("order_timestamp"), lit(start))
    user_revenue = (
        orders.filter(day_offset.between(0, HORIZON.days - 1))
        .groupBy("user_id")
        .agg(money_sum("revenue").alias("actual_revenue"))
    )
    joined = users.join(user_revenue, "user_id", "left")
    return joined.withColumn("actual_revenue", to_money_total("actual_revenue"))


def fit(
    users: DataFrame, sessions: DataFrame, orders: DataFrame, today: date
) -> RateModel:
    """Fit the revenue model using only data from before `today`, to avoid leakage."""
    start = today - HORIZON
    examples = with_actual_revenue(
        _user_snapshot_as_of(start, users, sessions, orders), orders, start
    )
    target = greatest("actual_revenue", lit(0))
    return RateModel.fit(
        examples,
        _feature_columns(),
        target,
        POISSON,
        exposure=col("exposure"),
        prior_examples=300,
    )


def predict(
    model: RateModel,
    users: DataFrame,
    sessions: DataFrame,
    orders: DataFrame,
    today: date,
) -> DataFrame:
    """Return users who signed up before `today`, with `predicted_revenue` for the next four weeks."""
    scored = model.with_prediction(
        _user_snapshot_as_of(today, users, sessions, orders), _feature_columns(), "rate"
    )
    predicted_revenue = (col("exposure") * col("rate")).alias("predicted_revenue")
    return scored.select(*users.columns, predicted_revenue)
