"""Uplift modelling: per-user treatment effects on purchase probability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tillscope.domain import CONTROL, TREATMENT
from tillscope.experiments.conversion import SEGMENT_DIMENSIONS
from tillscope.experiments.outcomes import ARMS, in_arm, with_bought_flag
from tillscope.models.rates import BINOMIAL, Features, RateModel


def treatment_uplift(
    assignments: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    experiment: str,
    attributes: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Estimate each user's `uplift`: purchase probability under treatment minus under control.

    Fits a single logistic regression with a main effect and per-arm interaction terms for each
    attribute value. Regularisation shrinks small segments towards the overall effect.
    """

    def build_features(arm: Column) -> Features:
        main_effects = {name: col(name) for name in attributes}
        interactions = {f"arm_{name}": concat_ws(":", arm, name) for name in attributes}
        return {"arm": arm, **main_effects, **interactions}

    enrolled = assignments.filter(
        (col("experiment_name") == experiment) & in_arm(*ARMS)
    )
    participants = with_bought_flag(enrolled, orders).join(users, "user_id")
    model = RateModel.fit(
        participants,
        build_features(col("variant")),
        col("bought"),
        BINOMIAL,
        prior_examples=200,
    )
    for arm in ARMS:
        participants = model.with_prediction(
            participants, build_features(lit(arm)), arm
        )
    uplift = (col(TREATMENT) - col(CONTROL)).alias("uplift")
    return participants.select("user_id", "variant", "bought", uplift)
