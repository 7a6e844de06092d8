"""Rate regression on categorical features, shared by the predictive models."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    exp,
    floor,
    lit,
    log2,
    posexplode,
    when,
)

from tillscope.functions.numbers import as_double, zero_if_null
from tillscope.operators.joins import lookup_join, union_all
from tillscope.sources.extracts import create_literal_table
from tillscope.sources.folders import materialize
from tillscope.sources.stored import StoredTable

BINOMIAL = "binomial"
POISSON = "poisson"

# Logistic regression against a heavily weighted background class approximates a log-linear rate
# model (Fithian and Hastie, 2013). This weight is large enough for the two estimates to agree.
_BACKGROUND_WEIGHT = 100

# Round weights so they do not depend on the order of floating-point summation across tasks.
_DECIMALS = 6
_CELLS_PER_TASK = 250_000

# Fallback rate for training data with no positive outcomes.
_EPSILON = 1e-9

_WEIGHTS_SCHEMA = "term string, weight double"

Features = Mapping[str, Column]


@dataclass(frozen=True, eq=False)
class RateModel:
    """A generalised linear model with one row in `weights` per `feature=value` term.

    The binomial family predicts a probability, and the Poisson family a non-negative amount per
    unit of exposure. Null is treated as its own category, and unseen categories have zero weight.
    """

    family: str
    intercept: float
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Features,
        outcome: Column,
        family: str,
        exposure: Column | None = None,
        prior_examples: int = 50,
    ) -> RateModel:
        """Fit on all examples, regularising each term as if by `prior_examples` neutral examples.

        Examples with identical features are pre-aggregated. This is lossless and lets the solver
        iterate over far fewer rows than the input has.
        """

        def exact_sum(value: Column) -> Column:
            return F.sum(as_double(value).cast("decimal(28,6)"))

        cells = materialize(
            examples.groupBy(array(*_feature_terms(features)).alias("terms")).agg(
                count("*").alias("examples"),
                exact_sum(outcome).alias("outcome"),
                exact_sum(lit(1) if exposure is None else exposure).alias("exposure"),
            )
        )
        sums = [
            as_double(zero_if_null(F.sum(name)))
            for name in ("examples", "outcome", "exposure")
        ]
        num_examples, total_outcome, total_exposure = cells.agg(*sums).first()
        rate = total_outcome / total_exposure if total_exposure else 0.0
        if rate == 0 or (family == BINOMIAL and rate == 1):
            return cls(
                family,
                _apply_link(family, rate),
                create_literal_table(cells.sparkSession, [], _WEIGHTS_SCHEMA),
            )

        successes = as_double("outcome")
        trials = as_double("exposure")
        if family == BINOMIAL:
            label_weights = (trials - successes, successes)
            information = rate * (1 - rate)
            offset = 0.0
        else:
            label_weights = (trials * _BACKGROUND_WEIGHT, successes / rate)
            information = 1 / (_BACKGROUND_WEIGHT + 1)
            offset = math.log(rate * _BACKGROUND_WEIGHT)
        intercept, weights = _fit_logistic(
            cells, label_weights, information * prior_examples / num_examples
        )
        return cls(family, round(intercept + offset, _DECIMALS), weights)

    def with_prediction(
        self, df: DataFrame, features: Features, output_col: str
    ) -> DataFrame:
        """Add the predicted rate as `output_col`."""
        scored = df.withColumn("_score", lit(self.intercept))
        weights = self.weights.toDF("_term", "_weight")
        score = col("_score")
        for term in _feature_terms(features):
            scored = lookup_join(scored.withColumn("_term", term), weights, ["_term"])
            scored = scored.withColumn("_score", score + zero_if_null("_weight")).drop(
                "_weight"
            )
        rate = 1 / (1 + exp(-score)) if self.family == BINOMIAL else exp(score)
        return scored.withColumn(output_col, rate).drop("_term", "_score")

    def save(self, table: StoredTable) -> None:
        """Save the model as a single table, with the intercept in the row whose `term` is null."""
        intercept_rows = [{"family": self.family, "weight": self.intercept}]
        intercept_df = create_literal_table(
            table.spark, intercept_rows, "family string, weight double"
        )
        table.replace(union_all([self.weights, intercept_df]))

    @classmethod
    def load(cls, table: StoredTable) -> RateModel:
        """Load a model written by `save`."""
        model_df = table.read()
        is_intercept = col("term").isNull()
        intercept_row = model_df.filter(is_intercept).first()
        return cls(
            intercept_row.family,
            intercept_row.weight,
            model_df.filter(~is_intercept).drop("family"),
        )


def band(value: Column | str) -> Column:
    """Return the log-scale bucket index (0, 1-2, 3-6, 7-14, ...), or null for negative values."""
    return when(as_double(value) >= 0, floor(log2(as_double(value) + 1.5)))


def _feature_terms(features: Features) -> list[Column]:
    return [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]


def _fit_logistic(
    cells: DataFrame, label_weights: tuple[Column, Column], penalty: float
) -> tuple[float, DataFrame]:
    """Fit a weighted logistic regression and return its intercept and term weights.

    `label_weights` holds each cell's sample weights for the negative and positive label.
    """
    num_partitions = math.ceil(cells.count() / _CELLS_PER_TASK)
    labelled = (
        cells.repartition(num_partitions, "terms")
        .sortWithinPartitions("terms")
        .select("terms", posexplode(array(*label_weights)).alias("label", "weight"))
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=2**30
    ).fit(labelled)
    model = LogisticRegression(
        family=BINOMIAL,
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-7,
    ).fit(encoder.transform(labelled))
    weights = {
        "term": encoder.vocabulary,
        "weight": model.coefficients.toArray().round(_DECIMALS),
    }
    return model.intercept, materialize(
        cells.sparkSession.createDataFrame(pa.table(weights))
    )


def _apply_link(family: str, rate: float) -> float:
    denominator = max(1 - rate, _EPSILON) if family == BINOMIAL else 1.0
    return math.log(max(rate, _EPSILON) / denominator)
