"""Cumulative-link ordinal regression on hashed text features (McCullagh, 1980).

All grades share one weight vector, which scores a text. Ordered thresholds separate the grades:

    P(grade > k) = sigmoid(score - threshold[k])

The model is fitted on a bounded sample of rated texts. Scoring covers every row and every word,
and requires no shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tillscope.llm.features import (
    NUM_FEATURES,
    SPARSE_VECTOR_TYPE,
    CsrMatrix,
    TextFeatures,
)
from tillscope.llm.staging import hash_sample
from tillscope.llm.tasks import map_text_batches, release_freed_memory
from tillscope.sources.folders import materialize

# Default maximum number of training examples.
MAX_EXAMPLES = 8000

_MIN_TEXTS_PER_FEATURE = 2
_LBFGS_HISTORY_SIZE = 8
_LBFGS_MAX_ITERATIONS = 200
_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class OrdinalModel:
    """A fitted model: hashed feature weights, ascending `grades`, and thresholds between grades."""

    features: TextFeatures
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = self.features(texts).times(self.weights)
        probs_above = _sigmoid(scores[:, None] - self.thresholds)
        return -np.diff(probs_above, prepend=1.0, append=0.0)

    def predict(
        self, spark: SparkSession, text: Column | str, min_grade: float
    ) -> Column:
        """Return a struct of the `expected` grade and `tail` probability P(grade >= min_grade)."""
        broadcast_model = spark.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = broadcast_model.value.chances(texts)
            grades = broadcast_model.value.grades
            tail_probs = np.clip(probs @ (grades >= min_grade), 0, 1)
            return pa.StructArray.from_arrays(
                [probs @ grades, tail_probs], ["expected", "tail"]
            )

        return map_text_batches(
            spark, predict_batch, "struct<expected: double, tail: double>", text
        )


def sample_rated_docs(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Return the `text` and `grade` of up to `max_examples` rated documents, sampled by id hash.

    A document with multiple ratings gets its lower median grade. Null ids and grades, and ratings
    of unknown documents, are ignored. Only ids are shuffled to select the sample.
    """
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade)").alias("grade")
    grades = ratings.filter(col("grade").isNotNull()).groupBy("doc_id").agg(median)
    rated = materialize(grades.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sampled = hash_sample(rated, "doc_id", max_examples, among=rated.count())
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))


def fit_ordinal(
    sample: DataFrame, features: TextFeatures, penalty: float
) -> OrdinalModel:
    """Fit a model to the output of `sample_rated_docs` by maximum likelihood with an L2 `penalty`.

    If the sample has only one grade, the model always predicts it; if empty, it predicts grade 0.
    """
    model = _fit_model(sample, features, penalty)
    release_freed_memory()
    return model


def _fit_model(
    sample: DataFrame, features: TextFeatures, penalty: float
) -> OrdinalModel:
    vector = map_text_batches(
        sample.sparkSession,
        lambda texts: features(texts).to_arrow(),
        SPARSE_VECTOR_TYPE,
        "text",
    )
    examples = (
        sample.select("doc_id", "grade", vector.alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(NUM_FEATURES, np.float32)
    thresholds = np.zeros(0)
    if len(grades) > 1:
        matrix = CsrMatrix.from_arrow(examples["vector"].combine_chunks())
        scales = _log_count_ratios(matrix, levels)
        selected = np.flatnonzero(scales)
        fitted_weights, thresholds = _maximize_likelihood(
            _scale_features(matrix, scales), levels, len(selected), penalty
        )
        weights[selected] = fitted_weights * scales[selected]
    return OrdinalModel(
        features, weights, grades if len(grades) else np.zeros(1), thresholds
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _log_count_ratios(matrix: CsrMatrix, levels: np.ndarray) -> np.ndarray:
    """Score how well each feature separates higher from lower grades; rare features score zero.

    Scaling by these log-count ratios (Wang and Manning, 2012) lets a discriminative word get a
    large weight from few examples, while the many neutral words stay near zero. Thresholds that
    split the sample more evenly are weighted more heavily.
    """
    entry_levels = np.repeat(levels.astype(np.int16), np.diff(matrix.offsets))
    total_counts = np.bincount(matrix.indices, minlength=NUM_FEATURES)
    fractions_above = np.array(
        [np.mean(levels > level) for level in range(levels.max())]
    )
    balance = fractions_above * (1 - fractions_above)
    scales = np.zeros(NUM_FEATURES)
    for level, fraction in enumerate(fractions_above):
        counts_above = np.bincount(
            matrix.indices[entry_levels > level], minlength=NUM_FEATURES
        )
        ratio = (counts_above / fraction + 2) / (
            (total_counts - counts_above) / (1 - fraction) + 2
        )
        scales += np.abs(np.log(ratio)) * balance[level] / balance.sum()
    return np.where(total_counts >= _MIN_TEXTS_PER_FEATURE, scales, 0).astype(
        np.float32
    )


def _scale_features(matrix: CsrMatrix, scales: np.ndarray) -> CsrMatrix:
    """Scale each feature, dropping those with a zero scale and reindexing the rest."""
    keep_mask = (scales > 0)[matrix.indices]
    indices = matrix.indices[keep_mask]
    index_map = np.cumsum(scales > 0, dtype=np.int32) - 1
    offsets = matrix.offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), matrix.offsets
    )
    return CsrMatrix(
        index_map[indices], matrix.values[keep_mask] * scales[indices], offsets
    )


def _maximize_likelihood(
    matrix: CsrMatrix, levels: np.ndarray, num_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Threshold gaps are fitted in log space to preserve order."""

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features], np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = matrix.times(weights)
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        # This form avoids catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(bounds)[levels])
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        lower_term = _sigmoid(-lower_margin)
        upper_term = _sigmoid(-upper_margin)
        gap_term = 1 / gap_factor - 1
        grad_bounds = np.bincount(levels, lower_term + gap_term, len(bounds))
        grad_bounds -= np.bincount(levels + 1, upper_term + gap_term, len(bounds))
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = (
            matrix.weighted_sum(upper_term - lower_term, num_features)
            + penalty * weights
        )
        return loss + penalty * (weights @ weights) / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    return unpack_params(
        _minimize(loss_and_grad, np.zeros(num_features + levels.max()))
    )


def _minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize the loss using L-BFGS with backtracking line search (Nocedal, 1980)."""
    loss, grad = loss_and_grad(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_LBFGS_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(grad, history)
        with np.errstate(all="ignore"):
            while not (trial := loss_and_grad(params + step))[0] <= loss + 1e-4 * (
                grad @ step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - grad
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, grad) = params + step, trial
        if improvement <= _TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return grad / max(np.linalg.norm(grad), 1)
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
