"""Score document quality and filter by the probability of reaching a minimum grade."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillscope.llm.features import TextFeatures
from tillscope.llm.ordinal import (
    MAX_EXAMPLES,
    OrdinalModel,
    fit_ordinal,
    sample_rated_docs,
)
from tillscope.llm.words import EncodedTexts

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.01,
) -> OrdinalModel:
    """Fit a quality model on up to `max_examples` rows of `ratings` (`doc_id`, `grade`).

    Grades may use any ordinal scale with few levels where higher is better, such as 0 to 5.
    """
    features = TextFeatures(_word_features, _repetition_features)
    return fit_ordinal(
        sample_rated_docs(docs, ratings, max_examples), features, penalty
    )


def with_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float = 1, min_chance: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept` columns.

    A document is kept if its text is not blank and that probability is at least `min_chance`. The
    threshold is skipped if the model was trained on fewer than two distinct grades. Null text is
    scored as empty. Rows are scored independently, regardless of id, and existing columns with
    the output names are replaced.
    """
    prediction = model.predict(docs.sparkSession, "text", min_grade)
    return docs.withColumns(
        {
            "expected_grade": prediction["expected"],
            "tail_probability": prediction["tail"],
            "kept": _passes_quality_filter(prediction["tail"], model, min_chance),
        }
    )


def select_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float = 1, min_chance: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `with_quality` marks as `kept`, without adding columns."""
    tail_probability = model.predict(docs.sparkSession, "text", min_grade)["tail"]
    return docs.filter(_passes_quality_filter(tail_probability, model, min_chance))


def _passes_quality_filter(
    tail_probability: Column, model: OrdinalModel, min_chance: float
) -> Column:
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    return (
        has_words & (tail_probability >= min_chance)
        if len(model.grades) > 1
        else has_words
    )


def _word_features(word: str) -> tuple[str, ...]:
    """Return the word and its shape features, which generalize to unseen words and languages."""
    case = "upper" if word.isupper() else "lower" if word.islower() else "mixed"
    shape = "a" if word.isalpha() else _DIGITS.sub("0", _LETTERS.sub("a", word))
    return (
        f"word {word.lower()}",
        f"shape {case} {shape}",
        f"size {len(word).bit_length()}",
    )


def _repetition_features(words: EncodedTexts) -> dict[str, np.ndarray]:
    text_indices = words.owners
    num_texts = len(words.lengths)
    text_word_keys = text_indices * len(words.vocabulary) + words.codes

    def count_repeats(keys: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[1:][keys[1:] == keys[:-1]], minlength=num_texts)

    return {
        "same as the last word": count_repeats(text_word_keys),
        "seen before": count_repeats(np.sort(text_word_keys)),
    }
