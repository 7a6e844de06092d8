"""Toxicity severity scoring for documents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillscope.llm.features import TextFeatures
from tillscope.llm.ordinal import (
    MAX_EXAMPLES,
    OrdinalModel,
    fit_ordinal,
    sample_rated_docs,
)

_LETTERS = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = (4, 5, 7)


def fit_severity(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.003,
) -> OrdinalModel:
    """Fit an ordinal severity model on up to `max_examples` of the `ratings` (`doc_id`, `grade`).

    Grade 0 means not toxic. A small number of higher grades indicate increasing severity.
    """
    return fit_ordinal(
        sample_rated_docs(docs, ratings, max_examples),
        TextFeatures(_extract_stems),
        penalty,
    )


def with_severity(
    docs: DataFrame, model: OrdinalModel, min_grade: float = 1, min_chance: float = 0.2
) -> DataFrame:
    """Add `expected_severity`, `toxic_probability` (of a grade >= `min_grade`) and `toxic`.

    A document is flagged as toxic if it is not blank and the probability is at least `min_chance`.
    The default threshold is low because false negatives cost more than false positives. Null text
    is scored as empty. Rows are scored independently, regardless of id, and existing columns with
    the same names are overwritten.
    """
    prediction = model.predict(docs.sparkSession, "text", min_grade)
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    return docs.withColumns(
        {
            "expected_severity": prediction["expected"],
            "toxic_probability": prediction["tail"],
            "toxic": has_words & (prediction["tail"] >= min_chance),
        }
    )


def _extract_stems(word: str) -> list[str]:
    """Return the word's alphabetic tokens and their prefixes, which match other inflections."""
    tokens = _LETTERS.findall(word.lower())
    return tokens + [
        f"{token[:n]}-" for token in tokens for n in _STEM_LENGTHS if len(token) >= n
    ]
