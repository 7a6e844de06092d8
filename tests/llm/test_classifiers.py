"""Tests for the ordinal quality and toxicity models, using held-out labels and graded ratings."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.comparing import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)
from tillscope.llm.ordinal import sample_rated_docs
from tillscope.llm.quality import fit_quality, select_by_quality, with_quality
from tillscope.llm.tables import read_ratings, read_table
from tillscope.llm.toxicity import fit_severity, with_severity

MODELS = {
    "quality": (
        fit_quality,
        with_quality,
        ["expected_grade", "tail_probability", "kept"],
    ),
    "toxic": (
        fit_severity,
        with_severity,
        ["expected_severity", "toxic_probability", "toxic"],
    ),
}


@pytest.mark.parametrize("label, recall", [("quality", 0.99), ("toxic", 0.9)])
def test_predicts_held_out_labels(spark, large_dir, label, recall):
    fit, score, (*_, prediction_col) = MODELS[label]
    docs_df = read_table(spark, large_dir, "documents")
    ratings_df = read_ratings(spark, large_dir, label)
    is_held_out = col("doc_id") % 4 == 0
    scored_df = score(
        docs_df.join(ratings_df.filter(is_held_out), "doc_id"),
        fit(docs_df, ratings_df.filter(~is_held_out)),
    )
    positive_rates = dict(
        collect_rows(
            scored_df.groupBy("grade").agg(avg(col(prediction_col).cast("int")))
        )
    )
    assert positive_rates[1] >= recall and positive_rates[0] <= 0.03


@pytest.mark.parametrize("label", MODELS)
def test_distinguishes_four_ordinal_grades(spark, table, label):
    fit, score, columns = MODELS[label]
    random = Random(0)
    neutral_words = words(1, 300)
    signal_words = words(2, 8)
    signal_counts = {0: 0, 1: 5, 2: 20, 5: 50}
    grades = [random.choice(list(signal_counts)) for _ in range(600)]
    texts = [
        random.choices(signal_words, k=signal_counts[g])
        + random.choices(neutral_words, k=60)
        for g in grades
    ]
    docs_df = table("documents", enumerate(map(" ".join, texts)))
    model = fit(
        docs_df,
        spark.createDataFrame(enumerate(grades[:450]), "doc_id long, grade int"),
    )

    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.allclose(model.chances(pa.array(["", "anything"])).sum(axis=1), 1)
    scored_df = score(
        docs_df.filter("doc_id >= 450"), model, min_grade=2, min_chance=0.5
    )
    predicted_grades, _, is_positive = map(
        np.array, zip(*collect_rows(scored_df.orderBy("doc_id").select(columns)))
    )
    assert np.abs(predicted_grades - grades[450:]).mean() < 0.2
    assert (is_positive == (np.array(grades[450:]) >= 2)).mean() > 0.95


@pytest.mark.parametrize("label", MODELS)
def test_scores_edge_case_rows_in_one_pass_without_shuffle(
    spark, table, sample_dir, label
):
    fit, score, columns = MODELS[label]
    model = fit(
        read_table(spark, sample_dir, "documents"),
        read_ratings(spark, sample_dir, label),
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, random_text(1, 50_000)), (4, "One")]
    scored_df = score(with_conflicting_columns(table("documents", rows)), model)
    assert (
        "Exchange" not in get_physical_plan(scored_df)
        and get_physical_plan(scored_df).count("summarize(") <= 1
    )

    results = collect_rows(scored_df.select(columns))
    assert len(results) == len(rows) and all(
        0 <= tail_prob <= 1 for _, tail_prob, _ in results
    )
    assert results[0] == results[1] == results[2] and not results[0][2]
    assert results[4] == results[-1]


@pytest.mark.parametrize(
    "rated", [[], [(1, 0)], [(1, 1), (2, None), (None, 0), (9, 0)]]
)
def test_model_with_fewer_than_two_grades_rejects_only_texts_without_words(
    spark, table, rated
):
    docs_df = with_conflicting_columns(
        table("documents", [(1, "some words"), (2, " "), (3, None)])
    )
    model = fit_quality(docs_df, spark.createDataFrame(rated, "doc_id long, grade int"))
    assert collect_rows(select_by_quality(docs_df, model)) == collect_rows(docs_df)[:1]


def test_sample_is_bounded_and_uses_median_rating(spark, table):
    docs_df = table("documents", [(n, "text") for n in range(50)] * 2)
    ratings = [(n, grade) for n in range(500) for grade in (0, 2, 3)]
    sample = sample_rated_docs(
        docs_df, spark.createDataFrame(ratings, "doc_id long, grade int"), 20
    )
    assert [grade for _, grade, _ in collect_rows(sample)] == [2] * 20
