"""Tests for the ordinal toxicity model on held-out texts. All toxic terms are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cupel.llm.toxicity import (
    SparseFeatureCounts,
    drop_toxic,
    fit_severity,
    maximize_likelihood,
)
from tests.llm.support import DOCS_SCHEMA, documents, with_placeholder_columns, words
from tests.support import assert_same_rows, create_df

LABEL_SCHEMA = "doc_id long, label int"
TOXIC_STEMS = {1: "grumbl", 2: "snarfl", 3: "zorquh"}


def generate_text(rng: random.Random, toxic_stems: list[str]) -> str:
    tokens = words(rng, 60) + [
        stem + rng.choice(words(rng, 1)) + "!" for stem in toxic_stems
    ]
    return " ".join(rng.sample(tokens, len(tokens)))


def assessed(spark, model, texts) -> list:
    rows = documents(spark, texts).select("doc_id", model.assess(col("text"))).collect()
    return [assessment for _, assessment in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    grades = [0, 0, 0, 1, 2, 3] * 60
    texts = [
        generate_text(rng, [TOXIC_STEMS[grade]] * 2 if grade else [])
        for grade in grades
    ]
    labels = [*enumerate(grades), (None, 3), (0, None), (9999, 3)]
    return fit_severity(documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels))


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([0, 2, 4])
    thresholds = np.array([1, 2.5])
    has_feature = rng.random((20_000, 3)) < 0.5
    latent_scores = np.log(2) * has_feature @ weights + rng.logistic(
        size=len(has_feature)
    )
    rows, columns = np.nonzero(has_feature)
    feature_counts = SparseFeatureCounts(
        rows, columns, np.ones(len(rows)), np.full(len(has_feature), 100)
    )
    fitted_params = maximize_likelihood(
        feature_counts, np.searchsorted(thresholds, latent_scores), 3
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.15
    )


def test_grades_held_out_texts(spark, model):
    rng, grades = random.Random(2), [0, 1, 2, 3] * 25
    texts = [
        generate_text(rng, [TOXIC_STEMS[grade].upper()] * 2 if grade else [])
        for grade in grades
    ]
    results = assessed(spark, model, texts)
    assert [result.grade for result in results] == grades
    assert [result.severity for result in results] == pytest.approx(grades, abs=0.3)


def test_binary_labels_are_graded_by_toxic_term_frequency(spark):
    rng = random.Random(3)
    toxic_counts = [0, 0, 0, 2, 6, 20] * 50
    docs = documents(
        spark, [generate_text(rng, ["snarfl"] * count) for count in toxic_counts]
    )
    binary_labels = create_df(
        spark, LABEL_SCHEMA, enumerate(min(count, 1) for count in toxic_counts)
    )
    model = fit_severity(
        with_placeholder_columns(docs, "label"), binary_labels, True, max_examples=200
    )
    held_out = [generate_text(rng, ["snarfl"] * count) for count in (0, 2, 6, 20)]
    assert [result.grade for result in assessed(spark, model, held_out)] == [0, 1, 2, 3]


def test_edge_case_rows(spark, model):
    long_text = " ".join(words(random.Random(4), 300_000))
    clean_rows = [(None, None), (1, ""), (1, ""), (2, long_text)]
    docs = create_df(
        spark,
        DOCS_SCHEMA,
        [*clean_rows, (None, "zorquhs zorquhed"), (3, long_text + " zorquh" * 40)],
    )
    result = drop_toxic(with_placeholder_columns(docs, "grade", "severity"), model)
    assert_same_rows(result, [(*row, "grade", "severity") for row in clean_rows])
    assert drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, ["zorquh", None])
    model = fit_severity(docs, create_df(spark, LABEL_SCHEMA, labels), grade_flags=True)
    assert_same_rows(drop_toxic(docs, model), docs)
