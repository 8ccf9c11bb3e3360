"""Tests for the quality classifier on held-out texts. Negatives are intentionally corrupted."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cupel.llm import quality
from tests.llm.support import DOCS_SCHEMA, documents, with_placeholder_columns, words
from tests.support import create_df

LABELS_SCHEMA = "doc_id long, label int"


def generate_labeled_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng, texts, labels = random.Random(seed), [], []
    for i in range(count):
        tokens = words(rng, rng.randint(20, 80))
        corrupted_texts = [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(token for token in tokens[:6] for _ in range(10)),
        ]
        labels.append(int(i % 9 >= 3))
        texts.append(" ".join(tokens) if labels[-1] else corrupted_texts[i % 9])
    return texts, labels


def score_texts(spark, model, texts) -> list[float]:
    score = model.probabilities(spark, col("text"))[1]
    return [
        value
        for _, value in sorted(
            documents(spark, texts).select("doc_id", score).collect()
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train a classifier on multiple shards to exercise parameter averaging."""
    texts, labels = generate_labeled_examples(1, 450)
    docs = create_df(
        spark, DOCS_SCHEMA, [*enumerate(texts), (0, texts[0]), (None, "a"), (999, None)]
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (None, 0), (1, None), (2, 7), (999, 0)],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "SHARD_BYTES", 60_000)
        return quality.fit_classifier(
            with_placeholder_columns(docs, "label", "shard"), labels
        )


def test_held_out_accuracy(spark, model):
    texts, labels = generate_labeled_examples(2, 270)
    assert np.mean(np.round(score_texts(spark, model, texts)) == labels) > 0.98


def test_score_uses_full_text_and_is_independent_of_batch(spark, model):
    clean_text = " ".join(words(random.Random(3), 50_000))
    texts = [None, "", " \n", "é", clean_text, clean_text + " | junk" * 200_000]
    batch_scores = score_texts(spark, model, texts)
    assert batch_scores == [score_texts(spark, model, [text])[0] for text in texts]
    assert 0 < batch_scores[0] == batch_scores[1] == batch_scores[2] < 1
    assert batch_scores[4] > 0.9 > 0.1 > batch_scores[5]


def test_empty_tables(spark):
    model = quality.fit_classifier(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert score_texts(spark, model, ["any text"]) == [0.5]
    assert score_texts(spark, model, []) == []
