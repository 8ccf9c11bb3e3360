"""Grade the severity of toxic text with cumulative-link ordinal regression.

Each text has one latent score, a weighted sum of sparse word and word-stem features. Ordered
thresholds map that score to grades: P(grade > k) = logistic(score - threshold k), with the same
weights for every k (McCullagh, "Regression models for ordinal data", 1980). The sum of these
probabilities is the expected severity.

Spark draws a bounded sample, selects features correlated with severity and counts them. Only those
counts are collected to the driver for fitting. Scoring takes one pass and needs no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt, xxhash64

from cupel.llm import arrays
from cupel.llm.corpus import sample_labelled_documents
from cupel.operators.skew import repartition_for_parallelism
from cupel.storage import ScratchSpace

MAX_EXAMPLES = 20_000
MAX_FEATURES = 1024
STEM_BYTES = (4, 5, 6, 7)
# Minimum offending word counts for moderate and severe. Other flagged texts are graded mild.
GRADE_STEPS = (4, 10)

_SEPARATORS = arrays.WHITE_SPACE + string.punctuation.encode()
_FILTER_BITS = 20
_PENALTY, _STEPS, _STEP_SIZE = 1.0, 600, 0.2


class SparseFeatureCounts(NamedTuple):
    """A sparse text-by-feature count matrix in COO format, plus each text's word count."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row per word with its hash and stems (0 if too short), and per-text offsets."""
    lowered = pa.array(
        [text.lower() for text in arrays.decode_strings(texts)], pa.large_string()
    )
    words = arrays.WordSpans.of(lowered, _SEPARATORS)
    stems = [
        words.read(words.starts, size) * (words.lengths >= size) for size in STEM_BYTES
    ]
    return np.column_stack([words.hashes(), *stems]), words.offsets


def _lookup_features(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and vocabulary index of each feature in the sorted vocabulary."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * arrays.GOLDEN_RATIO_64 >> 64 - _FILTER_BITS).view(np.int64)

    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[hash_to_slots(vocabulary)] = True
    candidate_indices = np.flatnonzero(prefilter[hash_to_slots(features.ravel())])
    values = features.ravel()[candidate_indices]
    vocab_indices = np.searchsorted(vocabulary, values)
    in_vocab = np.searchsorted(vocabulary, values, side="right") > vocab_indices
    return candidate_indices[in_vocab] // features.shape[1], vocab_indices[in_vocab]


def _count_features(vocabulary: np.ndarray, texts: pa.Array) -> SparseFeatureCounts:
    features, offsets = _extract_word_features(texts)
    word_indices, columns = _lookup_features(vocabulary, features)
    rows = np.searchsorted(offsets, word_indices, side="right") - 1
    cells, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseFeatureCounts(
        cells >> 32, cells & 0xFFFFFFFF, counts, np.diff(offsets)
    )


def _normalize_counts(matrix: SparseFeatureCounts) -> np.ndarray:
    """Log-scale the counts and slightly downweight long texts, where a word may occur by chance."""
    return np.log1p(matrix.counts) * (200 / (100 + matrix.n_words[matrix.rows])) ** 0.25


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model: vocabulary, feature weights and ascending grade thresholds."""

    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade > k) for each text and threshold k."""
        matrix = _count_features(self.vocabulary, texts)
        contributions = _normalize_counts(matrix) * self.weights[matrix.columns]
        scores = np.bincount(matrix.rows, contributions, len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)

    def assess(self, text: Column) -> Column:
        """Return the expected ``severity``, median ``grade`` and ``probability`` of a grade > 0.

        Texts are never truncated. A null or empty text has no features and gets the model's
        minimum severity.
        """

        def assess_slice(texts: pa.Array) -> pa.Array:
            probs = self.exceedance(texts)
            fields = (
                probs.sum(axis=1),
                (probs > 0.5).sum(axis=1, dtype=np.int32),
                probs[:, 0],
            )
            return pa.StructArray.from_arrays(
                fields, ["severity", "grade", "probability"]
            )

        result_type = "struct<severity: double, grade: int, probability: double>"
        return arrays.apply_text_udf(text, lambda: assess_slice, result_type)

    def offending_words(self, text: Column) -> Column:
        """Count the words that increase the text's score."""

        def count_slice(texts: pa.Array) -> pa.Array:
            features, offsets = _extract_word_features(texts)
            word_indices = np.unique(_lookup_features(self.vocabulary, features)[0])
            return pa.array(np.diff(np.searchsorted(word_indices, offsets)))

        return arrays.apply_text_udf(text, lambda: count_slice, "long")


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose rate of toxic texts most significantly exceeds the base rate."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            features, offsets = _extract_word_features(batch["text"])
            doc_features, offsets = arrays.distinct_in_runs(
                features.ravel(), offsets * features.shape[1]
            )
            is_toxic = np.repeat(batch["label"].to_numpy() > 0, np.diff(offsets))
            distinct, n_texts = np.unique(doc_features, return_counts=True)
            n_toxic = np.bincount(
                np.searchsorted(distinct, doc_features[is_toxic]),
                minlength=len(distinct),
            )
            yield pa.record_batch(
                {
                    "feature": distinct.view(np.int64),
                    "n_texts": n_texts,
                    "n_toxic": n_toxic,
                }
            )

    base_rate = examples.agg(avg((col("label") > 0).cast("int"))).first()[0] or 0.0
    excess = (F.sum("n_toxic") - base_rate * F.sum("n_texts")) / sqrt(F.sum("n_texts"))
    top_features = (
        examples.mapInArrow(
            count_doc_frequencies, "feature long, n_texts long, n_toxic long"
        )
        .groupBy("feature")
        .agg(excess.alias("excess"))
        .filter("feature != 0 AND excess > 0")
        .orderBy(desc("excess"), "feature")
        .limit(max_features)
    )
    return np.sort(
        np.array([row.feature for row in top_features.collect()], np.int64).view(
            np.uint64
        )
    )


def _build_design_matrix(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseFeatureCounts, np.ndarray]:
    """Collect the feature counts and grades in an order that is independent of partitioning."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_text_batches(batches):
            batch_matrix = _count_features(vocabulary, batch["text"])
            offsets = np.searchsorted(batch_matrix.rows, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "label": batch["label"],
                    "n_words": batch_matrix.n_words,
                    "columns": arrays.to_list_array(
                        batch_matrix.columns.astype(np.int32), offsets
                    ),
                    "counts": arrays.to_list_array(
                        batch_matrix.counts.astype(np.int32), offsets
                    ),
                }
            )

    schema = (
        "digest long, label int, n_words long, columns array<int>, counts array<int>"
    )
    vectorized = examples.withColumn("digest", xxhash64("text")).mapInArrow(
        vectorize, schema
    )
    table = vectorized.toArrow().sort_by("digest")
    (columns, offsets), (counts, _) = map(
        arrays.unlist, (table["columns"], table["counts"])
    )
    matrix = SparseFeatureCounts(
        arrays.offsets_to_run_ids(offsets), columns, counts, table["n_words"].to_numpy()
    )
    return matrix, table["label"].to_numpy()


def maximize_likelihood(
    matrix: SparseFeatureCounts, grades: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with projected Adam on the L1-penalised likelihood.

    Weights are constrained to be non-negative so that harmless words cannot offset abusive ones.
    """
    n_grades = max(grades.max(initial=0), 1) + 1
    cum_counts = np.cumsum(
        np.bincount(grades, minlength=n_grades) + 0.1 ** np.arange(n_grades)
    )
    parameters = np.append(
        np.zeros(n_features),
        np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1])),
    )
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    values = _normalize_counts(matrix)
    min_gaps = 0.01 * np.arange(n_grades - 1)
    moment1 = moment2 = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        scores = np.bincount(matrix.rows, values * weights[matrix.columns], len(grades))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = _sigmoid(bounds[grades] - scores)
        upper = _sigmoid(bounds[grades + 1] - scores)
        gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
        weight_grad = np.bincount(
            matrix.columns, values * (1 - upper - lower)[matrix.rows], n_features
        )
        upper_grad = np.bincount(grades, upper - 1 - gap_term, n_grades)[:-1]
        lower_grad = np.bincount(grades, lower + gap_term, n_grades)[1:]
        gradient = np.append(weight_grad + _PENALTY, upper_grad + lower_grad)

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        parameters -= (
            _STEP_SIZE * (1 - step / _STEPS) * moment1 / (np.sqrt(moment2) + 1e-9)
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    return weights, thresholds


def _fit(examples: DataFrame, vocabulary: np.ndarray) -> SeverityModel:
    weights, thresholds = maximize_likelihood(
        *_build_design_matrix(examples, vocabulary), len(vocabulary)
    )
    return SeverityModel(vocabulary[weights > 0], weights[weights > 0], thresholds)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_flags: bool = False,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit on at most ``max_examples`` labelled documents, with at most ``max_features`` features.

    ``labels`` has columns ``(doc_id, label)``, with grades 0 (harmless), 1, 2 and so on. For binary
    labels, set ``grade_flags`` to split the toxic class into three grades: an initial fit finds the
    offending words, and ``GRADE_STEPS`` buckets each flagged text by its offending word count.

    See :func:`sample_labelled_documents` for how irregular rows are handled. If the sample is empty
    or has no toxic examples, the model grades every text 0. Other columns are ignored.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = repartition_for_parallelism(
            scratch.store(sample_labelled_documents(docs, labels, max_examples))
        )
        vocabulary = _select_features(examples, max_features)
        model = _fit(examples, vocabulary)
        if not grade_flags:
            return model
        flagged = examples.filter("label > 0")
        flagged = flagged.withColumn("offending", model.offending_words(col("text")))
        grade = 1 + sum(
            (col("offending") >= cutoff).cast("int") for cutoff in GRADE_STEPS
        )
        # Materialize here: two Python steps in one task would double the executors' Python workers.
        graded = scratch.store(flagged.select("text", grade.alias("label")))
        return _fit(examples.filter("label = 0").unionByName(graded), vocabulary)


def drop_toxic(docs: DataFrame, model: SeverityModel, max_grade: int = 0) -> DataFrame:
    """Keep rows whose text has a median grade of at most ``max_grade``, preserving all columns.

    Rows are scored independently, regardless of their ids or any duplicates.
    """
    return docs.filter(model.assess(col("text"))["grade"] <= max_grade)
