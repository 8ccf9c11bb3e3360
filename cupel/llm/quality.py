"""Text quality classifier based on learned subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character
n-grams, and a softmax layer maps that mean to class probabilities (Joulin, Grave, Bojanowski and
Mikolov, "Bag of tricks for efficient text classification", 2017). Case and punctuation are
preserved because they are strong quality signals.

Training uses stochastic gradient descent (SGD) in NumPy. Each task trains on one bounded shard of
the examples, and Spark averages the shards' parameters after each cycle. Scoring is a single pass
over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cupel.llm import arrays
from cupel.llm.arrays import GOLDEN_RATIO_64
from cupel.llm.corpus import sample_labelled_documents, estimate_text_bytes
from cupel.storage import ScratchSpace

MAX_EXAMPLES = 12_000
SLOT_BITS = 18
EMBEDDING_DIM = 8
NGRAM_LENGTHS = range(3, 6)
SHARD_BYTES = 6 << 20

_CYCLES, _STEPS_PER_CYCLE = 2, 6000
_OUTPUT_RATE, _EMBEDDING_RATE = 0.05, 0.5
# Squared L2 norm of a typical text's feature frequencies. Updates are scaled down for larger norms.
_TYPICAL_ENERGY = 0.002
_PARAMETER_CHUNKS = 64


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * GOLDEN_RATIO_64 >> 64 - SLOT_BITS).view(np.int64)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ascending text indices and the corresponding hash slots for each feature type."""
    words = arrays.WordSpans.of(texts)
    hashes = words.hashes()
    text_indices = arrays.offsets_to_run_ids(words.offsets)
    yield text_indices, _hashes_to_slots(hashes)
    # Hashing a bigram by its hash difference maps every pair of identical words to the same slot.
    same_text = text_indices[1:] == text_indices[:-1]
    yield text_indices[1:][same_text], _hashes_to_slots(np.diff(hashes)[same_text])

    padded_texts = [
        f" {' '.join(text.split())} " for text in arrays.decode_strings(texts)
    ]
    code_points = arrays.to_code_points("".join(padded_texts)).astype(np.uint64)
    text_indices = np.repeat(
        np.arange(len(padded_texts)), [len(text) for text in padded_texts]
    )
    ngrams = code_points[:-1] * GOLDEN_RATIO_64 + code_points[1:]
    within_word = np.ones(len(ngrams), bool)
    for length in NGRAM_LENGTHS:
        ngrams = ngrams[:-1] * GOLDEN_RATIO_64 + code_points[length - 1 :]
        within_word = within_word[:-1] & (code_points[length - 2 : -1] != ord(" "))
        yield text_indices[: len(ngrams)][within_word], _hashes_to_slots(
            ngrams[within_word]
        )


def _build_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash slots and their relative frequencies."""
    keys = np.concatenate(
        [
            text_indices << SLOT_BITS | slots
            for text_indices, slots in _extract_features(texts)
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    offsets = np.searchsorted(keys >> SLOT_BITS, np.arange(1, len(texts)))
    slots = (keys % (1 << SLOT_BITS)).astype(np.int32)
    for text_slots, slot_counts in zip(
        np.split(slots, offsets), np.split(counts, offsets)
    ):
        yield text_slots, (slot_counts / max(slot_counts.sum(), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Classifier stored as one flat array: the embeddings, then each class's weights and bias."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int) -> SubwordClassifier:
        output = np.random.default_rng(0).normal(
            0, EMBEDDING_DIM**-0.5, (n_classes, EMBEDDING_DIM + 1)
        )
        output[:, -1] = 0
        return cls(
            np.append(np.zeros(EMBEDDING_DIM << SLOT_BITS), output).astype(np.float32)
        )

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return views of the embeddings, the output weights and the biases."""
        embeddings, output = np.split(self.parameters, [EMBEDDING_DIM << SLOT_BITS])
        output = output.reshape(-1, EMBEDDING_DIM + 1)
        return embeddings.reshape(-1, EMBEDDING_DIM), output[:, :-1], output[:, -1]

    def descended(self, examples: pa.Table, cycle: int) -> SubwordClassifier:
        """Return a copy trained for one SGD cycle. The learning rate decays across cycles."""
        batches = arrays.slice_text_batches(examples.to_batches())
        bags = [bag for batch in batches for bag in _build_feature_bags(batch["text"])]
        labels = examples["label"].to_numpy()
        model = SubwordClassifier(self.parameters.copy())
        embeddings, weights, biases = model.layers()
        order = np.random.default_rng(cycle).permutation(
            max(_STEPS_PER_CYCLE, len(bags))
        )
        for step, example_idx in enumerate(order % len(bags)):
            decay = 1 - (cycle + step / len(order)) / _CYCLES
            slots, frequencies = bags[example_idx]
            vectors = embeddings.take(slots, axis=0)
            mean_embedding = frequencies @ vectors
            error = _softmax(weights @ mean_embedding + biases)
            error[labels[example_idx]] -= 1
            step_size = (
                decay
                * _EMBEDDING_RATE
                / max(frequencies @ frequencies, _TYPICAL_ENERGY)
            )
            embeddings[slots] = vectors - np.outer(
                step_size * frequencies, error @ weights
            )
            weights -= decay * _OUTPUT_RATE * np.outer(error, mean_embedding)
            biases -= decay * _OUTPUT_RATE * error
        return model

    def predictor(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that maps each text to a list of class probabilities."""
        embeddings, weights, biases = self.layers()
        # The output layer is linear, so it can be applied to each embedding before averaging.
        slot_logits = weights @ embeddings.T

        def predict(texts: pa.Array) -> pa.Array:
            logit_sums = np.zeros((len(biases), len(texts)))
            counts = np.zeros(len(texts))
            for text_indices, slots in _extract_features(texts):
                offsets = arrays.find_run_offsets(text_indices)
                unique_indices = text_indices[offsets[:-1]]
                counts[unique_indices] += np.diff(offsets)
                for class_sums, logits in zip(logit_sums, slot_logits):
                    class_sums[unique_indices] += np.add.reduceat(
                        logits[slots].astype(float), offsets[:-1]
                    )
            probabilities = _softmax((logit_sums / np.maximum(counts, 1)).T + biases)
            return arrays.to_list_array(
                probabilities.ravel(), len(biases) * np.arange(len(texts) + 1)
            )

        return predict

    def probabilities(self, spark: SparkSession, text: Column) -> Column:
        """Return an array column with the probability of each class.

        The result depends only on the text, which is never truncated. A null or empty text has no
        features, so its probabilities come from the biases alone.
        """
        broadcast_params = spark.sparkContext.broadcast(self.parameters)
        return arrays.apply_text_udf(
            text,
            lambda: SubwordClassifier(broadcast_params.value).predictor(),
            "array<double>",
        )


def _train_and_average(
    sharded_examples: DataFrame, model: SubwordClassifier, cycle: int
) -> SubwordClassifier:
    broadcast_params = sharded_examples.sparkSession.sparkContext.broadcast(
        model.parameters
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_model = SubwordClassifier(broadcast_params.value).descended(
            shard.sort_by("text"), cycle
        )
        chunks = np.array_split(shard_model.parameters, _PARAMETER_CHUNKS)
        shard_ids = np.full(len(chunks), shard["shard"][0].as_py())
        return pa.table(
            {"shard": shard_ids, "chunk": np.arange(len(chunks)), "values": chunks}
        )

    def average_chunks(chunks: pa.Table) -> pa.Table:
        values, _ = arrays.unlist(chunks.sort_by("shard")["values"])
        mean = values.reshape(len(chunks), -1).mean(axis=0)
        return pa.table({"chunk": chunks["chunk"][:1], "values": [mean]})

    averaged_chunks = (
        sharded_examples.groupBy("shard")
        .applyInArrow(train_shard, "shard long, chunk long, values array<float>")
        .groupBy("chunk")
        .applyInArrow(average_chunks, "chunk long, values array<float>")
        .toArrow()
    )
    broadcast_params.destroy()
    return SubwordClassifier(
        arrays.unlist(averaged_chunks.sort_by("chunk")["values"])[0]
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    n_classes: int = 2,
    max_examples: int = MAX_EXAMPLES,
) -> SubwordClassifier:
    """Train a classifier on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has columns ``(doc_id, label)``; labels outside 0 to ``n_classes - 1`` are ignored.
    See :func:`sample_labelled_documents` for how edge-case rows are handled. With no training
    examples, the model predicts uniform class probabilities. Other columns are ignored.
    """
    model = SubwordClassifier.untrained(n_classes)
    labels = labels.filter(col("label") < n_classes)
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(sample_labelled_documents(docs, labels, max_examples))
        total_bytes = estimate_text_bytes(examples, per_row=1)
        shard_id = pmod(xxhash64("text"), lit(total_bytes // SHARD_BYTES + 1))
        for cycle in range(_CYCLES if total_bytes else 0):
            model = _train_and_average(
                examples.withColumn("shard", shard_id), model, cycle
            )
    return model
