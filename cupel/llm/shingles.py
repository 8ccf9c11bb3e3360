"""Compute word shingles and find the ones each document shares with other documents.

Most shingles occur in only one document, and a similarity join only needs their count. Identifying
them requires one shuffle of all shingles, so they are shuffled in packed blocks rather than one
per row. Blocks are hash-partitioned into buckets sized to fit a task. To avoid skew, hot shingles
(those found in very many documents) are counted up front and spread across all buckets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cupel.llm import arrays
from cupel.llm.arrays import GOLDEN_RATIO_64, WordSpans, mix64

# A token stores a shingle's hash in this many low bits and log2 of its document frequency above.
HASH_BITS = 56
SHINGLES_PER_BUCKET = 1 << 19
MAX_HOT_SHINGLES = 1 << 18

_SLICES_PER_BATCH = 8
_TASK_HOT_THRESHOLD = 3
_BLOCKS_SCHEMA = "bucket long, doc_ids binary, values binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, plus per-text offsets.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = WordSpans.of(pc.ascii_lower(texts))
    word_hashes = np.concatenate([words.hashes(), np.zeros(width, np.uint64)])
    word_counts = np.diff(words.offsets)
    n_shingles = np.where(word_counts < width, word_counts > 0, word_counts - width + 1)
    starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    available_words = np.repeat(word_counts, n_shingles)
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_RATIO_64 + word_hashes[starts + offset] * (
            offset < available_words
        )
    shingles = (mix64(combined) >> (64 - HASH_BITS)).view(np.int64)
    return arrays.distinct_in_runs(shingles, arrays.lengths_to_offsets(n_shingles))


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield document ids, set sizes and shingles for a few megabytes of documents at a time."""
    for slices in batched(arrays.slice_text_batches(batches), _SLICES_PER_BATCH):
        parts = []
        for docs in slices:
            shingles, offsets = compute_shingle_sets(docs["text"], width)
            parts.append((docs["doc_id"].to_numpy(), np.diff(offsets), shingles))
        yield [np.concatenate(column) for column in zip(*parts)]


def compute_shingle_stats(docs: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle set size and local counts of shingles that are hot in a task.

    Returns ``(is_doc, key, n)`` rows, where ``key`` is a document id or a shingle hash.
    """

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, set_sizes, shingles in _shingle_batches(batches, width):
            shingles, counts = np.unique(shingles, return_counts=True)
            is_hot = counts >= _TASK_HOT_THRESHOLD
            for is_doc, keys, n in (True, doc_ids, set_sizes), (
                False,
                shingles[is_hot],
                counts[is_hot],
            ):
                yield pa.record_batch(
                    {"is_doc": np.full(len(n), is_doc), "key": keys, "n": n}
                )

    return docs.mapInArrow(count_shingles, "is_doc boolean, key long, n long")


def _pack_byte_planes(values: np.ndarray) -> bytes:
    """Serialize 64-bit values grouped by byte position, which compresses well in the shuffle."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_byte_planes(blocks: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(8, -1) for block in blocks.to_pylist()
    ]
    return np.hstack(planes).T.copy().view(np.int64).ravel()


def _build_bucket_blocks(
    keys: np.ndarray, buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``(doc_id, value)`` pairs by ``keys`` into one packed row per bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = arrays.find_run_offsets(bucket_ids[order])
    columns = {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64)}
    for name, column in ("doc_ids", doc_ids[order]), ("values", values[order]):
        columns[name] = pa.array(
            [_pack_byte_planes(column[start:end]) for start, end in pairwise(offsets)],
            pa.binary(),
        )
    return pa.record_batch(columns)


def _lookup_hot_counts(hot: Broadcast, shingles: np.ndarray) -> np.ndarray:
    """Return the precomputed count for each hot shingle, and 0 for all others."""
    hot_counts = hot.value
    indices = pc.index_in(shingles, hot_counts["key"])
    return hot_counts["n"].take(indices).fill_null(0).to_numpy()


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int, hot: Broadcast
) -> Iterator[pa.RecordBatch]:
    for doc_ids, set_sizes, shingles in _shingle_batches(batches, width):
        shingle_doc_ids = np.repeat(doc_ids, set_sizes)
        partition_keys = np.where(
            _lookup_hot_counts(hot, shingles) > 0, shingle_doc_ids, shingles
        )
        yield _build_bucket_blocks(partition_keys, buckets, shingle_doc_ids, shingles)


def _partition_set_sizes(
    batches: Iterable[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Co-partition each document's set size with its tokens, negated so it sorts before them."""
    for batch in batches:
        doc_ids = batch["key"].to_numpy()
        yield _build_bucket_blocks(doc_ids, buckets, doc_ids, -batch["n"].to_numpy())


def find_shared_tokens(
    docs: DataFrame, shingle_stats: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``(doc_id, size, tokens)`` for documents with at least ``percent``% shared shingles.

    No other document can reach that similarity threshold. ``shingle_stats`` is the materialized
    output of :func:`compute_shingle_stats`. ``tokens`` contains only the shared shingles, ordered
    from rare to common.
    """
    set_sizes = shingle_stats.filter("is_doc AND n > 0")
    sc = docs.sparkSession.sparkContext
    total_shingles = set_sizes.agg(F.sum("n")).first()[0] or 0
    buckets = max(total_shingles // SHINGLES_PER_BUCKET + 1, sc.defaultParallelism)
    hot_counts = (
        shingle_stats.filter("NOT is_doc").groupBy("key").agg(F.sum("n").alias("n"))
    )
    hot = sc.broadcast(
        hot_counts.orderBy(desc("n"), "key").limit(MAX_HOT_SHINGLES).toArrow()
    )

    def extract_shared_tokens(blocks: pa.Table) -> pa.Table:
        doc_ids = _unpack_byte_planes(blocks["doc_ids"])
        shingles = _unpack_byte_planes(blocks["values"])
        dict_indices = pa.array(shingles).dictionary_encode().indices.to_numpy()
        doc_freqs = _lookup_hot_counts(hot, shingles)
        doc_freqs = np.where(
            doc_freqs > 0, doc_freqs, np.bincount(dict_indices)[dict_indices]
        )
        is_shared = doc_freqs > 1
        tokens = (
            np.log2(doc_freqs[is_shared]).astype(np.int64) << HASH_BITS
            | shingles[is_shared]
        )
        return pa.table(
            _build_bucket_blocks(
                doc_ids[is_shared], buckets, doc_ids[is_shared], tokens
            )
        )

    def group_tokens_by_doc(blocks: pa.Table) -> pa.Table:
        doc_ids = _unpack_byte_planes(blocks["doc_ids"])
        values = _unpack_byte_planes(blocks["values"])
        order = np.argsort(doc_ids)
        offsets = arrays.find_run_offsets(doc_ids[order])
        doc_ids = doc_ids[order[offsets[:-1]]]
        values, offsets = arrays.distinct_in_runs(values[order], offsets)
        n_shingles = -values[offsets[:-1]]
        n_shared = np.diff(offsets) - 1
        is_candidate = 100 * n_shared >= percent * n_shingles
        tokens = values[
            arrays.concat_ranges(offsets[:-1][is_candidate] + 1, n_shared[is_candidate])
        ]
        tokens = arrays.to_list_array(
            tokens, arrays.lengths_to_offsets(n_shared[is_candidate])
        )
        return pa.table(
            {
                "doc_id": doc_ids[is_candidate],
                "size": n_shingles[is_candidate],
                "tokens": tokens,
            }
        )

    return (
        docs.mapInArrow(
            partial(_partition_shingles, width=width, buckets=buckets, hot=hot),
            _BLOCKS_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(extract_shared_tokens, _BLOCKS_SCHEMA)
        .union(
            set_sizes.mapInArrow(
                partial(_partition_set_sizes, buckets=buckets), _BLOCKS_SCHEMA
            )
        )
        .groupBy("bucket")
        .applyInArrow(group_tokens_by_doc, "doc_id long, size long, tokens array<long>")
    )
