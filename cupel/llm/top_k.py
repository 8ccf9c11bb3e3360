"""Exact top-k inner-product search using branch and bound over vectors in columnar layout.

Scores are accumulated one block of dimensions at a time. By Cauchy-Schwarz, the remaining
dimensions add at most the product of the query's and the candidate's remaining norms. Candidates
that cannot reach the current k-th best score are pruned, and the rest are compacted (de Vries,
Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data", SIGMOD 2002).

Both inputs are partitioned into blocks of bounded size, and a task searches one tile (a query block
paired with a candidate block) at a time. Nothing is broadcast, and each tile yields k rows per
query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cupel.llm import arrays
from cupel.llm.corpus import deduplicate_by_key
from cupel.sizing import get_shuffle_partitions

QUERY_BLOCK_VALUES = 1 << 17
CANDIDATE_BLOCK_VALUES = 1 << 20
DIMENSION_BLOCKS = 4

_PAIR_BATCH_SIZE = 1 << 19
_COMPACTION_THRESHOLD = 1 / 16
# Relative tolerance that widens the floating-point bounds by far more than their rounding error.
_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(x * scale)))


class ColumnarBlock:
    """Integer vectors sorted by id, stored as one row per dimension."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray) -> None:
        self.ids, self.exact = ids, columns
        self.values = columns.astype(np.float64)
        self.parts = np.array_split(self.values, DIMENSION_BLOCKS)
        squared_norms = [np.square(part).sum(axis=0) for part in self.parts] + [
            np.zeros(len(ids))
        ]
        # remaining[b] is each vector's L2 norm over parts[b:].
        self.remaining = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def prune_candidates(
    queries: ColumnarBlock, candidates: ColumnarBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) index pairs: a superset of each query's top k, including ties."""
    k = min(k, len(candidates.ids))
    error_margin = _TOLERANCE * queries.remaining[0] * candidates.remaining[0].max()
    scores = np.zeros((len(queries.ids), len(candidates.ids)))
    thresholds = np.full(len(queries.ids), -np.inf)
    parts = zip(
        queries.parts, candidates.parts, queries.remaining[1:], candidates.remaining[1:]
    )

    # While many pairs remain, a dense matrix product is cheaper than gathering the active ones.
    for query_part, candidate_part, query_tail_norms, candidate_tail_norms in parts:
        scores += query_part.T @ candidate_part
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        full_scores = np.einsum(
            "dq,dqk->qk", queries.values, candidates.values[:, top_idx]
        )
        # Scores beyond either int64 limit are clamped to it and tie, so none of those ties may be pruned.
        lower_bounds = (
            np.minimum(full_scores.min(axis=1), _INT64_INFO.max) - error_margin
        )
        thresholds = np.maximum(
            thresholds, np.where(lower_bounds > _INT64_INFO.min, lower_bounds, -np.inf)
        )
        is_active = (
            scores + np.outer(query_tail_norms, candidate_tail_norms)
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_active) < _COMPACTION_THRESHOLD * is_active.size:
            break

    query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), is_active.shape[1])
    scores = scores[query_idx, candidate_idx]
    for query_part, candidate_part, query_tail_norms, candidate_tail_norms in parts:
        for query_column, candidate_column in zip(query_part, candidate_part):
            scores += query_column[query_idx] * candidate_column[candidate_idx]
        is_active = (
            scores + query_tail_norms[query_idx] * candidate_tail_norms[candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        scores = scores[is_active]
    return query_idx, candidate_idx


def _exact_top_k(
    queries: ColumnarBlock, candidates: ColumnarBlock, k: int
) -> pa.RecordBatch:
    """Return each query's top k candidates, ranked by exact integer score."""
    query_idx, candidate_idx = prune_candidates(queries, candidates, k)
    fits_int64 = (
        queries.remaining[0].max() * candidates.remaining[0].max() < _INT64_INFO.max / 2
    )
    scores = np.zeros(len(query_idx), np.int64 if fits_int64 else object)
    for query_column, candidate_column in zip(queries.exact, candidates.exact):
        scores += query_column[query_idx].astype(scores.dtype) * candidate_column[
            candidate_idx
        ].astype(scores.dtype)
    scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    order = np.lexsort((candidate_idx, ~scores, query_idx))
    top_idx = order[arrays.concat_ranges(0, np.bincount(query_idx)) < k]
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx[top_idx]],
            "vec_id": candidates.ids[candidate_idx[top_idx]],
            "score": scores[top_idx],
        }
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(forall("vector", lambda x: x.isNotNull()))
    return deduplicate_by_key(valid_vectors, "vec_id", "vector")


def _build_columnar_blocks(
    vectors: DataFrame, n_blocks: int, dimensions: int
) -> DataFrame:
    """Hash-partition vectors into one row per ``block``, with its ``ids`` and columnar values."""

    def transpose_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        values, offsets = arrays.unlist(block["vector"])
        columns = np.zeros((dimensions, len(block)), np.int64)
        columns[
            arrays.concat_ranges(0, np.diff(offsets)),
            arrays.offsets_to_run_ids(offsets),
        ] = values
        min_dtype = np.min_scalar_type(
            min(values.min(initial=-1), ~values.max(initial=0))
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "ids": [block["vec_id"].to_numpy().tobytes()],
                "columns": [columns.astype(min_dtype).tobytes()],
            }
        )

    bucketed_vectors = vectors.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks))
    )
    schema = "block long, ids binary, columns binary"
    return bucketed_vectors.groupBy("block").applyInArrow(transpose_block, schema)


def _unpack_block(
    ids: pa.Scalar, columns: pa.Scalar, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    vec_ids = np.frombuffer(ids.as_buffer(), np.int64)
    buffer = columns.as_buffer()
    byte_width = len(buffer) // (len(vec_ids) * dimensions)
    return vec_ids, np.frombuffer(buffer, f"i{byte_width}").reshape(dimensions, -1)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_values: int = QUERY_BLOCK_VALUES,
    candidate_block_values: int = CANDIDATE_BLOCK_VALUES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to k highest inner products per query.

    Both inputs have columns ``(vec_id, vector)`` with integer components. A query never matches its
    own id, and ties are broken by the smaller id. Block sizes are measured in vector components.

    Rows with a null id, vector or component are dropped, and duplicate ids keep the greatest
    vector. Short and empty vectors are zero-padded. Scores are clamped to the int64 range. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    inputs = _get_valid_vectors(queries), _get_valid_vectors(candidates)
    shapes = [
        vectors.agg(count("*"), F.max(size("vector"))).first() for vectors in inputs
    ]
    dimensions = max(max_length or 1 for _, max_length in shapes)
    n_query_blocks = shapes[0][0] * dimensions // query_block_values + 1
    n_candidate_blocks = shapes[1][0] * dimensions // candidate_block_values + 1

    def replicate_blocks(
        vectors: DataFrame, n_blocks: int, n_other_blocks: int, tile_expr: str
    ) -> DataFrame:
        other_block_id = explode(sequence(lit(0), lit(n_other_blocks - 1).cast("long")))
        blocks = _build_columnar_blocks(vectors, n_blocks, dimensions).withColumn(
            "other", other_block_id
        )
        return blocks.select(expr(tile_expr).alias("tile"), struct("ids", "columns"))

    def search_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            for packed_queries, packed_candidates in zip(
                tiles["asked"], tiles["stored"]
            ):
                query_ids, query_columns = _unpack_block(
                    *packed_queries.values(), dimensions
                )
                candidate_block = ColumnarBlock(
                    *_unpack_block(*packed_candidates.values(), dimensions)
                )
                batch_size = _PAIR_BATCH_SIZE // len(candidate_block.ids) + 1
                for query_idx in np.split(
                    np.arange(len(query_ids)),
                    range(batch_size, len(query_ids), batch_size),
                ):
                    # Fetch k + 1 results, since one of them may be the query itself.
                    yield _exact_top_k(
                        ColumnarBlock(
                            query_ids[query_idx], query_columns[:, query_idx]
                        ),
                        candidate_block,
                        k + 1,
                    )

    # Tiles are small but compute-heavy, so adaptive execution must not coalesce the partitions.
    n_partitions = min(
        n_query_blocks * n_candidate_blocks,
        16 * get_shuffle_partitions(queries.sparkSession),
    )
    query_blocks = replicate_blocks(
        inputs[0],
        n_query_blocks,
        n_candidate_blocks,
        f"block * {n_candidate_blocks} + other",
    )
    candidate_blocks = replicate_blocks(
        inputs[1],
        n_candidate_blocks,
        n_query_blocks,
        f"other * {n_candidate_blocks} + block",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        query_blocks.toDF("tile", "asked")
        .repartition(n_partitions, "tile")
        .join(
            candidate_blocks.toDF("tile", "stored")
            .repartition(n_partitions, "tile")
            .hint("merge"),
            "tile",
        )
        .mapInArrow(search_tiles, "query_id long, vec_id long, score long")
        .filter("query_id != vec_id")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
