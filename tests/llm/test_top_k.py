"""Tests for branch-and-bound top-k search, using all-pairs scoring as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cupel.llm.top_k import ColumnarBlock, quantize, prune_candidates, top_k
from tests.llm.support import with_placeholder_columns
from tests.support import apply_column_function, assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = (
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        ranked = enumerate(sorted(scored)[:k], 1)
        rows += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return rows


@pytest.mark.parametrize(
    "scales", [[2] * 3, [30] * 33, [2**20 // 2**d for d in range(16)]]
)
def test_matches_brute_force_across_multiple_blocks(spark, scales):
    rng = np.random.default_rng(len(scales))
    vectors = np.floor(rng.normal(0, scales, (900, len(scales)))).astype(int)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    input_dfs = create_df(spark, VECTOR_SCHEMA, rows[::10]), create_df(
        spark, VECTOR_SCHEMA, rows
    )
    result = top_k(*input_dfs, 7, 40 * len(scales), 300 * len(scales))
    assert_same_rows(result, brute_force_top_k(rows[::10], rows, 7))


def test_bounds_prune_most_candidates():
    columns = np.random.default_rng(0).integers(-50, 50, (64, 5000))
    candidates = ColumnarBlock(np.arange(5000), columns)
    query_indices, _ = prune_candidates(
        ColumnarBlock(np.arange(10), columns[:, :10]), candidates, 5
    )
    assert 50 <= len(query_indices) < 1000


def test_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [5]),
        (4, [0, 0, 9]),
        (5, [2**62, 1]),
        (6, [-(2**63), 3]),
    ]
    valid_rows += [(7, [2**62 + 1, 0])]
    ignored_rows = [(None, [1, 1]), (8, None), (9, [1, None]), (1, [1, 2]), (1, [0, 9])]
    vectors = with_placeholder_columns(
        create_df(spark, VECTOR_SCHEMA, valid_rows + ignored_rows),
        "block",
        "score",
        "rank",
    )
    assert_same_rows(
        top_k(vectors, vectors, 20), brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert_same_rows(
        top_k(vectors, vectors, 1), brute_force_top_k(valid_rows, valid_rows, 1)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1.0, -math.inf]]
    results = apply_column_function(
        spark, lambda vector: quantize(vector, 64), "array<float>", vectors
    )
    assert results == [[32, -1], [], None, None, None, None]


def test_empty_queries_or_candidates(spark):
    non_empty_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert (
        top_k(non_empty_df, empty_df, 3).collect()
        == top_k(empty_df, non_empty_df, 3).collect()
        == []
    )
