"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random

import pytest

from cupel.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cupel.llm.shingles import HASH_BITS
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    apply_word_edits,
    random_text,
    with_placeholder_columns,
    session_without_broadcast,
)
from tests.support import assert_same_rows, create_df


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_jaccard_join(
    texts: list[str | None], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                n_links[i] += 1
                n_links[j] += 1
                min_id, max_id = sorted([component_ids[i], component_ids[j]])
                component_ids = [
                    min_id if label == max_id else label for label in component_ids
                ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts of varying length, including chains of near-duplicates and edge cases."""
    rng = random.Random(seed)
    texts = [
        random_text(rng, size) for size in (1, 3, 5, 6, 9, 14, 30, 62, 70, 150, 400)
    ]
    for _ in range(350):
        texts.append(apply_word_edits(rng, rng.choice(texts), rng.randint(0, 2)))
    texts += [
        None,
        "",
        " \t\n",
        " ",
        "A  b\x0bC",
        "a b c",
        "É",
        "é",
        "a\xa0b c",
        "x " * 50,
        "x",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "boundary", "block_sets"),
    [(5, 80, None, 256), (5, 80, 64, 4), (2, 50, 1 << 20, 16)],
)
def test_matches_brute_force_for_any_size_boundary(
    spark, width, percent, boundary, block_sets
):
    texts = generate_near_duplicates(block_sets)
    docs = documents(session_without_broadcast(spark), texts)
    result = cluster_near_duplicates(docs, width, percent, boundary, block_sets)
    assert_same_rows(result, brute_force_jaccard_join(texts, width, percent))


def test_threshold_transitive_matches_and_very_long_texts(spark):
    def make_text(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    texts = [
        make_text("a", 0, 9),
        make_text("a", 0, 8),
        make_text("a", 0, 7),
    ]  # 5, 4 and 3 shingles
    texts += [
        make_text("b", start, start + 13) for start in range(12)
    ]  # Only adjacent texts match.
    texts += [
        make_text("c", 0, 12),
        make_text("c", 0, 12) + " p q",
        make_text("c", 0, 12) + " r s",
    ]
    texts += [make_text("d", 0, 12) + " p q", make_text("d", 0, 12) + " r s"]
    texts += [
        make_text("e", 0, 150_000),
        make_text("e", 9000, 150_000),
        "f" * 99_999 + "g",
        "f" * 100_000,
    ]
    expected = brute_force_jaccard_join(texts)
    assert [row[2] for row in expected] == [
        0,
        0,
        2,
        *[3] * 12,
        15,
        15,
        15,
        18,
        19,
        20,
        20,
        22,
        23,
    ]
    assert_same_rows(cluster_near_duplicates(documents(spark, texts)), expected)


def test_counts_links_in_large_cluster_without_enumerating_pairs(spark):
    page = random_text(random.Random(1), 60)
    texts = [page if i % 2 else f"{page} visitor{i}" for i in range(20_000)]
    result = (
        cluster_near_duplicates(documents(spark, texts))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert_same_rows(result, [(0, 19_999, 20_000)])


def test_size_boundary_grows_with_posting_list_length(spark):
    def compute_boundary(log_list_length: int) -> int:
        frequency_bits = log_list_length << HASH_BITS
        rows = [
            (size, [frequency_bits | token for token in range(size)])
            for size in (10, 100, 1000)
        ]
        return choose_size_boundary(
            create_df(spark, "size long, tokens array<long>", rows), 80
        )

    assert [
        compute_boundary(1),
        compute_boundary(11),
        compute_boundary(14),
        compute_boundary(20),
    ] == [1, 16, 128, 1024]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (None, "a"),
        (-7, "a"),
        (-7, "a"),
        (2, "A"),
        (3, None),
        (4, None),
        (5, "a"),
        (5, "b"),
    ]
    extra_columns = "component_id", "size", "tokens", "place"
    result = drop_near_duplicates(
        with_placeholder_columns(create_df(spark, DOCS_SCHEMA, rows), *extra_columns)
    )
    expected = [(-7, "a"), (3, None), (4, None), (5, "b")]
    assert_same_rows(result, [(*row, *extra_columns) for row in expected])


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
