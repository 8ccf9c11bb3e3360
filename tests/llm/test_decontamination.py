"""Tests for decontamination, using a dynamic programming edit distance as the reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cupel.llm.decontamination import (
    FuzzyMatchIndex,
    drop_contaminated,
    min_substring_edit_distance,
    normalized,
    with_benchmark_matches,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    documents,
    random_text,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, create_df

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which made-up river is the longest in Examplia?"


def reference_edit_distance(pattern: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for pattern_char in pattern:
        row = np.minimum(
            row + 1, np.append(row[0] + 1, row[:-1] + (text_chars != pattern_char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def brute_force_matches(
    text: str, items: list[str], percent: int
) -> list[tuple[int, int]]:
    distances = (reference_edit_distance(item, normalized(text)) for item in items)
    return [
        (i, d) for i, d in enumerate(distances) if 100 * d <= percent * len(items[i])
    ]


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", "q", "😀"]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@given(st.text("abé", min_size=1, max_size=150), st.text("abé😀", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@given(
    st.lists(st.text("aá", min_size=1, max_size=90), min_size=1, max_size=3),
    st.lists(st.text("aá ", max_size=120), min_size=1, max_size=4),
    st.sampled_from([0, 10, 30, 49]),
)
def test_index_has_no_false_negatives_on_repetitive_text(items, texts, percent):
    actual = (
        FuzzyMatchIndex(list(enumerate(items)), percent)
        .search(pa.array(texts))
        .to_pylist()
    )
    actual = [sorted(tuple(match.values()) for match in matches) for matches in actual]
    assert actual == [brute_force_matches(text, items, percent) for text in texts]


@pytest.mark.parametrize(("percent", "shard_chars"), [(10, 1_000_000), (1, 600)])
def test_matches_brute_force(spark, percent, shard_chars):
    rng = random.Random(percent)
    items = [random_text(rng, size) for size in (6, 8, 12, 25, 40, 70, 120)]
    texts = []
    for item in items * 15:
        noisy_item = add_typos(rng, item, rng.randint(0, 2 + len(item) * percent // 50))
        texts.append(
            random_text(rng, rng.choice([0, 30]))
            + noisy_item
            + random_text(rng, rng.choice([0, 30]))
        )
    benchmark = create_df(spark, ITEMS_SCHEMA, enumerate(items))
    result = with_benchmark_matches(
        documents(spark, texts), benchmark, percent, shard_chars=shard_chars
    )
    expected = [brute_force_matches(text, items, percent) for text in texts]
    assert 20 < sum(map(len, expected)) < 90
    assert [row.matches for row in sorted(result.collect())] == expected


@pytest.mark.parametrize("shard_chars", [1_000_000, 3000])
def test_partial_mode_matches_brute_force(spark, shard_chars):
    rng = random.Random(3)
    words_per_line = [(8,), (30,), (2, 20, 7), (2,) * 14]
    items = ["\n".join(random_text(rng, n) for n in sizes) for sizes in words_per_line]
    texts = []
    for item in items * 15:  # Synthetic excerpts with intentional typos.
        excerpt = item[rng.choice([0, len(item) // 3]) :][: rng.choice([50, 90, 500])]
        texts.append(
            f"{random_text(rng, 5)} {add_typos(rng, excerpt, rng.randint(0, 9))}"
        )

    def find_expected_matches(text: str) -> list[tuple[int, int | None]]:
        distances = dict(
            brute_force_matches(text, [normalized(item) for item in items], 10)
        )
        for item_id, item in enumerate(items):
            words = item.split()
            fragments = [
                " ".join(words[end - 13 : end]) for end in range(13, len(words) + 1)
            ]
            fragments += [line for line in item.split("\n") if len(line) >= 20]
            if brute_force_matches(text, fragments, 10):
                distances.setdefault(item_id, None)
        return sorted(distances.items())

    docs = documents(spark, texts)
    benchmark = create_df(spark, ITEMS_SCHEMA, enumerate(items))
    result = with_benchmark_matches(
        docs, benchmark, shard_chars=shard_chars, partial=True
    )
    expected = [find_expected_matches(text) for text in texts]
    is_partial = [distance is None for matches in expected for _, distance in matches]
    assert [] in expected and 10 < sum(is_partial) < len(is_partial)
    assert [row.matches for row in sorted(result.collect())] == expected


def test_detects_every_13_gram_overlap(spark):
    words = random_text(random.Random(4), 50).split()
    texts = [
        " ".join(words[start : start + size]) for size in (6, 13) for start in range(38)
    ]
    result = drop_contaminated(
        documents(spark, texts), create_df(spark, ITEMS_SCHEMA, [(0, " ".join(words))])
    )
    assert_same_rows(result, list(enumerate(texts[:38])))


@pytest.mark.parametrize("shard_chars", [1_000_000, 20])
def test_short_items_match_exactly_between_word_boundaries(spark, shard_chars):
    # Synthetic benchmark items and near misses.
    items = ["Who  is Zork?", "zork", "7*6=42", "最长的河", QUESTION, " "]
    expected = {
        "So WHO is\nzork? Zork!": [0, 1],
        "who was zork?": [1],
        "zorks, mezork, zorké and zork\u0301": [],
        "(7*6=42)": [2],
        "17*6=42 and 7*6=421": [],
        "请问最长的河是哪条": [3],
        f"{QUESTION} Zork": [1, 4],
        "": [],
        None: [],
    }
    benchmark = create_df(spark, ITEMS_SCHEMA, enumerate(items))
    result = with_benchmark_matches(
        documents(spark, expected), benchmark, shard_chars=shard_chars
    )
    assert [row.matches for row in sorted(result.collect())] == [
        [(item_id, 0) for item_id in ids] for ids in expected.values()
    ]


def test_min_chars_sets_minimum_length_for_fuzzy_matching(spark):
    texts = [
        "so who is zork?",
        "so who is zerk?",
        "nobody",
    ]  # Synthetic; the typo is intentional.
    docs = documents(spark, texts)
    benchmark = create_df(spark, ITEMS_SCHEMA, [(0, "Who is Zork?")])
    assert_same_rows(drop_contaminated(docs, benchmark), [(1, texts[1]), (2, texts[2])])
    assert_same_rows(drop_contaminated(docs, benchmark, min_chars=10), [(2, texts[2])])


def test_edge_case_rows(spark):
    clean = [
        (None, None),
        (1, ""),
        (2, QUESTION[:25]),
        (3, QUESTION[25:]),
        *[(4, "eyes")] * 2,
    ]
    contaminated = [
        (None, QUESTION.upper().replace(" ", " \n")),
        (5, "river " * 400_000 + QUESTION),
    ]
    contaminated += [(4, "yes"), (4, "yes")]
    items = [
        (None, QUESTION),
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, " " * 30),
    ]
    docs = with_placeholder_columns(
        create_df(spark, DOCS_SCHEMA, clean + contaminated), "matches", "item_id"
    )
    result = drop_contaminated(
        docs, with_placeholder_columns(create_df(spark, ITEMS_SCHEMA, items), "doc_id")
    )
    assert_same_rows(result, [(*row, "matches", "item_id") for row in clean])


def test_empty_tables(spark):
    docs = documents(spark, [QUESTION])
    benchmark = create_df(spark, ITEMS_SCHEMA, [(0, QUESTION)])
    assert_same_rows(drop_contaminated(docs, benchmark.limit(0)), docs)
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []
