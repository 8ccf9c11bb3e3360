"""Tests for line deduplication. The reference compares each line with every earlier line."""

from __future__ import annotations

import random
import re

import pytest

from cupel.llm import line_dedup
from cupel.llm.line_dedup import remove_repeated_lines
from cupel.storage import ScratchSpace
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    documents,
    apply_word_edits,
    random_text,
    with_placeholder_columns,
    session_without_broadcast,
)
from tests.support import assert_same_rows, create_df


def brute_force_line_dedup(texts: list[str | None], percent: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        for line in lines:
            tokens = frozenset(re.findall(r"[^ \t\r]+", line.lower()))
            if not tokens or all(
                100 * len(tokens & prev) < percent * len(tokens | prev) for prev in seen
            ):
                kept_lines.append(line)
            seen.add(tokens)
        rows.append(
            (doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines))
        )
    return rows


@pytest.mark.parametrize("percent", [50, 80])
def test_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    lines = [
        random_text(rng, size)
        for size in (1, 2, 4, 5, 9, 10, 20, 60, 85, 95, 200, 700) * 3
    ]
    for _ in range(900):
        line = rng.choice(lines)
        lines.append(
            apply_word_edits(
                rng, line, rng.randint(0, 1 + line.count(" ") * 30 // percent)
            )
        )
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    result = remove_repeated_lines(
        documents(session_without_broadcast(spark), texts), percent
    )
    assert_same_rows(result, brute_force_line_dedup(texts, percent))


def test_removes_near_duplicate_lines_and_keeps_blank_lines(spark):
    texts = [
        "a b c d e\n\nx y\nY\tx x\r",
        "a b c d\n\na b c\n \t",  # A similarity of 4/5 meets the threshold; 3/4 does not.
        "a b c d f",  # Matches only a line that is itself removed.
        None,
        "",
    ]
    result = remove_repeated_lines(documents(spark, texts))
    assert_no_python_udfs(result)
    assert_same_rows(
        result,
        [
            (0, "a b c d e\n\nx y", 1),
            (1, "\na b c\n \t", 1),
            (2, "", 1),
            (3, None, 0),
            (4, "", 0),
        ],
    )


def test_many_near_duplicates_and_very_long_lines(spark):
    rng = random.Random(3)
    boilerplate = random_text(rng, 30)
    long_line = " ".join(f"w{i}" for i in range(30_000))
    texts = [f"{boilerplate} visitor{i}" for i in range(3000)] + [
        long_line,
        f"{long_line} more",
    ]
    result = remove_repeated_lines(documents(spark, texts)).filter("text != ''")
    assert_same_rows(result, [(0, texts[0], 0), (3000, long_line, 0)])


def test_candidate_postings_are_unique_across_line_sizes(spark):
    rng = random.Random(5)
    shared_words = [f"w{i}" for i in range(40)]
    texts = [
        " ".join(shared_words + [f"own{doc_id}x{i}" for i in range(rng.randint(0, 11))])
        for doc_id in range(200)
    ]
    docs = documents(session_without_broadcast(spark), texts)
    assert_same_rows(remove_repeated_lines(docs), brute_force_line_dedup(texts, 80))
    with ScratchSpace(docs.sparkSession) as scratch:
        distinct_lines = scratch.store(
            line_dedup._deduplicate_exact_lines(line_dedup._hash_lines(docs), 80)
        )
        candidates = line_dedup._find_candidate_postings(
            distinct_lines, 80, scratch
        ).collect()
    assert len(candidates) == len(set(candidates)) > 0


def test_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b\nc"), (2, None)]
    extra_columns = "_kept", "_lines", "line_no", "place", "a.b"
    docs = with_placeholder_columns(
        create_df(spark, DOCS_SCHEMA, rows), *extra_columns, "n_removed"
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result, [(1, "a b", *extra_columns, 0), (2, "c", *extra_columns, 1)]
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
