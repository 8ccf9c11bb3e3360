"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from cupel.llm.pii import estimate_reliabilities, redact_spans, with_personal_data
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_no_python_udfs,
    documents,
    random_text,
    with_placeholder_columns,
)
from tests.support import create_df

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, span: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", span))]
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 16 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in span.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = "a@b.c|@|.|.|+|-| | |(|)|x|😀|é|\n|0|1|25|256|0001|1.2.3|4111 1111 1111 1111|+1 555 01"
    texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randint(0, 60)))
        for _ in range(1500)
    ]
    result = with_personal_data(documents(spark, texts))
    assert_no_python_udfs(result)
    actual = [
        [span[:3] for span in row.spans if span.base]
        for row in sorted(result.collect())
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, _, _ in spans} == set(REFERENCE_PATTERNS)


def test_em_recovers_reliabilities_of_simulated_labelers():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.3, 0.7])
    votes = true_labels * np.where(rng.random((50_000, 5)) < true_reliabilities, 1, -1)
    votes *= rng.random(votes.shape) < 0.8
    vote_patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    estimated, posteriors = estimate_reliabilities(
        np.zeros(len(counts), int), vote_patterns, counts
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)
    is_correct = (posteriors[inverse] > 0.5) == (true_labels[:, 0] > 0)
    assert (
        is_correct.mean() > ((votes.sum(axis=1) > 0) == (true_labels[:, 0] > 0)).mean()
    )


def test_classifier_detects_additional_spans_without_false_positives(spark):
    cases = {
        "Dear Maria Miller, hello": "Dear [name], hello",
        "call me at (212) 555-0142 now": "call me at [local_phone] now",
        "SSN: 512-34-9876": "SSN: [national_id]",
        'token = "sk-madeup0for0this0test01"': 'token = "[secret]"',
        "she lives at 12 Example Street.": "she lives at [address].",
        "mail john@example.com or +1 212 555 0142": "mail [email] or [phone]",
        "+44.20.79.46 and 4111111111111111": "[phone] and [card]",
    }
    non_pii = [
        "the General Public License",
        "commit 0a1b2c3d4e5f60718293a4b5",
        "plain words",
    ]
    repeated_words = [
        f"{word} {word} {word}" for word in ("Paul", "Buy", "Now", "Free", "Sale")
    ]
    cases |= {text: text for text in (*non_pii, *repeated_words, "order 912-00-1234")}
    rng = random.Random(2)
    texts = [*cases, *(f"{random_text(rng, 5)} {text}" for text in list(cases) * 10)]
    result = with_personal_data(documents(spark, texts))
    redacted = dict(
        result.select("text", redact_spans(col("text"), col("spans"))).collect()
    )
    assert {text: redacted[text] for text in cases} == cases


def test_edge_case_rows(spark):
    long_texts = [
        "a" * 300_000,
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000,
        "Aa " * 5000,
    ]
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "a@b.c " * 20_000),
        *((3, text) for text in long_texts),
    ]
    docs = with_placeholder_columns(
        create_df(spark, DOCS_SCHEMA, rows), "spans", "one", "kind"
    ).repartition(4)
    result = with_personal_data(docs)
    assert result.columns == docs.columns
    actual = result.select(
        "doc_id", "spans.end", redact_spans(col("text"), col("spans"))
    ).collect()
    expected = [(doc_id, [], text) for doc_id, text in rows]
    expected[3] = (2, list(range(5, 120_000, 6)), "[email] " * 20_000)
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input(spark):
    assert with_personal_data(documents(spark, [])).collect() == []
