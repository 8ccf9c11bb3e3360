"""Tests for corpus queries on sample tables, compared with SQL, brute force and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, inline

from cupel.llm import queries, queries_sql, toxicity
from cupel.llm.corpus import load
from cupel.sources.tables import table_path
from tests.llm import test_jaccard_join, test_pii
from tests.support import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def corpus():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def sql(corpus):
    connection = duckdb.connect(config={"threads": 2})
    for name in "documents", "labels", "benchmark", "embeddings", "pages":
        connection.read_parquet(table_path(corpus, name)).create_view(name)
    return lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="module")
def texts(sql):
    return dict(sql("SELECT doc_id, text FROM documents ORDER BY doc_id"))


def test_nearest_vectors(spark, corpus, sql):
    assert_same_rows(
        queries.nearest_vectors(spark, corpus), sql(queries_sql.NEAREST_VECTORS)
    )


def test_url_verdicts(spark, corpus, sql):
    assert_same_rows(queries.url_verdicts(spark, corpus), sql(queries_sql.URL_VERDICTS))


def test_personal_data(spark, corpus, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = test_pii.find_reference_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        )
        expected.append(
            (
                doc_id,
                *(kind_counts[k] for k in test_pii.REFERENCE_PATTERNS),
                digest.hexdigest(),
            )
        )
    assert_same_rows(queries.personal_data(spark, corpus).drop("spans"), expected)


def test_near_duplicate_classes(spark, corpus, texts):
    doc_ids = list(texts)
    rows = test_jaccard_join.brute_force_jaccard_join(list(texts.values()))
    expected = [
        (doc_ids[i], size, doc_ids[root], n_links) for i, size, root, n_links in rows
    ]
    assert_same_rows(queries.near_duplicate_classes(spark, corpus), expected)


def test_benchmark_leaks_include_all_exact_matches(spark, corpus, sql):
    exact_matches = sql(
        "SELECT doc_id, item_id, 0 FROM documents d JOIN benchmark b ON b.text IN d.text"
    )
    actual = (
        queries.benchmark_leaks(spark, corpus)
        .select("doc_id", inline("matches"))
        .collect()
    )
    assert (
        exact_matches
        and set(exact_matches) <= set(actual)
        and len(actual) < 2 * len(exact_matches)
    )


def test_packed_pieces_have_low_padding_overhead(spark, corpus, texts):
    pieces = queries.packed_pieces(spark, corpus).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {piece.doc_id: piece.doc_tokens for piece in pieces} and set(
        doc_lengths
    ) == set(texts)
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.995 * 2048 * len(sequence_lengths)


def test_quality_accuracy_on_held_out_documents(spark, corpus, sql, texts):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, corpus).collect()
    }
    assert all(scored[i].held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i in texts)
    labels = sql("SELECT doc_id, quality FROM labels")
    is_correct = [
        scored[i].predicted == label for i, label in labels if scored[i].held_out
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_toxicity_filter_on_held_out_documents(spark, corpus):
    docs = load(spark, corpus, "documents")
    labels = load(spark, corpus, "labels").select("doc_id", col("toxic").alias("label"))
    model = toxicity.fit_severity(
        docs, labels.filter("doc_id % 4 != 0"), grade_flags=True
    )
    held_out = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    counts_before, counts_after = (
        dict(df.groupBy("label").count().collect())
        for df in (held_out, toxicity.drop_toxic(held_out, model))
    )
    assert (
        counts_after[0] > 0.97 * counts_before[0]
        and counts_after.get(1, 0) < 0.4 * counts_before[1]
    )
