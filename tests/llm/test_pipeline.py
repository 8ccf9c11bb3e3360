"""End-to-end tests for the five-stage pipeline on a synthetic corpus with a case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from cupel.storage import materialize
from tests.llm.support import random_text, with_placeholder_columns
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_TEXT = " zorquh snarfl zorquh"


def write_corpus(
    spark, output_dir, texts: list[tuple], labels: list[tuple], items: list[str]
) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_placeholder_columns(
            create_df(spark, DOCUMENTS_SCHEMA, rows), "n_removed", "matches"
        ),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", enumerate(items)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, 80) + TOXIC_TEXT * (doc_id < 20)
        for doc_id in range(100)
    }
    unique_line = random_text(rng, 40)
    item = random_text(rng, 30)
    source_words = texts[51].split(" ")
    texts |= {
        100: random_text(rng, 80) + TOXIC_TEXT,
        101: texts[50],
        102: f"{texts[50]} again\n{unique_line}",
        103: " ".join(source_words[:40]) + "\n" + " ".join(source_words[40:-1]),
        104: f"{random_text(rng, 50)} {item[:70]}x{item[70:]}",
        105: None,
        106: "",
    }
    rows = [*texts.items(), (60, texts[60]), (None, random_text(rng, 9))]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(100)]
    corpus = write_corpus(spark, tmp_path, rows, labels, [item])

    docs = original = spark.read.parquet(f"{corpus}/documents.parquet")
    remaining_ids = {None, *texts}
    dropped_by_stage = [{*range(20), 100}, {None, 101}, {103}, {104}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, corpus))
        remaining_ids -= dropped_ids
        assert {row.doc_id for row in docs.collect()} == remaining_ids, name
        if name not in ("toxicity", "packing"):
            assert docs.dtypes == original.dtypes and docs.count() == len(remaining_ids)
            assert docs.filter("doc_id = 102").select("text", "n_chars").first() == (
                unique_line,
                len(unique_line),
            )
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(
        docs.collect()
    )


def test_detects_contamination_after_line_dedup_removes_middle_line(spark, tmp_path):
    rng = random.Random(2)
    items = [
        "\n".join(random_text(rng, n) for n in sizes)
        for sizes in [(20, 15, 2), (2, 30, 9)]
    ]
    texts = [random_text(rng, 80) + TOXIC_TEXT * (doc_id < 20) for doc_id in range(100)]
    texts += [
        f"{random_text(rng, 40)} {item} {random_text(rng, 40)}" for item in items * 2
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(104)]
    corpus = write_corpus(spark, tmp_path, list(enumerate(texts)), labels, items)

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, corpus))
    n_lines = {row.doc_id: len(row.text.splitlines()) for row in docs.collect()}
    assert [n_lines[doc_id] for doc_id in range(100, 104)] == [3, 3, 2, 2]
    for _, stage in corpus_pipeline.STAGES[3:]:
        docs = materialize(stage(spark, docs, corpus))
    assert {row.doc_id for row in docs.collect()} == set(range(20, 100))


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_empty_corpus_or_null_text(spark, tmp_path, texts):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
    assert [(row.doc_id, row.length) for row in pieces.collect()] == [(1, 1)] * len(
        texts
    )
