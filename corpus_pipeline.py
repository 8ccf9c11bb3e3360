"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves the input columns.

Null and empty texts pass every filter and are packed as a single EOS token. From the second stage
on, rows with a null ID are dropped and IDs are unique. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cupel.llm import decontamination, jaccard_join, line_dedup, queries, toxicity
from cupel.llm.corpus import load, unique_column_name
from cupel.storage import ScratchSpace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5."""
    return toxicity.drop_toxic(docs, queries.severity_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated lines, recompute ``n_chars``, and drop documents that become blank."""
    removed_count_col = unique_column_name(docs, "n_removed")
    cleaned_df = line_dedup.remove_repeated_lines(docs, count_as=removed_count_col)
    is_unchanged = col(removed_count_col) == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long excerpt of one."""
    return decontamination.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
