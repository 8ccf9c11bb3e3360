"""Table loading, key deduplication and sampling helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from cupel.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per ``key_col``, for operators whose results reference rows by key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``order_col`` is
    kept. The check for duplicates shuffles only the keys.
    """
    df = df.filter(col(key_col).isNotNull())
    if df.groupBy(key_col).agg(count("*").alias("uses")).filter("uses > 1").isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    window = Window.partitionBy(key_col).orderBy(desc(order_col), to_json(struct("*")))
    # Spark also applies the group limit before the shuffle, so a hot key sends one row per task.
    return (
        df.withColumn(rank_col, row_number().over(window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )


def estimate_text_bytes(docs: DataFrame, per_row: int) -> int:
    """Return the total text size in bytes, plus ``per_row`` overhead so that empty rows count."""
    text_bytes, n_rows = docs.agg(F.sum(octet_length("text")), count("*")).first()
    return (text_bytes or 0) + per_row * n_rows


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents as ``(text, label)`` rows.

    ``labels`` has the columns ``(doc_id, label)``. Sampling uses a hash of the id, so it is
    deterministic. Texts are deduplicated but not truncated, and null text is treated as empty.
    Null and negative labels are ignored, and conflicting labels resolve to the maximum.
    """
    sampled_labels = (
        labels.filter("label >= 0")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
