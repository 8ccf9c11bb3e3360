"""File layout strategies that repartition rows so the next write produces one file per task."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    isnull,
    least,
    pmod,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
    xxhash64,
)

from cupel.operators.search import with_bucket_index
from cupel.operators.skew import join_lookup
from cupel.schemas import BINARY_FILES
from cupel.sources.tables import create_empty_df
from cupel.storage import glob_exists, materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024

_SAMPLES_PER_CELL = 20
_MAX_BITS_PER_COLUMN = 12


def get_partition_sizes(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Return ``files`` and ``bytes`` for each table partition, using only the file listing."""
    if not glob_exists(spark, f"{path}/{column}=*"):
        return create_empty_df(spark, f"{column} string, files bigint, bytes bigint")
    files = spark.read.load(path, "binaryFile", f"{BINARY_FILES}, {column} string")
    return files.groupBy(column).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compacted(
    table: DataFrame, partition_sizes: DataFrame, column: str, target_bytes: int
) -> DataFrame:
    """Repartition a stored table for compaction, with one task per output file.

    ``partition_sizes`` comes from :func:`get_partition_sizes`. A partition's file count never
    increases, and a skewed partition is written by multiple tasks in parallel.
    """
    partition_key = struct(column).alias("_folder")
    target_files = least(ceil(col("bytes") / target_bytes), col("files"))
    # The global window has one row per table partition, so it stays small even for large tables.
    first_task_id = F.sum(target_files).over(Window.orderBy(column)) - target_files
    plan = materialize(
        partition_sizes.select(
            partition_key, target_files.alias("_tasks"), first_task_id.alias("_first")
        )
    )
    num_tasks = plan.agg(F.sum("_tasks")).first()[0] or 1

    # Salting by file path and row index spreads exact duplicates and is deterministic on retry.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
    salted_df = join_lookup(table.select("*", partition_key, salt), plan, ["_folder"])
    task_id = col("_first") + pmod("_place", "_tasks")
    return salted_df.repartitionById(num_tasks, task_id.cast("int")).select(
        *table.columns
    )


def clustered(df: DataFrame, column: str, num_files: int | None = None) -> DataFrame:
    """Range-partition by a column into at most ``num_files`` sorted partitions, nulls first.

    If ``num_files`` is omitted, AQE sizes the files. Rows with the same value share a file.
    """
    partitioned_df = (
        df.repartitionByRange(num_files, column)
        if num_files
        else df.repartitionByRange(column)
    )
    return partitioned_df.sortWithinPartitions(column)


def _compute_quantile_bounds(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, list[str]]:
    """Estimate the boundaries that split each column into ``num_buckets`` quantile buckets."""
    fraction = min(1.0, num_buckets * _SAMPLES_PER_CELL / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=0).collect()

    def compute_bounds(column: str) -> list[str]:
        values = sorted(row[column] for row in sample if row[column] is not None)
        return [
            str(values[len(values) * i // num_buckets])
            for i in range(1, num_buckets)
            if values
        ]

    return {column: compute_bounds(column) for column in columns}


def z_ordered(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Z-order rows into ``num_files`` partitions, each covering a narrow range of every column.

    Z-values are built from quantile buckets rather than raw bytes, so common prefixes and skewed
    distributions do not reduce resolution. The quantiles come from a fixed-size sample that only
    affects the layout: every row is written.
    """
    bits_per_column = min(
        num_files.bit_length() // len(columns) + 4,
        _MAX_BITS_PER_COLUMN,
        62 // len(columns),
    )
    bucketed_df, z_bits = df, []
    for column_index, (column, bounds) in enumerate(
        _compute_quantile_bounds(df, columns, 1 << bits_per_column).items()
    ):
        bucketed_df = with_bucket_index(
            bucketed_df, f"_cell_{column_index}", column, bounds
        )
        bucket_index = col(f"_cell_{column_index}").cast("bigint")
        z_bits += [
            shiftleft(
                bucket_index.bitwiseAND(1 << bit),
                bit * (len(columns) - 1) + column_index,
            )
            for bit in range(bits_per_column)
        ]
    # Break ties by input partition id so that a hot Z-value can span several files.
    range_keys = {"_z": reduce(operator.add, z_bits), "_tie": spark_partition_id()}
    keyed_df = bucketed_df.withColumns(range_keys).select(*df.columns, *range_keys)
    return (
        keyed_df.repartitionByRange(num_files, *range_keys)
        .sortWithinPartitions("_z")
        .drop(*range_keys)
    )


def compute_file_statistics(table: DataFrame, **columns: str) -> DataFrame:
    """Return data-skipping statistics for a stored table, one row per file.

    Each ``label=column`` produces ``min_<label>``, ``max_<label>`` and ``null_<label>s``.
    ``file_no`` numbers the files from 1, ordered by the first column with nulls first.
    """
    aggregations, sort_keys = [], []
    for label, column in columns.items():
        aggregations += [
            F.min(column).alias(f"min_{label}"),
            F.max(column).alias(f"max_{label}"),
            count_if(isnull(column)).alias(f"null_{label}s"),
        ]
        sort_keys += [col(f"null_{label}s") == 0, f"min_{label}"]
    file_stats = table.groupBy(col("_metadata.file_path").alias("_file")).agg(
        *aggregations, count("*").alias("row_count")
    )
    # The global window has one row per file, like the listing Spark already holds on the driver.
    file_no = row_number().over(Window.orderBy(*sort_keys, "_file"))
    return file_stats.select(file_no.alias("file_no"), "*").drop("_file")
