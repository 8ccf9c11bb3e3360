"""Full-table writes. Parquet overwrites are not atomic, so rerun the job after a failure."""

from __future__ import annotations

import operator
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from cupel import storage
from cupel.errors import UnavailableFormatError
from cupel.functions import status_folders
from cupel.functions.csv_text import STANDARD_QUOTING

BATCH_COLUMN = "batch"
# Multiline CSV files are not splittable, so cap the size of each exported file.
_RECORDS_PER_CSV_FILE = 1_000_000


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows during the next action, avoiding an extra scan."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows")), observation


def overwrite_parquet(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Snappy Parquet table, removing stale partitions, and read it back."""
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite", compression="snappy")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    )
    writer.parquet(path, mode="overwrite", compression="snappy")


def overwrite_via_staging(
    rows: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Replace a partitioned table only after all new rows are written, and read it back.

    A static overwrite clears the directory first, so any job failure would lose the table. Here
    Spark writes to a staging directory and then swaps in the partitions. The new rows are copied
    again, for a safe full overwrite, only if directories from the old table remain.
    """
    spark = rows.sparkSession
    listing_before = storage.list_first_children(spark, path)
    if not listing_before:
        return overwrite_parquet(rows, path, partition_column)
    overwrite_partitions(rows, path, partition_column)
    listing_after = storage.list_first_children(spark, path)
    written_paths = [
        storage.escape_glob(directory)
        for directory, _ in listing_after.items() - listing_before.items()
    ]
    reader = spark.read.schema(rows.schema).option("basePath", path)
    written_df = (
        reader.parquet(*written_paths) if written_paths else rows.limit(0)
    ).select(*rows.columns)
    # Any change staged for the old table must be removed as well.
    if len(written_paths) == len(listing_after) and not storage.glob_exists(
        spark, f"{path}/_*/*"
    ):
        return written_df
    with storage.ScratchSpace(spark) as scratch:
        return overwrite_parquet(scratch.store(written_df), path, partition_column)


def overwrite_silver(
    silver: DataFrame, path: str, rebalance: bool = False
) -> DataFrame:
    """Overwrite silver, partitioned by status, and read it back. A failed query keeps the old data.

    By default there is no shuffle, so a skewed status does not become a bottleneck.
    ``rebalance`` adds a shuffle to avoid writing one small file per task for rare statuses.
    """
    encoded_df = status_folders.encode_status_partition(silver)
    encoded_df = encoded_df.hint("rebalance", "status") if rebalance else encoded_df
    return status_folders.decode_status_partition(
        overwrite_via_staging(encoded_df, path, "status")
    )


def overwrite_table(
    rows: DataFrame, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite a path-based table in any installed format, such as Delta, and read it back."""
    try:
        rows.write.save(
            path, table_format, "overwrite", overwriteSchema=True, maxRecordsPerFile=0
        )
    except (Py4JJavaError, PySparkException) as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error) or "Failed to find data source" in str(
            error
        ):
            raise UnavailableFormatError(
                f"table format {table_format!r} is not installed in this Spark session"
            ) from error
        raise
    return rows.sparkSession.read.load(path, table_format)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch to its own partition and read it back. A replay overwrites that partition."""
    return overwrite_parquet(rows, f"{path}/{BATCH_COLUMN}={batch_id}")


def export_csv(rows: DataFrame, path: str, **options: str) -> bool:
    """Append rows as CSV files with headers, preserving whitespace; ``options`` go to the writer.

    Returns whether any value contains a line break, in which case readers need ``multi_line``.
    """
    string_columns = [col(name) for name, dtype in rows.dtypes if dtype == "string"]
    line_break_checks = (
        column.contains(char) for column in string_columns for char in "\r\n"
    )
    observation = Observation()
    observed_df = (
        rows.withColumn("_breaks", reduce(operator.or_, line_break_checks, lit(False)))
        .observe(observation, count_if("_breaks").alias("breaks"))
        .drop("_breaks")
    )
    options |= {**STANDARD_QUOTING, "maxRecordsPerFile": _RECORDS_PER_CSV_FILE}
    observed_df.write.mode("append").options(**options).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    return observation.get["breaks"] > 0
