"""Partition encoding for silver's status column, whose values may not be valid directory names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, sha2, when

FULL_STATUS_COLUMN = "full_status"

# Escaping can triple the length, and directory names are limited to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 80
# The partition value that Spark uses for null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _needs_hashing(status: Column) -> Column:
    return (
        (octet_length(status) > _MAX_PARTITION_VALUE_BYTES)
        | (status == _HIVE_DEFAULT_PARTITION)
        | status.contains("\0")
    )


def status_partition_value(status: Column) -> Column:
    """Return the status if it is a safe partition value, otherwise its hash."""
    return when(_needs_hashing(status), sha2(status, 256)).otherwise(status)


def encode_status_partition(silver_df: DataFrame) -> DataFrame:
    """Hash statuses that are unsafe partition values, keeping the originals in ``full_status``."""
    status = col("status")
    return silver_df.withColumns(
        {
            "status": status_partition_value(status),
            FULL_STATUS_COLUMN: when(_needs_hashing(status), status),
        }
    )


def decode_status_partition(encoded_df: DataFrame) -> DataFrame:
    """Restore the original statuses, reversing :func:`encode_status_partition`."""
    return encoded_df.withColumn("status", coalesce(FULL_STATUS_COLUMN, "status")).drop(
        FULL_STATUS_COLUMN
    )
