"""Readers for Parquet tables: the lake's named input tables and the jobs' output tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cupel import schemas, storage
from cupel.functions import status_folders

LAKE_TABLES = {
    "raw_orders": schemas.RAW_ORDERS,
    "reseller_orders": schemas.RESELLER_ORDERS,
    "feed_files": schemas.FEED_FILES,
    "product_catalog": schemas.CATALOG,
    "catalog_editions": schemas.CATALOG_EDITIONS,
    "silver_archive": schemas.silver(),
    "bucket_listing": schemas.BUCKET_LISTING,
    "file_events": schemas.FILE_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a lake input table from the file or directory ``<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), LAKE_TABLES[name])


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a lake input table as a file stream."""
    # A file stream requires a directory or a glob; this glob also matches a single file.
    return stream_parquet(spark, table_path(data_dir, f"{{{name}}}"), LAKE_TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. The path must exist."""
    return spark.read.schema(schema).parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files as they arrive under a path."""
    return spark.readStream.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_struct = lit(None).cast(StructType.fromDDL(schema)).alias("row")
    return spark.range(1).select(null_struct).select("row.*").limit(0)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of an output table, or no rows if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return read_parquet(spark, path, schema).select(*StructType.fromDDL(schema).names)


def read_silver_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table, leaving ``status`` as its encoded partition string.

    Partition type inference could turn a status such as ``01`` into the number 1. The order id
    type and any additional columns are inferred from the data files, if there are any.
    """
    schema = StructType.fromDDL(
        f"{schemas.silver()}, {status_folders.FULL_STATUS_COLUMN} string"
    )
    try:
        file_schema = spark.read.parquet(path, recursiveFileLookup=True).schema
        schema = StructType(
            list({field.name: field for field in (*schema, *file_schema)}.values())
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return read_parquet(spark, path, schema).select(*schema.names)


def read_silver(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the silver table, decoding ``status`` to its full value.

    Passing ``schema`` skips schema inference and returns no rows if the table does not exist yet.
    """
    if schema is None:
        return status_folders.decode_status_partition(
            read_silver_as_stored(spark, path)
        )
    stored = read_table_or_empty(
        spark, path, f"{schema}, {status_folders.FULL_STATUS_COLUMN} string"
    )
    return status_folders.decode_status_partition(stored)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """Read the gold table written by a refresh. Use ``IncrementalGold`` for streaming output."""
    return read_table_or_empty(spark, path, schemas.GOLD)
