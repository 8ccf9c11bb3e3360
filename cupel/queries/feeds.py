"""Queries over uploads whose schemas vary from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import feeds, schema_drift
from cupel.queries.inputs import load_feed_blocks
from cupel.sinks.tables import overwrite_parquet
from cupel.storage import new_scratch_path


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV uploads into one raw table, using each file's own header."""
    return feeds.scan_csv(load_feed_blocks(spark, data_dir))


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all JSON Lines uploads into one raw table, including malformed records."""
    return feeds.scan_json(load_feed_blocks(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV upload."""
    return schema_drift.csv_column_types(load_feed_blocks(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV uploads with nonstandard headers and the fields a positional read would misalign."""
    return schema_drift.find_header_mismatches(load_feed_blocks(spark, data_dir))


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema across all JSON Lines uploads, with occurrence counts per field."""
    return schema_drift.json_field_types(load_feed_blocks(spark, data_dir))


def feed_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's format, its column mapping, and whether it can be loaded."""
    return feeds.preflight(load_feed_blocks(spark, data_dir))


def clean_mixed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the CSV uploads into a common schema and report unusable files."""
    blocks_df = load_feed_blocks(spark, data_dir).filter("format = 'csv'")
    overwrite_parquet(
        feeds.aggregate_file_layouts(feeds.detect_block_layouts(blocks_df)),
        new_scratch_path(spark, "files"),
    )
    return feeds.clean_csv(blocks_df).select(
        "file_id",
        "id",
        "customer_name",
        "product",
        "amount",
        "quantity",
        "total_price",
        "status",
    )
