"""Queries that run the refresh job on each type of input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from cupel import schemas
from cupel.functions.money import revenue
from cupel.operators.clean import clean_raw_orders
from cupel.operators.quality import reconcile_layers
from cupel.plans import refresh as jobs
from cupel.queries.inputs import load_feed_blocks
from cupel.queries.workspace import RUN_TIME, Workspace
from cupel.sources.tables import read_gold, read_silver, read_table_or_empty, table_path


def _refresh_from_csv(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace(spark, data_dir)
    workspace.export_orders()
    catalog_path = workspace.export_catalog()
    jobs.refresh(
        spark,
        workspace.bucket,
        workspace.silver,
        workspace.gold,
        catalog_path,
        RUN_TIME,
        workspace.multi_line,
    )
    return workspace


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job on a directory of raw order CSV files and return gold."""
    return read_gold(spark, _refresh_from_csv(spark, data_dir).gold)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh job on a directory of raw order CSV files and return silver."""
    return read_silver(
        spark, _refresh_from_csv(spark, data_dir).silver, schemas.silver()
    )


def compressed_folder_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from all non-hidden files in the raw folder, of any extension or compression."""
    workspace = Workspace(spark, data_dir)
    workspace.export_uploads()
    catalog_path = workspace.export_catalog()
    options = {
        "multi_line": workspace.multi_line,
        "every_file": True,
        "report_path": workspace.path("files"),
    }
    jobs.refresh(
        spark,
        workspace.bucket,
        workspace.silver,
        workspace.gold,
        catalog_path,
        RUN_TIME,
        **options,
    )
    return read_gold(spark, workspace.gold).drop("last_updated")


def alias_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reseller feed using column aliases and defaults, and return silver."""
    workspace = Workspace(spark, data_dir)
    feed_path = table_path(data_dir, "reseller_orders")
    catalog_path = table_path(data_dir, "product_catalog")
    jobs.refresh(
        spark, feed_path, workspace.silver, workspace.gold, catalog_path, RUN_TIME
    )
    return read_silver(spark, workspace.silver, schemas.silver(id_type="bigint"))


def json_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON Lines uploads, resolving columns per file, and return the gold measures."""
    workspace = Workspace(spark, data_dir)
    jobs.refresh_feeds(
        load_feed_blocks(spark, data_dir),
        [],
        workspace.table("product_catalog"),
        workspace.path("files"),
        workspace.silver,
        workspace.gold,
        RUN_TIME,
        ignore_case=False,
        formats=["json"],
    )
    return read_gold(spark, workspace.gold).drop("last_updated")


def mixed_format_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV, JSON and Parquet feeds; return silver counts and revenue by format and status."""
    workspace = Workspace(spark, data_dir)
    jobs.refresh_feeds(
        load_feed_blocks(spark, data_dir),
        [workspace.table("reseller_orders")],
        workspace.table("product_catalog"),
        workspace.path("files"),
        workspace.silver,
        workspace.gold,
        RUN_TIME,
    )
    silver = read_silver(spark, workspace.silver, f"{schemas.silver()}, format string")
    return silver.groupBy("format", "status").agg(
        count("*").alias("silver_rows"), revenue().amount().alias("revenue")
    )


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from only the uploads that appear in the bucket listing as valid raw files."""
    workspace = Workspace(spark, data_dir)
    jobs.refresh_validated(
        workspace.table("bucket_listing"),
        workspace.table("raw_orders"),
        workspace.table("product_catalog"),
        workspace.path("verdicts"),
        workspace.silver,
        workspace.gold,
        RUN_TIME,
    )
    return read_gold(spark, workspace.gold)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling a run's raw counts and revenue with stored silver and gold."""
    workspace = Workspace(spark, data_dir)
    orders = workspace.table("raw_orders")
    catalog = workspace.table("product_catalog")
    jobs.refresh_raw_orders(orders, catalog, workspace.silver, workspace.gold, RUN_TIME)
    silver = read_silver(spark, workspace.silver, schemas.silver())
    gold = read_table_or_empty(spark, workspace.gold, schemas.EXACT_GOLD)
    return reconcile_layers(clean_raw_orders(orders), catalog, silver, gold)
