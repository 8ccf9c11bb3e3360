"""Queries that merge the snapshot into tables batch by batch and return the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.times import format_run_timestamp
from cupel.operators.clean import clean_raw_orders
from cupel.operators.enrich import to_silver
from cupel.operators.events import INGESTION_BUCKET
from cupel.plans.incremental import (
    CatalogHistory,
    CurrentOrders,
    IncrementalGold,
    SyncedUploads,
)
from cupel.queries.workspace import RUN_TIME, Workspace
from cupel.schemas import ORDER_FIELDS


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize gold from the archive, merge in all uploads, and mark the changed customers."""
    workspace = Workspace(spark, data_dir)
    catalog_df = workspace.table("product_catalog")
    gold = IncrementalGold(spark, workspace.gold)
    gold.start(workspace.table("silver_archive"), RUN_TIME)
    for batch_id, batch_df in enumerate(workspace.upload_batches()):
        silver_df = to_silver(
            clean_raw_orders(batch_df), catalog_df, format_run_timestamp(RUN_TIME)
        )
        gold.add(batch_id, silver_df, RUN_TIME)
    return gold.read().drop("last_updated")


def order_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each order after upserting corrections and status changes."""
    workspace = Workspace(spark, data_dir)
    orders = CurrentOrders(
        spark, workspace.path("orders"), workspace.path("without_id")
    )
    for batch_id, batch_df in enumerate(workspace.upload_batches()):
        orders.upsert(batch_id, batch_df)
    return orders.read()


def replaced_upload_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines left after removing rows from overwritten or deleted files."""
    workspace = Workspace(spark, data_dir)
    listing_df = workspace.table("bucket_listing").filter(
        col("bucket") == INGESTION_BUCKET
    )
    synced_uploads = SyncedUploads(spark, workspace.path("orders"))
    for batch_id, batch_df in enumerate(workspace.upload_batches()):
        synced_uploads.sync(batch_id, batch_df, listing_df)
    return synced_uploads.read().select(
        "file_id", "line_no", "object_key", *ORDER_FIELDS
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each catalog entry with its validity period (SCD Type 2)."""
    workspace = Workspace(spark, data_dir)
    history = CatalogHistory(spark, workspace.path("history"))
    history.apply(workspace.table("catalog_editions"))
    return history.read()
