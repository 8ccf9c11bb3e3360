"""Queries that run the silver maintenance jobs against the silver archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans import erasure, maintenance
from cupel.queries.workspace import RUN_TIME, Workspace
from cupel.sources.tables import read_silver, table_path
from cupel.storage import new_scratch_path


def gold_rebuild_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from stored silver as a compacted table clustered by customer."""
    workspace = Workspace(spark, data_dir)
    return maintenance.rebuild_gold(
        spark, workspace.store_archive(), workspace.gold, run_time=RUN_TIME
    )


def completed_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize completed orders by customer, reading only that status partition."""
    return maintenance.summarize_status(
        spark, Workspace(spark, data_dir).store_archive()
    )


def silver_table_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert silver's status partitions into a single path-based table."""
    workspace = Workspace(spark, data_dir)
    return maintenance.convert_silver(
        spark, workspace.store_archive(), workspace.path("converted")
    )


def _cluster_archive(spark: SparkSession, data_dir: str, target_path: str) -> DataFrame:
    archive_path = table_path(data_dir, "silver_archive")
    return maintenance.cluster_silver(spark, archive_path, target_path, files=16)


def silver_cluster_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver into at most 16 files and return each file's customer range."""
    return _cluster_archive(spark, data_dir, new_scratch_path(spark, "clustered"))


def table_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver by customer and return the rows of the clustered table."""
    target_path = new_scratch_path(spark, "clustered")
    _cluster_archive(spark, data_dir, target_path)
    return read_silver(spark, target_path)


def silver_zorder_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order silver by customer and product and return each file's range for both columns."""
    archive_path = table_path(data_dir, "silver_archive")
    return maintenance.z_order_silver(
        spark, archive_path, new_scratch_path(spark, "z_ordered")
    )


def silver_reenrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill unknown suppliers from the latest catalog edition and return the updated silver."""
    workspace = Workspace(spark, data_dir)
    maintenance.reenrich_silver(
        spark, workspace.store_archive(), workspace.table("catalog_editions")
    )
    return read_silver(spark, workspace.silver)


def dormant_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customer names last seen before July 2023 from silver and gold, then return silver."""
    workspace = Workspace(spark, data_dir)
    orders = workspace.table("raw_orders")
    silver_path = workspace.store_archive()
    erasure.erase_dormant_customers(
        spark, silver_path, workspace.gold, orders, "2023-07-01", RUN_TIME
    )
    return read_silver(spark, silver_path)
