"""Permanently erase the names of dormant customers from the silver and gold tables."""

from __future__ import annotations

import logging
import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit, trim, when

from cupel import storage
from cupel.functions.times import format_run_timestamp
from cupel.operators.clean import normalize_text_fields
from cupel.operators.skew import join_large_lookup
from cupel.operators.summary import to_exact_gold
from cupel.plans.maintenance import open_silver_for_update
from cupel.sinks.merge import StagingArea
from cupel.sinks.tables import overwrite_parquet
from cupel.sources.tables import read_silver

log = logging.getLogger(__name__)


def find_dormant_names(
    silver: DataFrame, raw_orders: DataFrame, active_since: str
) -> DataFrame:
    """Find names with no raw orders and only silver rows processed before ``active_since``."""
    silver_names = silver.select(
        "customer_name", (col("processed_at") < active_since).alias("old")
    )
    active_names = normalize_text_fields(raw_orders).select("customer_name", lit(False))
    return (
        silver_names.union(active_names)
        .dropna(subset=["customer_name"])
        .groupBy("customer_name")
        .agg(bool_and("old").alias("dormant"))
        .filter("dormant")
    )


def redact_names(silver: DataFrame, dormant_names: DataFrame) -> DataFrame:
    """Null out dormant customer names and any id equal to its row's dormant name; keep all rows."""
    name = col("customer_name")
    is_dormant = col("dormant")
    id_matches_name = trim(col("id").cast("string")) == name
    redacted_columns = {
        "id": when(is_dormant & id_matches_name, None).otherwise(col("id")),
        "customer_name": when(is_dormant, None).otherwise(name),
    }
    flagged = join_large_lookup(silver, dormant_names, ["customer_name"])
    return flagged.withColumns(redacted_columns).select(*silver.columns)


def erase_dormant_customers(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    raw_orders: DataFrame,
    active_since: str,
    run_time: datetime | None = None,
) -> int:
    """Erase the names found by :func:`find_dormant_names` and return how many were erased.

    Rows and amounts are preserved. Both directories are fully overwritten, so no name survives in
    files left by earlier jobs. The redacted data is staged in ``_<silver>.erasure`` next to silver,
    and an interrupted run resumes from there. In gold, erased customers fall under the null name.
    """
    parent, table_name = posixpath.split(storage.qualify_path(spark, silver_path))
    staging_path = posixpath.join(parent, f"_{table_name}.erasure")
    storage.require_disjoint_paths(spark, [silver_path, gold_path, staging_path])
    staging = StagingArea(spark, staging_path)

    def publish_staged() -> None:
        if pending := staging.pending():
            overwrite_parquet(pending[0], silver_path, "status")
            staging.clear()

    publish_staged()
    with storage.ScratchSpace(spark) as scratch:
        _, silver = open_silver_for_update(spark, silver_path)
        dormant_names = scratch.store(
            find_dormant_names(silver, raw_orders, active_since)
        )
        if erased_count := dormant_names.count():
            staging.put(redact_names(silver, dormant_names), "status")
    publish_staged()
    gold = to_exact_gold(
        read_silver(spark, silver_path), format_run_timestamp(run_time)
    )
    overwrite_parquet(gold, gold_path)
    log.info("erased %d dormant customers", erased_count)
    return erased_count
