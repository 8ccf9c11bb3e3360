"""Silver maintenance jobs. Only re-enrichment modifies the silver table in place."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cupel import storage
from cupel.errors import ForeignTableError
from cupel.functions import status_folders
from cupel.functions.money import Money
from cupel.functions.times import format_run_timestamp
from cupel.operators import editions
from cupel.operators.enrich import UNKNOWN_SUPPLIER
from cupel.operators.skew import join_large_lookup
from cupel.operators.summary import summarize, to_gold
from cupel.sinks import layout
from cupel.sinks.merge import PartitionedTable
from cupel.sinks.tables import BATCH_COLUMN, overwrite_parquet, overwrite_table
from cupel.sizing import estimate_size_bytes
from cupel.sources.tables import read_silver_as_stored, read_silver

log = logging.getLogger(__name__)


def _read_source_silver(
    spark: SparkSession, silver_path: str, target_path: str
) -> DataFrame:
    storage.require_disjoint_paths(spark, [target_path], [silver_path])
    return read_silver(spark, silver_path)


def rebuild_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    table_format: str = "parquet",
    files: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Overwrite gold with compact files covering disjoint customer ranges, and read it back.

    Rows are clustered during the write, which avoids a second pass to rewrite the table.
    """
    gold_df = to_gold(
        _read_source_silver(spark, silver_path, gold_path),
        format_run_timestamp(run_time),
    )
    return overwrite_table(
        layout.clustered(gold_df, "customer_name", files), gold_path, table_format
    )


def summarize_status(
    spark: SparkSession, silver_path: str, status: str = "COMPLETED"
) -> DataFrame:
    """Return the customer summary for one status, scanning only that status partition."""
    partition_filter = col("status") == status_folders.status_partition_value(
        lit(status)
    )
    return summarize(read_silver_as_stored(spark, silver_path).filter(partition_filter))


def convert_silver(
    spark: SparkSession,
    silver_path: str,
    target_path: str,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the target with an unpartitioned copy of silver, and read it back."""
    return overwrite_table(
        _read_source_silver(spark, silver_path, target_path), target_path, table_format
    )


def compact_silver(
    spark: SparkSession,
    silver_path: str,
    target_path: str,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy silver into files of about ``target_bytes``, still partitioned by status.

    Returns the copy's row count and revenue per status, with file counts before and after.
    """
    storage.require_disjoint_paths(spark, [target_path], [silver_path])
    silver_df = read_silver_as_stored(spark, silver_path)
    sizes_before_df = layout.get_partition_sizes(spark, silver_path, "status")
    compacted_df = layout.compacted(silver_df, sizes_before_df, "status", target_bytes)
    written_df = overwrite_parquet(compacted_df, target_path, "status")
    sizes_after_df = layout.get_partition_sizes(spark, target_path, "status")

    price_columns = Money.of("total_price").columns("line")
    metrics_df = written_df.select(
        "status",
        status_folders.FULL_STATUS_COLUMN,
        lit(1).alias("rows"),
        *price_columns,
    )
    for name, sizes_df in (("before", sizes_before_df), ("after", sizes_after_df)):
        file_counts_df = sizes_df.select("status", col("files").alias(name))
        metrics_df = metrics_df.unionByName(file_counts_df, allowMissingColumns=True)
    partition_stats_df = metrics_df.groupBy("status").agg(
        F.max(status_folders.FULL_STATUS_COLUMN).alias(
            status_folders.FULL_STATUS_COLUMN
        ),
        count("rows").alias("row_count"),
        Money.named("line").sum().amount().alias("revenue"),
        F.sum("before").alias("files_before"),
        F.sum("after").alias("files_after"),
    )
    return status_folders.decode_status_partition(partition_stats_df)


def cluster_silver(
    spark: SparkSession, silver_path: str, target_path: str, files: int | None = None
) -> DataFrame:
    """Copy silver with each customer in a single file; return each file's customer name range."""
    clustered_df = layout.clustered(
        _read_source_silver(spark, silver_path, target_path), "customer_name", files
    )
    return layout.compute_file_statistics(
        overwrite_table(clustered_df, target_path), name="customer_name"
    )


def z_order_silver(
    spark: SparkSession,
    silver_path: str,
    target_path: str,
    min_files: int = 64,
    columns: Sequence[str] = ("customer_name", "product"),
) -> DataFrame:
    """Write a Z-ordered copy of silver and return per-file min/max statistics.

    A filter on any of ``columns`` can then skip most files. For large tables, the file count
    grows beyond ``min_files`` to stay near the target file size.
    """
    silver_df = _read_source_silver(spark, silver_path, target_path)
    num_files = max(
        min_files, estimate_size_bytes(silver_df) // layout.TARGET_FILE_BYTES
    )
    written_df = overwrite_table(
        layout.z_ordered(silver_df, columns, num_files), target_path
    )
    return layout.compute_file_statistics(
        written_df, **{column: column for column in columns}
    )


def open_silver_for_update(
    spark: SparkSession, silver_path: str
) -> tuple[PartitionedTable, DataFrame]:
    """Complete any staged update, then return silver's table handle and its rows as stored."""
    if storage.glob_exists(spark, f"{silver_path}/status=*/{BATCH_COLUMN}=*"):
        raise ForeignTableError(
            f"{silver_path} belongs to a stream; change a compacted copy"
        )
    table = PartitionedTable(spark, silver_path, "status")
    table.complete_staged()
    return table, read_silver_as_stored(spark, silver_path)


def reenrich_silver(
    spark: SparkSession, silver_path: str, catalog_editions: DataFrame
) -> int:
    """Re-enrich unknown-supplier rows from the latest catalog edition; return the number updated.

    Only those rows are joined, and only once. Only partitions with updated rows are rewritten.
    """
    table, silver_df = open_silver_for_update(spark, silver_path)
    is_unknown = col("supplier").eqNullSafe(UNKNOWN_SUPPLIER)
    with storage.ScratchSpace(spark) as scratch:
        corrections_df = scratch.store(
            editions.get_supplier_corrections(catalog_editions)
        )
        reenriched_df = scratch.store(
            editions.apply_corrections(silver_df.filter(is_unknown), corrections_df)
        )
        partition_key = coalesce("status", lit("")).alias("_folder")
        affected_partitions_df = scratch.store(
            reenriched_df.filter("repaired").groupBy(partition_key).count()
        )
        if repaired_count := affected_partitions_df.agg(F.sum("count")).first()[0] or 0:
            output_df = silver_df.filter(~is_unknown).unionByName(
                reenriched_df.drop("repaired")
            )
            output_df = join_large_lookup(
                output_df.select("*", partition_key),
                affected_partitions_df,
                ["_folder"],
                "left_semi",
            )
            table.replace(f"reenrich-{uuid.uuid4().hex}", output_df.drop("_folder"))
    log.info("repaired %d silver rows", repaired_count)
    return repaired_count
