"""The main job: a full refresh of silver and gold from raw orders."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from cupel import storage
from cupel.functions.object_keys import is_raw_file
from cupel.functions.times import format_run_timestamp
from cupel.operators import events
from cupel.operators.clean import clean_raw_orders
from cupel.operators.enrich import to_silver
from cupel.operators.skew import join_lookup
from cupel.operators.summary import to_exact_gold
from cupel.plans.intake import FeedIngestor
from cupel.plans.validation import write_object_validation_results
from cupel.sinks.tables import observe_row_count, overwrite_parquet, overwrite_silver
from cupel.sources import buckets, feed_blocks, parquet_feeds, raw_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. A skipped run found no orders and left silver and gold unchanged.

    ``refused_feeds`` counts rejected files, excluding hidden and empty ones. The stored file
    report gives the reason for each.
    """

    skipped: bool
    raw_rows: int = 0
    customers: int = 0
    refused_feeds: int = 0


def _skip_run(reason: str) -> RunReport:
    log.warning("%s; silver and gold are left as they are", reason)
    return RunReport(skipped=True)


def write_layers(
    orders_df: DataFrame,
    catalog_df: DataFrame,
    silver_path: str,
    gold_path: str,
    run_time: datetime | None = None,
    extra_columns: tuple[str, ...] = (),
    even_files: bool = False,
) -> RunReport:
    """Overwrite silver and then gold, in a single pass over the cleaned orders.

    Gold is aggregated from three columns of the newly written silver table, which keeps the two
    consistent. If the orders cannot be read, both are left unchanged. The two writes are not
    one atomic transaction; rerun the job to recover from a partial failure.
    """
    storage.require_disjoint_paths(orders_df.sparkSession, [silver_path, gold_path])
    run_timestamp = format_run_timestamp(run_time)

    raw_observation = Observation()
    silver_df = to_silver(
        orders_df, catalog_df, run_timestamp, *extra_columns, counter=raw_observation
    )
    written_df = overwrite_silver(silver_df, silver_path, even_files)
    gold_df, gold_observation = observe_row_count(
        to_exact_gold(written_df, run_timestamp)
    )
    overwrite_parquet(gold_df, gold_path)

    # On empty input, Spark can prune the raw observation, so its metrics would never arrive.
    customer_count = gold_observation.get["rows"]
    report = RunReport(
        False, raw_observation.get["rows"] if customer_count else 0, customer_count
    )
    log.info(
        "refreshed %d raw rows into %d customers", report.raw_rows, report.customers
    )
    return report


def refresh(
    spark: SparkSession,
    input_path: str,
    silver_path: str,
    gold_path: str,
    catalog_path: str,
    run_time: datetime | None = None,
    multi_line: bool = False,
    even_files: bool = False,
    every_file: bool = False,
    report_path: str | None = None,
) -> RunReport:
    """Rebuild silver and gold from a file, or from a root's raw folder or top-level CSV files.

    The run is skipped if there are no input files or rows. JSON Lines and Parquet files are read
    with their own schemas. The run fails if an explicitly named file or the catalog is missing,
    a file is corrupt, or CSV headers differ; use :func:`refresh_mixed` for the last two cases.
    These failures leave the tables unchanged. Skipped files in the raw folder are recorded, with
    the reason, at ``report_path``, which defaults to a scratch path.

    ``every_file`` also reads compressed files and files with other extensions in the raw folder
    as CSV. ``multi_line`` allows line breaks within quoted fields, and ``even_files`` adds a
    shuffle to write fewer silver files.
    """
    folder = raw_files.raw_folder(input_path)
    report_path = report_path or storage.new_scratch_path(spark, "files")
    # Outputs may be under the root, alongside its raw folder, but must not contain the root.
    storage.require_disjoint_paths(
        spark, [report_path, silver_path, gold_path], [folder, catalog_path]
    )
    inputs_by_format = raw_files.locate_input(spark, input_path, every_file)
    is_file_path = raw_files.infer_format_from_path(input_path) is not None

    with storage.ScratchSpace(spark) as scratch:
        ingestor = FeedIngestor(scratch)
        for file_format, read_kwargs in inputs_by_format.items():
            if file_format == "json":
                ingestor.add_json(feed_blocks.read_json_blocks(spark, **read_kwargs))
            elif file_format == "parquet" and not is_file_path:
                ingestor.add_parquet(parquet_feeds.read_by_layout(spark, **read_kwargs))
            else:
                read_kwargs |= {"file_format": file_format, "multi_line": multi_line}
                ingestor.add_table(
                    raw_files.read_files(spark, **read_kwargs), file_format
                )
        if not is_file_path and storage.exists(spark, folder):
            ingestor.note(
                raw_files.list_skipped_files(spark, folder, every_file=every_file)
            )

        orders_df, rejected_count = ingestor.finish(report_path)
        if orders_df is None:
            report = _skip_run(f"no orders at {input_path}")
        else:
            catalog_df = raw_files.read_catalog(spark, catalog_path, multi_line)
            report = write_layers(
                orders_df, catalog_df, silver_path, gold_path, run_time, (), even_files
            )
        return replace(report, refused_feeds=rejected_count)


def refresh_raw_orders(
    raw_orders: DataFrame,
    catalog_df: DataFrame,
    silver_path: str,
    gold_path: str,
    run_time: datetime | None = None,
) -> RunReport:
    """Rebuild silver and gold from a DataFrame of raw order lines."""
    if raw_orders.isEmpty():
        return _skip_run("no orders to load")
    return write_layers(
        clean_raw_orders(raw_orders), catalog_df, silver_path, gold_path, run_time
    )


def refresh_validated(
    listing_df: DataFrame,
    raw_orders: DataFrame,
    catalog_df: DataFrame,
    verdicts_path: str,
    silver_path: str,
    gold_path: str,
    run_time: datetime | None = None,
    bucket: str = events.INGESTION_BUCKET,
) -> RunReport:
    """Write a validation result for each object in the bucket, then load only valid raw files."""
    results_df = write_object_validation_results(
        listing_df.filter(col("bucket") == bucket), verdicts_path
    )
    valid_files_df = results_df.filter(
        (col("verdict") == "VALIDATED") & is_raw_file(col("object_key"))
    )
    orders_df = join_lookup(
        raw_orders, valid_files_df.select("file_id"), ["file_id"], "left_semi"
    )
    return refresh_raw_orders(orders_df, catalog_df, silver_path, gold_path, run_time)


def refresh_feeds(
    blocks_df: DataFrame,
    parquet_dfs: Sequence[DataFrame],
    catalog_df: DataFrame,
    report_path: str,
    silver_path: str,
    gold_path: str,
    run_time: datetime | None = None,
    ignore_case: bool = True,
    formats: Sequence[str] = feed_blocks.TEXT_FORMATS,
    left_out: DataFrame | None = None,
) -> RunReport:
    """Rebuild silver and gold from feeds with different formats and schemas.

    ``blocks_df`` comes from :mod:`cupel.sources.feed_blocks`; only blocks in ``formats`` are read.
    Feeds missing a product or customer column are reported, along with the already skipped files
    in ``left_out``. Silver has string ids and records each row's source ``format``.
    """
    with storage.ScratchSpace(blocks_df.sparkSession) as scratch:
        ingestor = FeedIngestor(scratch)
        if "csv" in formats:
            ingestor.add_csv(blocks_df)
        if "json" in formats:
            ingestor.add_json(blocks_df, ignore_case)
        ingestor.add_parquet(parquet_dfs)
        if left_out is not None:
            ingestor.note(left_out)

        orders_df, rejected_count = ingestor.finish(report_path)
        if orders_df is None:
            report = _skip_run("no feed has usable orders")
        else:
            orders_df = orders_df.withColumn("id", col("id").cast("string"))
            report = write_layers(
                orders_df, catalog_df, silver_path, gold_path, run_time, ("format",)
            )
        return replace(report, refused_feeds=rejected_count)


def refresh_mixed(
    spark: SparkSession,
    folder: str,
    report_path: str,
    silver_path: str,
    gold_path: str,
    catalog_path: str,
    run_time: datetime | None = None,
) -> RunReport:
    """Rebuild silver and gold from a folder of mixed formats and schemas, read recursively.

    Each file is read with its own schema, and the report records the outcome for every file.
    """
    storage.require_disjoint_paths(
        spark, [report_path, silver_path, gold_path], [folder, catalog_path]
    )
    if not storage.exists(spark, folder):
        return _skip_run(f"{folder} does not exist")
    with storage.ScratchSpace(spark) as scratch:
        return refresh_feeds(
            feed_blocks.read_folder_blocks(spark, folder, scratch.store),
            parquet_feeds.read_by_layout(
                spark, folder, **raw_files.recursive_read_options("parquet")
            ),
            raw_files.read_catalog(spark, catalog_path),
            report_path,
            silver_path,
            gold_path,
            run_time,
            left_out=raw_files.list_skipped_files(spark, folder, any_depth=True),
        )


def refresh_bucket(
    spark: SparkSession,
    root: str,
    verdicts_path: str,
    report_path: str,
    silver_path: str,
    gold_path: str,
    catalog_path: str,
    run_time: datetime | None = None,
    bucket: str = events.INGESTION_BUCKET,
) -> RunReport:
    """Write a validation result for each file under a bucket root, then load the valid raw files.

    The readers select files by the same rule as the validator, so they need no explicit file list.
    """
    folder = raw_files.raw_folder(root)
    output_paths = [verdicts_path, report_path, silver_path, gold_path]
    storage.require_disjoint_paths(spark, output_paths, [folder, catalog_path])
    listing_df = storage.materialize(buckets.list_objects(spark, root, bucket))
    write_object_validation_results(listing_df, verdicts_path)
    return refresh_mixed(
        spark, folder, report_path, silver_path, gold_path, catalog_path, run_time
    )
