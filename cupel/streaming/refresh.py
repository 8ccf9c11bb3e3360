"""Keep silver and gold up to date with uploads, by full refresh or incremental append."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, transform, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel import storage
from cupel.functions import status_folders
from cupel.functions.object_keys import is_raw_file
from cupel.functions.times import format_run_timestamp
from cupel.operators import events
from cupel.operators.clean import clean_feed
from cupel.operators.enrich import to_silver
from cupel.plans.incremental import IncrementalGold
from cupel.plans.intake import FeedIngestor
from cupel.sinks.tables import BATCH_COLUMN, append_batch, overwrite_partitions
from cupel.sources.feed_blocks import (
    read_csv_blocks,
    read_csv_headers,
    split_uploads_into_blocks,
)
from cupel.sources.raw_files import read_files
from cupel.streaming.runtime import validate_output_checkpoint, start_foreach_batch


def refresh_on_events(
    file_events: DataFrame,
    refresh: Callable[[], object],
    results_path: str,
    checkpoint_path: str,
    rule: events.TriggerRule = events.INGESTION_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Write validation results for events matching the rule, and refresh on accepted raw files.

    ``refresh`` runs at most once per batch, and never for the job's own silver and gold files.
    Because it rebuilds everything, it also picks up edited files and a changed catalog.
    """
    matched = events.filter_by_rule(file_events, rule)
    key = when(col("has_key"), col("object_key")).alias("object_key")
    validated = events.with_validation_result(
        matched.select("event_id", "event_time", "bucket", key)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored = append_batch(
            events.with_response_body(batch_df), results_path, batch_id
        )
        if not stored.filter(is_raw_file(col("object_key"))).isEmpty():
            refresh()

    return start_foreach_batch(
        validated, process_batch, results_path, checkpoint_path, interval
    )


def _make_batch_appender(
    catalog: DataFrame,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    run_time: datetime | None,
) -> Callable[[DataFrame, int], None]:
    """Return a function that idempotently appends a batch of cleaned orders to silver and gold.

    Each batch has its own subpartition within each status partition, which a replay overwrites.
    """
    spark = catalog.sparkSession
    storage.require_disjoint_paths(spark, [silver_path, gold_path, checkpoint_path])
    validate_output_checkpoint(spark, gold_path, checkpoint_path)
    gold = IncrementalGold(spark, gold_path)

    def append_orders(orders: DataFrame, batch_id: int) -> None:
        silver = to_silver(orders, catalog, format_run_timestamp(run_time))
        encoded = status_folders.encode_status_partition(silver).withColumn(
            BATCH_COLUMN, lit(batch_id)
        )
        overwrite_partitions(encoded, silver_path, "status", BATCH_COLUMN)

        if written_paths := storage.matches(
            spark, f"{silver_path}/status=*/{BATCH_COLUMN}={batch_id}"
        ):
            appended = spark.read.schema(silver.drop("status").schema).parquet(
                *written_paths
            )
            gold.add(batch_id, appended, run_time)

    return append_orders


def ingest_orders(
    feed: DataFrame,
    catalog: DataFrame,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    run_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of new orders to silver and update gold without rereading old orders.

    Intended for append-only input: updates, deletions and catalog changes are not applied to rows
    already loaded. Gold is stored as an :class:`IncrementalGold`.
    """
    append_orders = _make_batch_appender(
        catalog, silver_path, gold_path, checkpoint_path, run_time
    )
    return start_foreach_batch(
        clean_feed(feed), append_orders, silver_path, checkpoint_path, interval
    )


def _ingest_with_declared_schema(
    spark: SparkSession,
    ingestor: FeedIngestor,
    headers: DataFrame,
    schema: str,
    multi_line: bool,
) -> None:
    """Ingest files whose header matches the schema's field names in order, and report the rest."""
    expected_header = lit([name.lower() for name in StructType.fromDDL(schema).names])
    matches_schema = transform("header", lambda name: lower(name)) == expected_header
    outcome = when(matches_schema, "ready").otherwise("other_layout")
    ingestor.note(headers.withColumns({"format": lit("csv"), "outcome": outcome}))
    matching_files = headers.filter(matches_schema).select("file_id").collect()
    if paths := [storage.escape_glob(unquote(uri)) for (uri,) in matching_files]:
        ingestor.add_table(
            read_files(spark, paths, "csv", multi_line, schema=schema), "csv"
        )


def ingest_csv_files(
    files: DataFrame,
    catalog: DataFrame,
    report_path: str,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    run_time: datetime | None = None,
    interval: str | None = None,
    schema: str | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Like :func:`ingest_orders`, but for CSV files that are each parsed using their own header.

    ``files`` is a stream of whole uploads, ``(file_id, object_key, body)``, or of each file's
    ``path`` in batches of bounded size. A file without a product or a customer column does not
    fail the stream: the report, partitioned by batch, lists each file's missing columns.

    Files given by path can instead be validated against a ``schema``, which also allows
    ``multi_line`` fields. Files with a different header are skipped and reported as
    ``other_layout``.
    """
    output_paths = silver_path, gold_path, checkpoint_path
    storage.require_disjoint_paths(files.sparkSession, [report_path, *output_paths])
    append_orders = _make_batch_appender(catalog, *output_paths, run_time)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with storage.ScratchSpace(spark) as scratch:
            ingestor = FeedIngestor(scratch)
            if "body" in batch_df.columns:
                ingestor.add_csv(
                    split_uploads_into_blocks(batch_df).filter("format = 'csv'")
                )
            elif input_paths := [
                storage.escape_glob(row.path) for row in batch_df.collect()
            ]:
                if schema:
                    headers = scratch.store(read_csv_headers(spark, input_paths))
                    _ingest_with_declared_schema(
                        spark, ingestor, headers, schema, multi_line
                    )
                else:
                    ingestor.add_csv(read_csv_blocks(spark, input_paths, scratch.store))
            orders, _ = ingestor.finish(f"{report_path}/{BATCH_COLUMN}={batch_id}")
            if orders is not None:
                append_orders(orders, batch_id)

    return start_foreach_batch(
        files, process_batch, silver_path, checkpoint_path, interval
    )
