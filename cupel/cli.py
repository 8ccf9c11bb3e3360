"""Command-line interface. Each job is a subcommand, with its parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel import queries, schemas, storage
from cupel.operators.events import INGESTION_BUCKET, TriggerRule
from cupel.plans import erasure, maintenance, refresh, validation
from cupel.plans.incremental import IncrementalGold
from cupel.session import build_session
from cupel.sources import raw_files
from cupel.sources.buckets import read_events
from cupel.sources.tables import read_parquet
from cupel.streaming.refresh import ingest_csv_files, refresh_on_events


def validate_events(
    spark: SparkSession,
    events_path: str,
    verdicts_path: str,
    events_format: str = "json",
) -> DataFrame:
    """Validate file events, write the results, and return counts by verdict."""
    storage.require_disjoint_paths(spark, [verdicts_path], [events_path])
    events_df = read_events(spark, events_path, events_format)
    return (
        validation.write_event_validation_results(events_df, verdicts_path)
        .groupBy("verdict")
        .count()
    )


def watch(
    spark: SparkSession,
    events_path: str,
    input_path: str,
    catalog_path: str,
    verdicts_path: str,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    bucket: str = INGESTION_BUCKET,
    events_format: str = "json",
    interval: str | None = None,
    report_path: str | None = None,
) -> StreamingQuery:
    """Stream file events from a directory and rebuild silver and gold when a raw file is accepted.

    The rebuild reads every file the validator accepts, regardless of directory depth, format or
    schema. The per-file report is written to ``<verdicts_path>/_files`` by default.
    """
    raw_dir = raw_files.raw_folder(input_path)
    output_paths = report_path or f"{verdicts_path}/_files", silver_path, gold_path
    return refresh_on_events(
        read_events(spark, events_path, events_format, stream=True),
        partial(refresh.refresh_mixed, spark, raw_dir, *output_paths, catalog_path),
        verdicts_path,
        checkpoint_path,
        TriggerRule(buckets=[bucket]),
        interval,
    )


def ingest(
    spark: SparkSession,
    folder: str,
    catalog_path: str,
    silver_path: str,
    gold_path: str,
    checkpoint_path: str,
    files_per_batch: int = 10_000,
    interval: str | None = None,
    report_path: str | None = None,
    schema: str | None = None,
    multi_line: bool = False,
) -> StreamingQuery:
    """Incrementally ingest new CSV files from a directory into silver and gold.

    Each file is parsed using its own header. Invalid files are reported in ``<silver>_files`` by
    default. If ``schema`` or ``multi_line`` is set, only files matching the schema (by default the
    six order fields) are loaded, and the rest are reported.
    """
    catalog_df = raw_files.read_catalog(spark, catalog_path, multi_line)
    output_paths = silver_path, gold_path, checkpoint_path
    if multi_line:
        schema = schema or schemas.ORDER_STRING_SCHEMA
    files_df = raw_files.stream_csv_paths(spark, folder, files_per_batch)
    report_path = report_path or f"{silver_path.rstrip('/')}_files"
    return ingest_csv_files(
        files_df,
        catalog_df,
        report_path,
        *output_paths,
        interval=interval,
        schema=schema,
        multi_line=multi_line,
    )


def compact_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Compact incremental gold batches into one and show the table. Stop ``ingest`` first."""
    gold = IncrementalGold(spark, gold_path)
    gold.compact()
    return gold.read()


def reenrich(spark: SparkSession, silver_path: str, editions_path: str) -> int:
    """Backfill unknown suppliers in the silver table from the latest catalog edition."""
    editions_df = read_parquet(spark, editions_path, schemas.CATALOG_EDITIONS)
    return maintenance.reenrich_silver(spark, silver_path, editions_df)


def erase_dormant(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    raw_orders_path: str,
    active_since: str,
) -> int:
    """Delete customers with no raw order or processed row since a date from silver and gold."""
    raw_orders_df = read_parquet(spark, raw_orders_path, schemas.RAW_ORDERS)
    return erasure.erase_dormant_customers(
        spark, silver_path, gold_path, raw_orders_df, active_since
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a named query on a lake snapshot and show the result or write it to a new directory."""
    result_df = queries.get_queries_by_name()[name](spark, data_dir)
    return result_df.write.parquet(output_path) if output_path else result_df


JOBS = {
    "refresh": refresh.refresh,
    "refresh-mixed": refresh.refresh_mixed,
    "refresh-bucket": refresh.refresh_bucket,
    "validate-events": validate_events,
    "watch": watch,
    "ingest": ingest,
    "compact-gold": compact_gold,
    "rebuild-gold": maintenance.rebuild_gold,
    "convert": maintenance.convert_silver,
    "compact": maintenance.compact_silver,
    "cluster": maintenance.cluster_silver,
    "z-order": maintenance.z_order_silver,
    "reenrich": reenrich,
    "erase-dormant": erase_dormant,
    "query": query,
}

_OPTION_KINDS = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
}


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        kwargs = dict(_OPTION_KINDS[parameter.annotation.removesuffix(" | None")])
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        if job is query and parameter.name == "name":
            kwargs.update(
                choices=sorted(queries.get_queries_by_name()),
                metavar="NAME",
                help="%(choices)s",
            )
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cupel", description="Spark jobs for an order lake."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Print reports as JSON and show the first rows of DataFrame results."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)

    match JOBS[args.pop("job")](build_session(), **args):
        case StreamingQuery() as stream:
            stream.awaitTermination()
        case DataFrame() as df:
            df.show(truncate=40)
        case refresh.RunReport() as report:
            print(json.dumps(asdict(report)))
        case int() as row_count:
            print(json.dumps({"rows": row_count}))
