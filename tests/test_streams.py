"""Streaming tests with out-of-order part files, a restart after each part, and batch replay."""

import json
import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from cupel import schemas
from cupel.errors import ForeignTableError
from cupel.plans.incremental import IncrementalGold
from cupel.queries import events_sql, refresh_sql, streams_sql
from cupel.queries.refresh_sql import GOLD_FROM_RAW_ORDERS
from cupel.queries.workspace import RUN_TIME
from cupel.sinks.tables import export_csv, overwrite_silver
from cupel.sources.buckets import read_events
from cupel.sources.raw_files import stream_csv_orders, stream_csv_paths
from cupel.sources.tables import LAKE_TABLES, read_silver, stream_parquet, table_path
from cupel.streaming.admission import NotifiedOrders, DistinctOrders
from cupel.streaming.monitors import ArrivalSessions, ObjectInventory, ValidationCounts
from cupel.streaming.refresh import ingest_csv_files, ingest_orders, refresh_on_events
from tests.samples import detail, make_weekly_upload
from tests.support import create_df, measured, stop, write_files


class LandingZone:
    """Streaming source directories that receive a lake's tables one part file at a time."""

    def __init__(self, lake, root: Path):
        self.lake = lake
        self.root = root
        self.spark = lake.session()
        self.output = f"{root}/output"
        self.checkpoint = f"{root}/checkpoint"

    def stream(self, table_name: str):
        (self.root / table_name).mkdir(exist_ok=True)
        return stream_parquet(
            self.spark, str(self.root / table_name), LAKE_TABLES[table_name]
        )

    def deliver(self, table_name: str, part: int) -> None:
        (self.root / table_name).mkdir(exist_ok=True)
        shutil.copy(
            f"{table_path(self.lake.path, table_name)}/part-{part}.parquet",
            self.root / table_name,
        )


@pytest.fixture
def inbox(odd, tmp_path):
    return LandingZone(odd, tmp_path)


@pytest.fixture
def work_off(monkeypatch):
    """Return a runner that drains a stream, optionally failing first between a batch and its commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_after_batch(writer, batch_handler):
        return original_foreach_batch(
            writer, lambda batch_df, batch_id: stop(batch_handler(batch_df, batch_id))
        )

    def run_stream(start_query, interrupted=False):
        if interrupted:
            with monkeypatch.context() as patch:
                patch.setattr(DataStreamWriter, "foreachBatch", fail_after_batch)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start_query().awaitTermination()
        start_query().awaitTermination()

    return run_stream


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (ValidationCounts, "file_events", streams_sql.HOURLY_VALIDATION_COUNTS),
        (ArrivalSessions, "file_events", streams_sql.ARRIVAL_SESSIONS),
        (ObjectInventory, "file_events", streams_sql.OBJECT_INVENTORY),
        (DistinctOrders, "raw_orders", streams_sql.DISTINCT_LINES),
    ],
    ids=["verdicts", "bursts", "inventory", "distinct orders"],
)
def test_output_is_independent_of_batching_and_restarts(
    inbox, work_off, job, source, sql
):
    def start_query():
        return job(inbox.spark, inbox.output).follow(
            inbox.stream(source), inbox.checkpoint
        )

    for part in range(3):
        inbox.deliver(source, part)
        work_off(start_query, interrupted=part == 1)
    inbox.lake.assert_matches(job(inbox.spark, inbox.output).read(), sql)


def test_orders_are_released_exactly_once_regardless_of_arrival_order(inbox, work_off):
    notified_orders = NotifiedOrders(inbox.spark, inbox.output)

    def start_query():
        orders = inbox.stream("raw_orders")
        file_events = inbox.stream("file_events")
        return notified_orders.follow(orders, file_events, inbox.checkpoint)

    initial_deliveries = [
        {"raw_orders": 0},
        {"file_events": 0},
        {"raw_orders": 1, "file_events": 1},
    ]
    for i, deliveries in enumerate(
        [*initial_deliveries, {"raw_orders": 2}, {"file_events": 2}]
    ):
        for table_name, part in deliveries.items():
            inbox.deliver(table_name, part)
        work_off(start_query, interrupted=i == 2)
    inbox.lake.assert_matches(
        notified_orders.progress(), streams_sql.RELEASED_AND_PENDING_ROWS
    )
    released = notified_orders.released()
    assert (
        0 < released.count() == released.select("file_id", "line_no").distinct().count()
    )


def test_incremental_ingestion_matches_full_refresh(odd, work_off, tmp_path):
    spark = odd.spark
    catalog = odd.table("product_catalog")
    export_csv(
        odd.table("raw_orders").select(*schemas.ORDER_FIELDS), f"{tmp_path}/sent"
    )
    raw_path, silver_path, gold_path, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("raw", "s", "g", "c")
    )
    Path(raw_path).mkdir()

    def start_query():
        orders = stream_csv_orders(spark, raw_path, multi_line=True)
        return ingest_orders(
            orders, catalog, silver_path, gold_path, checkpoint_path, RUN_TIME
        )

    for i, file in enumerate(tmp_path.glob("sent/*.csv")):
        shutil.copy(file, raw_path)
        work_off(start_query, interrupted=i == 1)
    odd.assert_matches(
        read_silver(spark, silver_path), refresh_sql.SILVER_FROM_RAW_ORDERS
    )
    odd.assert_matches(
        IncrementalGold(spark, gold_path).read().drop("change"), GOLD_FROM_RAW_ORDERS
    )


@pytest.mark.parametrize("used", ["silver", "gold"])
def test_stream_rejects_tables_written_by_another_job(inbox, used):
    overwrite_silver(inbox.lake.table("silver_archive"), f"{inbox.root}/{used}")
    orders = inbox.stream("raw_orders")
    catalog = inbox.lake.table("product_catalog")
    with pytest.raises(ForeignTableError, match=f"{used} is not empty"):
        ingest_orders(
            orders,
            catalog,
            f"{inbox.root}/silver",
            f"{inbox.root}/gold",
            inbox.checkpoint,
        )


def test_rejects_new_checkpoint_for_existing_table(inbox):
    inbox.deliver("file_events", 0)
    inventory = ObjectInventory(inbox.spark, inbox.output)
    inventory.follow(inbox.stream("file_events"), inbox.checkpoint).awaitTermination()
    with pytest.raises(ForeignTableError):
        inventory.follow(inbox.stream("file_events"), f"{inbox.checkpoint}-new")


def test_validation_results_are_written_exactly_once(inbox, work_off):
    def start_query():
        return refresh_on_events(
            inbox.stream("file_events"), list, inbox.output, inbox.checkpoint
        )

    for part in range(3):
        inbox.deliver("file_events", part)
        work_off(start_query, interrupted=part == 1)
    validation_results = inbox.spark.read.parquet(inbox.output).select("event_id")
    inbox.lake.assert_matches(
        validation_results, f"SELECT event_id FROM ({events_sql.TRIGGER_EVENTS})"
    )


def test_only_batches_with_raw_files_trigger_a_single_refresh(inbox):
    refresh_calls = []

    def send_events_and_count_refreshes(*keys):
        payloads = [(detail(key, "orders-ingest"),) for key in keys]
        events = create_df(inbox.spark, "payload string", payloads)
        events.write.parquet(f"{inbox.root}/file_events", mode="append")
        refresh_on_events(
            inbox.stream("file_events"),
            lambda: refresh_calls.append(1),
            inbox.output,
            inbox.checkpoint,
        ).awaitTermination()
        return len(refresh_calls)

    assert (
        send_events_and_count_refreshes(
            "silver/a.parquet", "gold/b.parquet", "raw/", "raw/c.txt", None
        )
        == 0
    )
    assert send_events_and_count_refreshes("raw/a.csv", "raw/b.JSON") == 1


def test_files_with_any_schema_are_loaded_or_rejected_exactly_once(
    odd, work_off, tmp_path
):
    spark = odd.spark
    catalog = odd.table("product_catalog")
    uploads = odd.table("feed_files").collect()
    paths = [
        f"{tmp_path}/{name}" for name in ("report", "silver", "gold", "checkpoint")
    ]

    def start_query():
        return ingest_csv_files(
            stream_csv_paths(spark, f"{tmp_path}/raw", 100), catalog, *paths
        )

    for part in range(3):
        write_files(tmp_path, {row.object_key: row.body for row in uploads[part::3]})
        work_off(start_query, interrupted=part == 1)
    gold = IncrementalGold(spark, paths[2]).read().drop("last_updated", "change")
    odd.assert_matches(gold, refresh_sql.GOLD_FROM_CSV_UPLOADS)
    report = spark.read.parquet(paths[0]).collect()
    csv_uploads = [
        row for row in uploads if row.object_key.lower().endswith("csv") and row.body
    ]
    assert len(report) == len({row.file_id for row in report}) == len(csv_uploads)
    assert {"product", "customer"} < {row.lacks for row in report}


def test_admission_rows_read_per_batch_do_not_grow_with_history(inbox):
    distinct_orders = DistinctOrders(inbox.spark, f"{inbox.output}/distinct")
    notified_orders = NotifiedOrders(inbox.spark, f"{inbox.output}/announced")
    orders = inbox.stream("raw_orders")
    file_events = inbox.stream("file_events")

    def measure_rows_read(weeks: range) -> int:
        for week in weeks:
            make_weekly_upload(inbox.spark, week).write.parquet(
                f"{inbox.root}/raw_orders", "append"
            )
        with measured(inbox.spark) as metrics:
            distinct_orders.follow(
                orders, f"{inbox.checkpoint}/distinct"
            ).awaitTermination()
            notified_orders.follow(
                orders, file_events, f"{inbox.checkpoint}/announced"
            ).awaitTermination()
        return metrics.rows_read

    _, early_rows_read, _, late_rows_read = map(
        measure_rows_read, (range(1), range(1, 2), range(2, 19), range(19, 20))
    )
    assert 0 < late_rows_read < 1.1 * early_rows_read


def test_lateness_uses_event_file_mtime_and_redeliveries_are_deduplicated(inbox):
    def write_event_file(file_name: str, mtime: int, *keys: str) -> None:
        lines = (
            json.dumps({**json.loads(detail(key)), "time": "1970-01-01"})
            for key in keys
        )
        write_files(inbox.root, {f"events/{file_name}": "\n".join(lines)})
        os.utime(inbox.root / "events" / file_name, (mtime, mtime))

    write_event_file("1.json", 60, "a.csv")
    write_event_file("2.json", 3600, "a.csv", "b.csv")
    counts = ValidationCounts(inbox.spark, inbox.output)
    file_events = read_events(inbox.spark, f"{inbox.root}/events", stream=True)
    counts.follow(file_events, inbox.checkpoint).awaitTermination()
    assert counts.read().select("event_count", "late_events").collect() == [(2, 1)]
