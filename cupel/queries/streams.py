"""Queries that run each streaming job over the full snapshot and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.incremental import IncrementalGold
from cupel.plans.refresh import refresh_raw_orders
from cupel.queries.inputs import load_event_stream
from cupel.queries.workspace import RUN_TIME, Workspace
from cupel.sources.raw_files import read_catalog, stream_csv_orders
from cupel.sources.tables import load_stream, read_gold
from cupel.streaming.admission import NotifiedOrders, DistinctOrders
from cupel.streaming.monitors import ArrivalSessions, ObjectInventory, ValidationCounts
from cupel.streaming.refresh import ingest_csv_files, ingest_orders, refresh_on_events


def stream_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold on raw file events and return it. The result is empty if there are none."""
    workspace = Workspace(spark, data_dir)

    def refresh() -> None:
        orders = workspace.table("raw_orders")
        catalog = workspace.table("product_catalog")
        refresh_raw_orders(orders, catalog, workspace.silver, workspace.gold, RUN_TIME)

    file_events = load_event_stream(spark, data_dir)
    refresh_on_events(
        file_events, refresh, workspace.path("verdicts"), workspace.checkpoint
    ).awaitTermination()
    return read_gold(spark, workspace.gold)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw orders from a CSV file stream and return the gold table."""
    workspace = Workspace(spark, data_dir)
    orders_path = workspace.export_orders()
    catalog_path = workspace.export_catalog()
    orders = stream_csv_orders(spark, orders_path, multi_line=workspace.multi_line)
    catalog = read_catalog(spark, catalog_path, workspace.multi_line)
    ingest_orders(
        orders,
        catalog,
        workspace.silver,
        workspace.gold,
        workspace.checkpoint,
        RUN_TIME,
    ).awaitTermination()
    return IncrementalGold(spark, workspace.gold).read().drop("change")


def stream_mixed_layout_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV uploads, parsing each with its own header, and return the gold measures."""
    workspace = Workspace(spark, data_dir)
    uploads = load_stream(spark, data_dir, "feed_files")
    catalog = workspace.table("product_catalog")
    paths = (
        workspace.path("files"),
        workspace.silver,
        workspace.gold,
        workspace.checkpoint,
    )
    ingest_csv_files(uploads, catalog, *paths, RUN_TIME).awaitTermination()
    return IncrementalGold(spark, workspace.gold).read().drop("last_updated", "change")


def stream_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of validated, rejected and malformed events."""
    workspace = Workspace(spark, data_dir)
    counts = ValidationCounts(spark, workspace.path("counts"))
    counts.follow(
        load_event_stream(spark, data_dir), workspace.checkpoint
    ).awaitTermination()
    return counts.read()


def stream_trigger_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bucket's file arrivals into sessions with gaps of at most ten minutes."""
    workspace = Workspace(spark, data_dir)
    sessions = ArrivalSessions(spark, workspace.path("bursts"))
    sessions.follow(
        load_event_stream(spark, data_dir), workspace.checkpoint
    ).awaitTermination()
    return sessions.read()


def stream_object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each object exists, according to its latest notification."""
    workspace = Workspace(spark, data_dir)
    inventory = ObjectInventory(spark, workspace.path("inventory"))
    inventory.follow(
        load_event_stream(spark, data_dir), workspace.checkpoint
    ).awaitTermination()
    return inventory.read()


def stream_announced_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per upload, the rows released by a notification and the rows still pending."""
    workspace = Workspace(spark, data_dir)
    notified_orders = NotifiedOrders(spark, workspace.path("gate"))
    orders = load_stream(spark, data_dir, "raw_orders")
    file_events = load_event_stream(spark, data_dir)
    notified_orders.follow(orders, file_events, workspace.checkpoint).awaitTermination()
    return notified_orders.progress()


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream and return the remaining order lines."""
    workspace = Workspace(spark, data_dir)
    orders = DistinctOrders(spark, workspace.path("orders"))
    orders.follow(
        load_stream(spark, data_dir, "raw_orders"), workspace.checkpoint
    ).awaitTermination()
    return orders.read()
