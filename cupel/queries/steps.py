"""Queries that expose individual steps of the refresh job and event validator for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cupel.functions.times import format_run_timestamp
from cupel.operators import clean, enrich, events, summary
from cupel.queries.inputs import file_events
from cupel.queries.workspace import RUN_TIME
from cupel.schemas import ORDER_FIELDS, SILVER_COLUMNS
from cupel.sinks.tables import overwrite_parquet, overwrite_table
from cupel.sources.tables import load
from cupel.storage import new_scratch_path

_LINE_KEY_COLUMNS = ("file_id", "line_no")
_RUN_TIMESTAMP = format_run_timestamp(RUN_TIME)


def _load_cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_raw_orders(load(spark, data_dir, "raw_orders"))


def _load_cleaned_reseller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_feed(load(spark, data_dir, "reseller_orders"))


def _select_from_both_feeds(
    spark: SparkSession, data_dir: str, column: str
) -> DataFrame:
    uploaded_orders = clean.clean_feed(
        clean.nullify_empty_fields(load(spark, data_dir, "raw_orders"))
    )
    feeds = {
        "raw_orders": uploaded_orders,
        "reseller_orders": _load_cleaned_reseller_orders(spark, data_dir),
    }
    tagged_feeds = [
        orders.withColumn("feed", lit(name)) for name, orders in feeds.items()
    ]
    return clean.union_orders(tagged_feeds).select("feed", column)


def _build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load(spark, data_dir, "product_catalog")
    return enrich.to_silver(
        _load_cleaned_orders(spark, data_dir),
        catalog,
        _RUN_TIMESTAMP,
        *_LINE_KEY_COLUMNS,
    )


def _load_first_objects(spark: SparkSession, data_dir: str, envelope: str) -> DataFrame:
    objects = events.extract_first_objects(file_events(spark, data_dir))
    return objects.filter(col("envelope") == envelope).dropna(subset=["object_key"])


def _validate_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.validate_events(file_events(spark, data_dir))


def resolve_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's customer name, or the customer id if the feed has no name column."""
    return _select_from_both_feeds(spark, data_dir, "customer_name")


def resolve_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status, or its category if the feed has no status column."""
    return _select_from_both_feeds(spark, data_dir, "status")


def resolve_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's id, or its customer if the feed has no id column."""
    return _select_from_both_feeds(spark, data_dir, "id")


def cast_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's quantity to int, defaulting to 1 if the feed has no quantity column."""
    return _select_from_both_feeds(spark, data_dir, "quantity")


def cast_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each order's unit price to a finite double."""
    return _select_from_both_feeds(spark, data_dir, "amount")


def trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's trimmed grouping key (customer) and join key (product)."""
    return _load_cleaned_orders(spark, data_dir).select(
        *_LINE_KEY_COLUMNS, "customer_name", "product"
    )


def line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's amount, quantity and total price."""
    return _load_cleaned_orders(spark, data_dir).select(
        *_LINE_KEY_COLUMNS, "amount", "quantity", "total_price"
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully cleaned order lines before the catalog join."""
    return _load_cleaned_orders(spark, data_dir).select(
        *_LINE_KEY_COLUMNS, *ORDER_FIELDS, "total_price"
    )


def join_catalog_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to the catalog, giving one row per match or nulls if unmatched."""
    catalog = load(spark, data_dir, "product_catalog")
    joined = enrich.join_catalog(_load_cleaned_orders(spark, data_dir), catalog)
    return joined.select(*_LINE_KEY_COLUMNS, "product", "category", "supplier")


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reseller orders to the catalog and fill null catalog fields with placeholders."""
    catalog = load(spark, data_dir, "product_catalog")
    joined = enrich.join_catalog(
        _load_cleaned_reseller_orders(spark, data_dir), catalog
    )
    return enrich.fill_missing_catalog_fields(joined).select(
        "id", "product", "category", "supplier"
    )


def coalesce_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's catalog category, falling back to its status, then ``General``."""
    return _build_silver(spark, data_dir).select(*_LINE_KEY_COLUMNS, "category")


def coalesce_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver row's catalog supplier, falling back to ``Unknown``."""
    return _build_silver(spark, data_dir).select(*_LINE_KEY_COLUMNS, "supplier")


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the run that loaded each silver row."""
    return _build_silver(spark, data_dir).select(*_LINE_KEY_COLUMNS, "processed_at")


def project_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project reseller orders onto the ten silver columns, dropping the feed's own supplier."""
    catalog = load(spark, data_dir, "product_catalog")
    return enrich.to_silver(
        _load_cleaned_reseller_orders(spark, data_dir), catalog, _RUN_TIMESTAMP
    )


def silver_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the raw orders without writing it."""
    return _build_silver(spark, data_dir).select(*SILVER_COLUMNS)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold customer summary from the raw orders without writing it."""
    return summary.to_gold(_build_silver(spark, data_dir), _RUN_TIMESTAMP)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer summary as Snappy Parquet and return the stored rows."""
    return overwrite_parquet(
        customer_summary(spark, data_dir), new_scratch_path(spark, "gold")
    )


def sink_table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer summary to a path-based ORC table and return the stored rows."""
    return overwrite_table(
        customer_summary(spark, data_dir), new_scratch_path(spark, "gold"), "orc"
    )


def agg_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's orders with a non-null id."""
    return customer_summary(spark, data_dir).select("customer_name", "total_orders")


def agg_total_spent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact total spend."""
    return customer_summary(spark, data_dir).select("customer_name", "total_spent")


def agg_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's average line total."""
    return customer_summary(spark, data_dir).select("customer_name", "avg_order_value")


def count_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count that a run would report."""
    return _load_cleaned_orders(spark, data_dir).agg(count("*").alias("raw_rows"))


def count_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count that a run would report; null names count as one customer."""
    return customer_summary(spark, data_dir).agg(count("*").alias("customers"))


def event_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first object from each event with a ``Records`` envelope."""
    return _load_first_objects(spark, data_dir, "records").select(
        "event_id", "bucket", "object_key"
    )


def event_extract_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the object from each event with a ``detail`` envelope."""
    return _load_first_objects(spark, data_dir, "detail").select(
        "event_id", "bucket", "object_key"
    )


def event_decode_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form-encoded object keys alongside their decoded values."""
    return _load_first_objects(spark, data_dir, "records").select(
        "event_id", "sent_key", "object_key"
    )


def event_extension_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose object is a data file or a folder marker."""
    valid_events = _validate_file_events(spark, data_dir).filter(
        col("verdict") == "VALIDATED"
    )
    return valid_events.select("event_id", "object_key")


def event_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's validation response: a status code and a JSON body."""
    return events.with_response_body(_validate_file_events(spark, data_dir)).select(
        "event_id", "status_code", "body"
    )


def event_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed events that reference no object, with their payloads for inspection."""
    malformed_events = _validate_file_events(spark, data_dir).filter(
        col("verdict") == "ERROR"
    )
    return malformed_events.select("event_id", "payload")


def event_pattern_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return S3 create and delete events from any bucket, a broader rule than the deployed one."""
    rule = events.TriggerRule(
        event_types=(events.CREATED_TYPE, events.DELETED_TYPE), buckets=None
    )
    matched_events = events.filter_by_rule(file_events(spark, data_dir), rule)
    return matched_events.select("event_id", "bucket", "object_key")
