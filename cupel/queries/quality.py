"""Data quality checks on raw orders before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import identity, prices, quality, repeats, sketches, statuses
from cupel.operators.clean import clean_raw_orders, normalize_text_fields
from cupel.plans.validation import quarantine_orders
from cupel.schemas import ORDER_FIELDS
from cupel.sources.tables import load
from cupel.storage import new_scratch_path


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail order schema validation and return them with the reasons."""
    orders = load(spark, data_dir, "raw_orders")
    _, quarantined = quarantine_orders(orders, new_scratch_path(spark, "checked"))
    return quarantined.select("file_id", "line_no", *ORDER_FIELDS, "reasons")


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest amounts and quantities for rows whose revenue would be missing from gold."""
    return prices.suggest_price_repairs(load(spark, data_dir, "raw_orders"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the six order fields for missing values, padding, length, cardinality and skew."""
    return quality.profile_columns(load(spark, data_dir, "raw_orders"))


def upload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's data quality issues, which the file extension check cannot detect."""
    orders = clean_raw_orders(load(spark, data_dir, "raw_orders"))
    return quality.compute_upload_quality(
        orders, load(spark, data_dir, "product_catalog")
    )


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order ids, which gold counts more than once, and classify them by cause."""
    return repeats.classify_duplicate_ids(load(spark, data_dir, "raw_orders"))


def resent_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the content of an earlier upload."""
    return repeats.find_duplicate_files(load(spark, data_dir, "raw_orders"))


def upload_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that fully or partially overlap earlier ones and identify the source file."""
    return repeats.find_overlapping_files(load(spark, data_dir, "raw_orders"))


def gold_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate orders and catalog keys inflate each customer's gold totals."""
    orders = clean_raw_orders(load(spark, data_dir, "raw_orders"))
    return repeats.find_overstated_gold(
        orders, load(spark, data_dir, "product_catalog")
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return statuses.summarize_status_transitions(load(spark, data_dir, "raw_orders"))


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders entering, leaving and remaining in each status per day."""
    return statuses.compute_status_backlog(load(spark, data_dir, "raw_orders"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and statuses that account for at least 1% of raw orders."""
    orders = normalize_text_fields(load(spark, data_dir, "raw_orders"))
    return sketches.find_frequent_values(orders, ["customer_name", "product", "status"])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer name to its canonical name."""
    return identity.resolve_customer_identities(
        normalize_text_fields(load(spark, data_dir, "raw_orders"))
    )
