"""Queries that compare the catalog with orders and across catalog editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import catalog_checks, editions, enrich
from cupel.operators.clean import clean_raw_orders, normalize_text_fields
from cupel.sources.tables import load


def catalog_join_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to the catalog, filling missing values with Uncategorized and Unknown."""
    orders_df = normalize_text_fields(load(spark, data_dir, "raw_orders"))
    joined_df = enrich.join_catalog(orders_df, load(spark, data_dir, "product_catalog"))
    return enrich.fill_missing_catalog_fields(joined_df).select(
        "file_id", "line_no", "product", "category", "supplier", "matched"
    )


def catalog_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog products and the rows and revenue they add to silver and gold."""
    orders_df = clean_raw_orders(load(spark, data_dir, "raw_orders"))
    return catalog_checks.find_duplicate_keys(
        orders_df, load(spark, data_dir, "product_catalog")
    )


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ordered products missing from the catalog, with their order counts and revenue."""
    orders_df = clean_raw_orders(load(spark, data_dir, "raw_orders"))
    return catalog_checks.find_unlisted_products(
        orders_df, load(spark, data_dir, "product_catalog")
    )


def unmatched_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalog match for each unmatched product."""
    orders_df = normalize_text_fields(load(spark, data_dir, "raw_orders"))
    return catalog_checks.suggest_products(
        orders_df, load(spark, data_dir, "product_catalog")
    )


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin per product and supplier from the silver archive."""
    return catalog_checks.compute_margins(
        load(spark, data_dir, "silver_archive"),
        load(spark, data_dir, "product_catalog"),
    )


def catalog_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in each catalog edition."""
    return editions.diff_editions(
        load(spark, data_dir, "product_catalog"),
        load(spark, data_dir, "catalog_editions"),
    )


def enrich_as_of_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the catalog's category and supplier as of its upload time."""
    enriched_df = editions.enrich_as_of(
        normalize_text_fields(load(spark, data_dir, "raw_orders")),
        load(spark, data_dir, "product_catalog"),
        load(spark, data_dir, "catalog_editions"),
    )
    return enriched_df.select(
        "file_id", "line_no", "product", "edition", "category", "supplier"
    )
