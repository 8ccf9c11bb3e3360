"""Build silver rows by joining cleaned orders to the catalog and applying fallback values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, trim

from cupel.functions.text import empty_to_null
from cupel.operators.skew import join_lookup
from cupel.schemas import SILVER_COLUMNS

# Default values for missing catalog fields.
GENERAL_CATEGORY = "General"
UNCATEGORIZED = "Uncategorized"
UNKNOWN_SUPPLIER = "Unknown"


def prepare_catalog(catalog: DataFrame) -> DataFrame:
    """Convert empty strings to null, then trim ``product``."""
    string_columns = {
        name: empty_to_null(col(name).cast("string"))
        for name in ("product", "category", "supplier")
    }
    return catalog.withColumns(
        {**string_columns, "product": trim(string_columns["product"])}
    )


def listed_products(catalog: DataFrame) -> DataFrame:
    """Return the catalog's distinct, non-null ``product`` join keys."""
    return prepare_catalog(catalog).select("product").dropna().distinct()


def join_catalog(
    orders: DataFrame, catalog: DataFrame, counter: Observation | None = None
) -> DataFrame:
    """Left join cleaned orders to the catalog, adding ``category``, ``supplier`` and ``matched``.

    Duplicate catalog entries for a product duplicate its orders. If given, ``counter`` records
    the input order count as ``rows`` in the same pass as the join.
    """
    entries = prepare_catalog(catalog).select(
        "product", "category", "supplier", lit(True).alias("matched")
    )
    observed_orders = (
        orders.observe(counter, count("*").alias("rows")) if counter else orders
    )
    joined = join_lookup(observed_orders, entries, ["product"], sample_from=orders)
    return joined.withColumn("matched", isnotnull("matched"))


def silver_category() -> Column:
    """Return the catalog category, falling back to the order status, then ``GENERAL_CATEGORY``.

    Feeds without a status store their own category in that column, so the fallback recovers it.
    """
    return coalesce("category", "status", lit(GENERAL_CATEGORY))


def silver_supplier() -> Column:
    return coalesce("supplier", lit(UNKNOWN_SUPPLIER))


def fill_missing_catalog_fields(joined: DataFrame) -> DataFrame:
    """Fill null catalog fields with placeholders instead of falling back to the order status."""
    return joined.fillna({"category": UNCATEGORIZED, "supplier": UNKNOWN_SUPPLIER})


def to_silver(
    orders: DataFrame,
    catalog: DataFrame,
    processed_at: str,
    *extra_columns: str,
    counter: Observation | None = None,
) -> DataFrame:
    """Convert cleaned orders to the silver schema, appending ``extra_columns`` from the orders."""
    derived_columns = {
        "category": silver_category(),
        "supplier": silver_supplier(),
        "processed_at": lit(processed_at),
    }
    joined = join_catalog(orders, catalog, counter)
    return joined.withColumns(derived_columns).select(*SILVER_COLUMNS, *extra_columns)
