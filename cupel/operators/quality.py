"""Data quality checks for raw orders and reconciliation with the silver and gold layers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
    zeroifnull,
)

from cupel.functions.money import Money, revenue
from cupel.functions.numbers import finite_or_null, parse_number, whole_units
from cupel.functions.text import empty_to_null, is_missing
from cupel.operators.enrich import listed_products
from cupel.operators.skew import join_lookup
from cupel.schemas import ORDER_FIELDS


def with_failed_checks(raw_orders: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed checks that is null for valid rows.

    The checks detect values that cleaning would silently set to null or truncate.
    """
    quantity = parse_number(col("quantity"))
    checks = {
        "missing_id": is_missing("id"),
        "missing_customer": is_missing("customer_name"),
        "missing_product": is_missing("product"),
        "bad_amount": finite_or_null(parse_number(col("amount"))).isNull(),
        "bad_quantity": whole_units(quantity).isNull(),
        "fractional_quantity": whole_units(quantity) != quantity,
    }
    failed_checks = concat_ws(
        ",", *(when(check, name) for name, check in checks.items())
    )
    return raw_orders.withColumn("reasons", empty_to_null(failed_checks))


def profile_columns(df: DataFrame, columns: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Profile string columns in one scan: missing values, padding, length, cardinality and mode.

    Statistics are computed from per-value counts, so skewed values are cheap to process.
    """
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy(
        "column_name", empty_to_null("value").alias("value")
    ).count()
    # Add a zero count per column so every column is reported even when the input is empty.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(list(columns))), lit(None).cast("string"), lit(0)
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("fewer"), value))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("missing"),
            F.sum(when(trim(value) != value, count).otherwise(0)).alias("padded"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["fewer"], lit(0)).alias("top_count"),
        )
    )


def _with_catalog_match(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``listed`` flag, null for products not in the catalog, without duplicating orders."""
    catalog_products = listed_products(catalog).withColumn("listed", lit(True))
    return join_lookup(orders, catalog_products, ["product"])


def compute_upload_quality(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute failure counts per check and the overall pass rate for each upload's cleaned orders."""
    checks = {
        "missing_ids": isnull("id"),
        "missing_customers": is_missing("customer_name"),
        "unpriced_rows": isnull("amount") | isnull("quantity"),
        "unmatched_rows": isnull("listed"),
    }
    is_clean = ~reduce(operator.or_, map(col, checks))
    return (
        _with_catalog_match(orders, catalog)
        .withColumns(checks)
        .groupBy("file_id")
        .agg(
            F.min("uploaded_at").alias("uploaded_at"),
            F.count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in checks),
            (count_if(is_clean) / F.count("*")).alias("clean_share"),
        )
    )


def reconcile_layers(
    orders: DataFrame, catalog: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return one row of counts and revenue totals for a run's cleaned orders, silver and gold.

    Any excess in silver over raw comes from duplicate products in the catalog. The gold total is
    computed from the exact sums stored in the gold table.
    """
    row_count = F.count("*")
    total_revenue = revenue().amount()
    layer_metrics = [
        _with_catalog_match(orders, catalog).agg(
            row_count.alias("raw_rows"),
            count_if(isnull("listed")).alias("unmatched_rows"),
            total_revenue.alias("raw_total"),
        ),
        silver.agg(row_count.alias("silver_rows"), total_revenue.alias("silver_total")),
        gold.agg(
            row_count.alias("gold_customers"),
            F.sum("total_orders").alias("gold_orders"),
            Money.named("spent").sum().amount().alias("gold_total"),
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), layer_metrics
    )
    count_columns = (
        "raw_rows",
        "unmatched_rows",
        "silver_rows",
        "gold_customers",
        "gold_orders",
    )
    total_columns = ("raw_total", "silver_total", "gold_total")
    return combined.agg(
        *(
            zeroifnull(F.max(name)).alias(name)
            for name in (*count_columns, *total_columns)
        )
    )
