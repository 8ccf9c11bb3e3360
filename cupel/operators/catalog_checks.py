"""Check the catalog against orders: duplicate keys, missing products and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    zeroifnull,
)

from cupel.functions.money import Money, revenue
from cupel.functions.numbers import finite_or_null, is_finite
from cupel.operators.edit_distance import find_fuzzy_matches
from cupel.operators.enrich import listed_products, prepare_catalog
from cupel.operators.skew import join_large_lookup, join_lookup
from cupel.storage import materialize


def find_duplicate_keys(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find duplicate catalog products and the extra rows and revenue they add to silver.

    Both sides are aggregated to one row per product first, which avoids the join fan-out.
    """
    duplicates = (
        prepare_catalog(catalog)
        .dropna(subset=["product"])
        .groupBy("product")
        .agg(
            count("*").alias("catalog_rows"),
            count_distinct(struct("category", "supplier")).alias("variants"),
        )
        .filter("catalog_rows > 1")
    )
    sales = orders.groupBy("product").agg(
        count("*").alias("order_rows"), *revenue().columns("sold")
    )
    order_rows = zeroifnull("order_rows")
    extra_copies = col("catalog_rows") - 1
    return duplicates.join(sales, "product", "left").select(
        *duplicates.columns,
        order_rows.alias("order_rows"),
        (order_rows * extra_copies).alias("extra_rows"),
        (Money.named("sold").or_zero() * extra_copies).amount().alias("extra_revenue"),
    )


def find_unlisted_products(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Summarize the orders, customers and revenue for each product missing from the catalog."""
    unmatched = join_lookup(orders, listed_products(catalog), ["product"], "left_anti")
    return unmatched.groupBy("product").agg(
        count("*").alias("order_rows"),
        count_distinct("customer_name").alias("customers"),
        revenue().amount().alias("revenue"),
        F.min("uploaded_at").alias("first_seen"),
        F.max("uploaded_at").alias("last_seen"),
    )


def suggest_products(
    orders: DataFrame, catalog: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest each unlisted product's best catalog match within ``max_distance``, ignoring case."""
    text = lower("product").alias("text")
    products = materialize(
        orders.select("product", lit(False).alias("listed"))
        .unionByName(
            prepare_catalog(catalog).select("product", lit(True).alias("listed"))
        )
        .dropna(subset=["product"])
        .groupBy("product")
        .agg(bool_or("listed").alias("listed"), text)
    )
    unlisted = products.filter("not listed").select("product", "text")
    listed = (
        products.filter("listed").groupBy("text").agg(F.min("product").alias("label"))
    )
    best_matches = (
        find_fuzzy_matches(unlisted.select("text").distinct(), listed, max_distance)
        .groupBy("text")
        .agg(F.min(struct("distance", "label")).alias("best"))
    )
    return join_large_lookup(unlisted, best_matches, ["text"]).select(
        "product", col("best.label").alias("suggestion"), "best.distance"
    )


def compute_margins(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute revenue minus cost per product and supplier, using the lowest catalog unit cost."""
    keys = ["product", "supplier"]
    sales = (
        silver.dropna(subset=["product", "quantity"])
        .filter(is_finite("total_price"))
        .groupBy(*keys)
        .agg(F.sum("quantity").alias("units"), *revenue().columns("sold"))
    )
    costs = (
        prepare_catalog(catalog)
        .groupBy(*keys)
        .agg(F.min(finite_or_null(col("unit_cost").try_cast("double"))).alias("cost"))
    )
    product_revenue = Money.named("sold")
    unit_cost = Money.of("cost")
    margin = product_revenue - unit_cost * col("units")
    return sales.join(costs, keys, "left").select(
        *keys,
        "units",
        product_revenue.amount().alias("revenue"),
        unit_cost.amount().alias("unit_cost"),
        margin.amount().alias("margin"),
        (margin / product_revenue).alias("margin_rate"),
    )
