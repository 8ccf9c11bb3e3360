"""Compute median product prices, detect outliers and suggest repairs for missing prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    regexp_extract,
    translate,
    when,
)

from cupel.functions.money import line_total
from cupel.functions.numbers import finite_or_null, is_finite
from cupel.operators.clean import clean_raw_orders
from cupel.operators.skew import join_lookup, with_running_totals
from cupel.storage import materialize

# Unambiguous number formats that cleaning rejects: a currency symbol, a decimal comma with
# at most two decimal places, and a quantity with a unit suffix.
_LENIENT_AMOUNT_PATTERN = (
    r"^\s*[$€£]?\s*([+-]?[0-9]+(?:\.[0-9]+|,[0-9]{1,2})?)\s*[$€£]?\s*\z"
)
_LENIENT_QUANTITY_PATTERN = r"(?i)^\s*([+-]?[0-9]+)\s*(?:x|pcs?|pieces?|units?)?\s*\z"


def _filter_valid_prices(df: DataFrame) -> DataFrame:
    return df.dropna(subset=["product"]).filter(
        (col("amount") > 0) & is_finite("amount")
    )


def compute_median_prices(
    df: DataFrame, min_rows: int = 5, slices: int | None = None
) -> DataFrame:
    """Compute ``median_amount`` for each product with at least ``min_rows`` positive prices.

    The result is the exact lower median. It uses a running count over distinct prices, which
    avoids collecting all rows of a high-volume product in one partition.
    """
    price_counts = (
        _filter_valid_prices(df)
        .groupBy("product", "amount")
        .agg(count("*").alias("rows"))
    )
    running_rows = col("running_rows")
    total_rows = col("total_rows")
    is_median = (running_rows * 2 >= total_rows) & (
        (running_rows - col("rows")) * 2 < total_rows
    )
    return materialize(
        with_running_totals(price_counts, ["product"], ["amount"], ["rows"], slices)
        .filter(is_median & (total_rows >= min_rows))
        .select("product", col("amount").alias("median_amount"))
    )


def find_price_outliers(
    silver: DataFrame, factor: float = 10, min_rows: int = 5, slices: int | None = None
) -> DataFrame:
    """Return rows whose unit price is more than ``factor`` times above or below the product median."""
    amount = col("amount")
    median = col("median_amount")
    direction = when(amount > factor * median, "high").when(
        median > factor * amount, "low"
    )
    return (
        join_lookup(
            _filter_valid_prices(silver),
            compute_median_prices(silver, min_rows, slices),
            ["product"],
            "inner",
        )
        .select(
            "id",
            "customer_name",
            "product",
            amount,
            median,
            direction.alias("direction"),
        )
        .dropna(subset=["direction"])
    )


def _parse_lenient_number(column_name: str, pattern: str, data_type: str) -> Column:
    return translate(regexp_extract(column_name, pattern, 1), ",", ".").try_cast(
        data_type
    )


def suggest_price_repairs(raw_orders: DataFrame) -> DataFrame:
    """Suggest an amount and quantity, where possible, for raw rows with no total after cleaning.

    ``basis`` is ``notation`` if lenient parsing (``$9.49``, ``9,49``, ``2 pcs``) is enough, or
    ``usual_price`` if the amount is imputed from the product median. Quantities are never imputed.
    """
    orders = clean_raw_orders(
        raw_orders.withColumns(
            {f"sent_{name}": col(name) for name in ("amount", "quantity")}
        )
    )
    reparsed_columns = {
        "amount": coalesce(
            "amount",
            finite_or_null(
                _parse_lenient_number("sent_amount", _LENIENT_AMOUNT_PATTERN, "double")
            ),
        ),
        "quantity": coalesce(
            "quantity",
            _parse_lenient_number("sent_quantity", _LENIENT_QUANTITY_PATTERN, "int"),
        ),
    }
    unpriced_orders = orders.filter(isnull("amount") | isnull("quantity")).withColumns(
        reparsed_columns
    )
    amount = coalesce("amount", "median_amount")
    return (
        join_lookup(unpriced_orders, compute_median_prices(orders), ["product"])
        .select(
            "file_id",
            "line_no",
            amount.alias("amount"),
            "quantity",
            when(isnull("amount"), "usual_price").otherwise("notation").alias("basis"),
        )
        .dropna(subset=["amount", "quantity"])
        .withColumn("total_price", line_total(col("amount"), col("quantity")))
    )
