"""Approximate aggregates from fixed-size mergeable sketches: one scan, shuffling only sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    substring,
)

from cupel.functions.numbers import is_finite
from cupel.operators.skew import salt

# 2**14 registers give a standard error of 0.8%.
REGISTER_BITS = 14
# A KLL sketch of this size has a worst-case rank error of about 1 in 5,000.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches are merged in two stages, so no single task receives one from every input split.
_MERGE_GROUPS = 64


def build_customer_sketches(silver: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog customer ``sketch`` per category and load month."""
    # Add a prefix because the sketch skips empty strings, and an empty name counts as a customer.
    customer_key = concat(lit("#"), "customer_name")
    return (
        silver.withColumn("group", salt(_MERGE_GROUPS))
        .groupBy("category", substring("processed_at", 1, 7).alias("month"), "group")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(customer_key, REGISTER_BITS).alias("sketch"),
        )
        .groupBy("category", "month")
        .agg(F.sum("rows").alias("order_rows"), hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category and month; a null month is the all-months rollup."""
    period = explode(array("month", lit(None)))
    return (
        sketches.withColumn("month", period)
        .groupBy("category", "month")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of ``total_price`` per category."""
    estimates = kll_sketch_get_quantile_double("sketch", lit(list(QUANTILES.values())))
    return (
        silver.filter(is_finite("total_price"))
        .withColumn("group", salt(_MERGE_GROUPS))
        .groupBy("category", "group")
        .agg(
            count("*").alias("value_count"),
            F.min("total_price").alias("min_value"),
            F.max("total_price").alias("max_value"),
            kll_sketch_agg_double("total_price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("category")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns({name: estimates[index] for index, name in enumerate(QUANTILES)})
        .drop("sketch")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find string column values, including null, with a relative frequency of at least ``support``.

    All such values are reported, and none below half that threshold. A frequent-items sketch
    bounds each frequency error to an eighth of ``support``.
    """
    max_items = math.ceil(32 / support)
    unpivoted = df.withColumn("group", salt(_MERGE_GROUPS)).unpivot(
        ["group"], list(columns), "column_name", "value"
    )
    partial_sketches = unpivoted.groupBy("column_name", "group").agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", "value", lit(max_items)).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", "sketch", lit(max_items)).alias("sketch"),
    )
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / support))
    )
    return (
        merged_sketches.select(
            "column_name", "rows", inline(top_k).alias("value", "approx_rows")
        )
        .filter(col("approx_rows") >= 0.75 * support * col("rows"))
        .drop("rows")
    )
