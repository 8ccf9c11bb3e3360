"""Aggregate silver to gold: order count, total spend and average order value per customer.

All aggregates are counts or sums, so a hot customer key is combined on the map side and
reaches the shuffle as one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from cupel.functions.money import Money
from cupel.schemas import GOLD_COLUMNS, GOLD_MEASURES

PARTIAL_AGG_COLUMNS = ("total_orders", "priced_rows", "spent_cents", "spent_excess")


def to_partial_aggregates(
    silver: DataFrame, keys: Sequence[str] = ("customer_name",)
) -> DataFrame:
    """Map each row to partial aggregates: one order if it has an id, and its cents if priced."""
    return silver.select(*keys, "id", *Money.of("total_price").columns("spent")).select(
        *keys,
        isnotnull("id").cast("bigint").alias("total_orders"),
        isnotnull("spent_cents").cast("bigint").alias("priced_rows"),
        "spent_cents",
        "spent_excess",
    )


def partial_merge_exprs() -> list[Column]:
    """Return expressions that merge the partial aggregates of rows, batches or finer groups."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGG_COLUMNS]


def compute_partial_aggregates(
    silver: DataFrame, keys: Sequence[str] = ("customer_name",)
) -> DataFrame:
    """Compute the additive aggregates that the gold measures are derived from, per group."""
    return (
        to_partial_aggregates(silver, keys).groupBy(*keys).agg(*partial_merge_exprs())
    )


def with_spend_measures(partials: DataFrame) -> DataFrame:
    """Add ``total_spent`` and ``avg_order_value``, both null for groups with no priced rows.

    The order count covers rows with an id and the average covers rows with a line total, so the
    average may differ from ``total_spent / total_orders``.
    """
    spent = Money.named("spent")
    return partials.withColumns(
        {
            "total_spent": spent.amount(),
            "avg_order_value": spent.mean(col("priced_rows")),
        }
    )


def summarize(silver: DataFrame, keys: Sequence[str] = ("customer_name",)) -> DataFrame:
    """Compute the three gold measures per group, including groups with a null key."""
    return with_spend_measures(compute_partial_aggregates(silver, keys)).select(
        *keys, *GOLD_MEASURES
    )


def to_gold(silver: DataFrame, run_timestamp: str) -> DataFrame:
    """Build the per-customer summary, with the run timestamp as ``last_updated``."""
    return summarize(silver).withColumn("last_updated", lit(run_timestamp))


def to_exact_gold(silver: DataFrame, run_timestamp: str) -> DataFrame:
    """Build gold and append the exact sums that ``total_spent`` rounds to a double."""
    gold = with_spend_measures(compute_partial_aggregates(silver)).withColumn(
        "last_updated", lit(run_timestamp)
    )
    return gold.select(*GOLD_COLUMNS, "spent_cents", "spent_excess")
