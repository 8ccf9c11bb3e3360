"""Entity resolution for name variants and aliases that split one customer across gold rows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    pandas_udf,
    regexp_replace,
    struct,
)

from cupel.operators.components import connected_components
from cupel.operators.skew import join_large_lookup
from cupel.storage import materialize


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC and remove spaces, tabs and non-breaking spaces."""

    # Spark has no built-in Unicode normalization. The UDF is nested so it is serialized with the task.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return regexp_replace(to_lowercase_nfc(name), "[ \t\xa0]", "")


def _get_names_sharing_ids(named_orders: DataFrame) -> DataFrame:
    """Return distinct ``(id, customer_name)`` pairs for order IDs with multiple customer names."""
    shared_ids = materialize(
        named_orders.dropna(subset=["id"])
        .groupBy("id")
        .agg((F.min("customer_name") != F.max("customer_name")).alias("shared"))
        .where("shared")
        .select("id")
    )
    return materialize(
        join_large_lookup(named_orders, shared_ids, ["id"], "left_semi").distinct()
    )


def resolve_customer_identities(orders: DataFrame) -> DataFrame:
    """Transitively group customer names in cleaned orders by shared order ID or normalized name.

    Each name is mapped to its group's most frequent name. Edges connect names to order IDs rather
    than to each other, so the edge count grows at most linearly with the row count.
    """
    named_orders = orders.where(col("customer_name") != "").select(
        "id", "customer_name"
    )
    name_counts = materialize(
        named_orders.groupBy("customer_name")
        .agg(count("*").alias("order_rows"))
        .withColumn("node", normalize_name(col("customer_name")))
    )
    # Normalized names contain no spaces, so they cannot collide with "order <id>" nodes.
    edges = join_large_lookup(
        _get_names_sharing_ids(named_orders), name_counts, ["customer_name"]
    ).select(col("node").alias("a"), concat(lit("order "), "id").alias("b"))

    members = join_large_lookup(
        name_counts, connected_components(edges), ["node"]
    ).withColumn("component", coalesce("component", "node"))
    most_frequent_name = min_by(
        "customer_name", struct(-col("order_rows"), "customer_name")
    )
    groups = materialize(
        members.groupBy("component")
        .agg(most_frequent_name.alias("canonical_name"), count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return join_large_lookup(members, groups, ["component"]).select(
        "customer_name",
        coalesce("canonical_name", "customer_name").alias("canonical_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "order_rows",
    )
