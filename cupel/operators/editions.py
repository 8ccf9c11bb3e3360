"""Catalog versioning. Each distinct ``published_at`` identifies a full snapshot, or edition."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from cupel.functions.times import timestamp_literal
from cupel.operators import enrich
from cupel.operators.skew import join_large_lookup, with_running_totals
from cupel.storage import materialize

CATALOG_ENTRY_COLUMNS = ("product", "category", "supplier", "unit_cost")


def iter_publication_times(editions: DataFrame) -> Iterator[datetime]:
    """Yield distinct publication times in ascending order, collecting one at a time."""
    remaining = times = materialize(editions.select("published_at").distinct())
    while published_at := remaining.agg(F.min("published_at")).first()[0]:
        yield published_at
        remaining = times.filter(col("published_at") > timestamp_literal(published_at))


def _build_timeline(editions: DataFrame, *timestamp_dfs: DataFrame) -> DataFrame:
    """Map each distinct ``time`` to the 1-based ``number`` of the edition in effect.

    Includes the publication times, flagged as ``published``, and the times in the single-column
    ``timestamp_dfs``.
    """
    times = editions.select(
        col("published_at").alias("time"), lit(1).alias("published")
    )
    for timestamp_df in timestamp_dfs:
        times = times.union(timestamp_df.withColumn("published", lit(0)))
    distinct_times = times.groupBy("time").agg(F.max("published").alias("published"))
    running_counts = with_running_totals(distinct_times, [], ["time"], ["published"])
    edition_number = col("running_published").alias("number")
    return materialize(running_counts.select("time", "published", edition_number))


def _get_edition_numbers(timeline: DataFrame) -> DataFrame:
    return timeline.filter("published = 1").select(
        col("time").alias("published_at"), "number"
    )


def _with_edition_numbers(
    catalog: DataFrame, editions: DataFrame, edition_numbers: DataFrame
) -> DataFrame:
    """Return all entries with their edition ``number``. The deployed catalog is edition 0."""
    published = join_large_lookup(editions, edition_numbers, ["published_at"])
    deployed = catalog.select(lit(0).alias("number"), *CATALOG_ENTRY_COLUMNS)
    entries = deployed.unionByName(published.select(*deployed.columns))
    return enrich.prepare_catalog(entries).dropna(subset=["product"])


def diff_editions(catalog: DataFrame, editions: DataFrame) -> DataFrame:
    """Return product changes between consecutive editions, flagging those that affect silver.

    Each row is counted as "after" in its own edition and "before" in the next. Unchanged rows have
    equal counts, so multisets are compared without a join or collecting a product's rows.
    """
    edition_numbers = _get_edition_numbers(_build_timeline(editions))
    offset = col("ahead")
    comparison_rows = (
        _with_edition_numbers(catalog, editions, edition_numbers)
        .withColumn("ahead", explode(lit([0, 1])))
        .select(
            (col("number") + offset).alias("number"), *CATALOG_ENTRY_COLUMNS, offset
        )
        .filter(col("number").between(1, edition_numbers.agg(F.max("number")).scalar()))
    )
    before = col("rows_before")
    after = col("rows_after")
    count_aggs = [F.sum(before).alias("rows_before"), F.sum(after).alias("rows_after")]
    product_diffs = (
        comparison_rows.groupBy("number", *CATALOG_ENTRY_COLUMNS)
        .agg(F.sum(offset).alias("rows_before"), F.sum(1 - offset).alias("rows_after"))
        .groupBy("number", "product", "category", "supplier")
        .agg(*count_aggs, bool_or(before != after).alias("differs"))
        .groupBy("number", "product")
        .agg(
            *count_aggs,
            bool_or("differs").alias("differs"),
            bool_or(before != after).alias("affects_silver"),
        )
    )
    change_type = (
        when(before == 0, "added").when(after == 0, "removed").otherwise("changed")
    )
    return join_large_lookup(
        product_diffs.filter("differs"), edition_numbers, ["number"]
    ).select(
        "published_at",
        "product",
        change_type.alias("change"),
        "rows_before",
        "rows_after",
        "affects_silver",
    )


def update_scd2_history(
    history: DataFrame, edition: DataFrame, published_at: datetime
) -> DataFrame:
    """Merge an edition into the SCD Type 2 history, closing absent versions and opening new ones."""
    effective_at = timestamp_literal(published_at)
    is_current = isnull("valid_to")
    incoming = (
        enrich.prepare_catalog(edition)
        .dropna(subset=["product"])
        .select(
            *CATALOG_ENTRY_COLUMNS,
            effective_at.alias("valid_from"),
            lit(True).alias("listed"),
        )
    )
    merged = (
        history.filter(is_current)
        .select(*CATALOG_ENTRY_COLUMNS, "valid_from", lit(False).alias("listed"))
        .unionByName(incoming)
        .groupBy(*CATALOG_ENTRY_COLUMNS)
        .agg(
            F.min("valid_from").alias("valid_from"),
            when(~bool_or("listed"), effective_at).alias("valid_to"),
        )
    )
    return merged.unionByName(history.filter(~is_current))


def enrich_as_of(
    orders: DataFrame, catalog: DataFrame, editions: DataFrame
) -> DataFrame:
    """Add ``edition``, ``category`` and ``supplier`` as of each order's upload time.

    Each distinct upload time is first mapped to its edition, which reduces the as-of join to
    equi-joins. Orders that predate all editions use the deployed catalog and get a null ``edition``.
    """
    timeline = _build_timeline(editions, orders.select("uploaded_at"))
    edition_numbers = _get_edition_numbers(timeline)
    effective_editions = timeline.select(col("time").alias("uploaded_at"), "number")
    orders_with_number = join_large_lookup(orders, effective_editions, ["uploaded_at"])
    orders_with_edition = join_large_lookup(
        orders_with_number, edition_numbers.toDF("edition", "number"), ["number"]
    )
    entries = _with_edition_numbers(catalog, editions, edition_numbers).drop(
        "unit_cost"
    )
    enriched_columns = {
        "category": enrich.silver_category(),
        "supplier": enrich.silver_supplier(),
    }
    joined = join_large_lookup(
        orders_with_edition, materialize(entries), ["number", "product"]
    )
    return joined.withColumns(enriched_columns).drop("number")


def get_supplier_corrections(editions: DataFrame) -> DataFrame:
    """Return one ``repair`` per product in the latest edition: the first by supplier, then category."""
    latest_published_at = editions.agg(F.max("published_at")).scalar()
    entries = enrich.prepare_catalog(
        editions.filter(col("published_at") == latest_published_at)
    )
    sort_key = struct("supplier", isnull("category").alias("uncategorized"), "category")
    return (
        entries.dropna(subset=["product", "supplier"])
        .groupBy("product")
        .agg(F.min(sort_key).alias("repair"))
    )


def apply_corrections(silver: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply supplier and category corrections by product, flagging changed rows as ``repaired``."""
    corrected_columns = {
        name: coalesce(f"repair.{name}", name) for name in ("supplier", "category")
    }
    same_supplier, same_category = (
        value.eqNullSafe(col(name)) for name, value in corrected_columns.items()
    )
    return (
        join_large_lookup(silver, corrections, ["product"])
        .withColumns(
            {**corrected_columns, "repaired": ~(same_supplier & same_category)}
        )
        .drop("repair")
    )
