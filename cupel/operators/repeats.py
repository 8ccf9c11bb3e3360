"""Detect duplicate orders and uploads, and measure their impact on gold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cupel.functions.money import Money
from cupel.operators.clean import normalize_text_fields
from cupel.operators.enrich import prepare_catalog
from cupel.operators.skew import join_large_lookup, join_lookup
from cupel.schemas import ORDER_FIELDS, UPLOAD_SORT_COLUMNS
from cupel.storage import materialize


def newest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in rows.columns if name not in (*keys, *order)]
    newest = F.max(struct(*order, *value_columns)).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def _filter_duplicate_id_rows(raw_orders: DataFrame) -> DataFrame:
    """Return the rows whose id occurs more than once.

    Most ids are unique, so counting on the id alone excludes them before full rows are shuffled.
    """
    orders = normalize_text_fields(raw_orders).dropna(subset=["id"])
    duplicate_ids = materialize(
        orders.groupBy("id").count().filter("count > 1").select("id")
    )
    return join_large_lookup(orders, duplicate_ids, ["id"], "left_semi")


def classify_duplicate_ids(raw_orders: DataFrame) -> DataFrame:
    """Classify each duplicate order id as a copy, a status update or a conflict."""
    content_columns = ("customer_name", "product", "amount", "quantity")
    id_stats = (
        _filter_duplicate_id_rows(raw_orders)
        .groupBy("id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id").alias("uploads"),
            count_distinct(struct(*content_columns, "status")).alias("variants"),
            count_distinct(struct(*content_columns)).alias("contents"),
            F.min("uploaded_at").alias("first_seen"),
            F.max("uploaded_at").alias("last_seen"),
        )
    )
    kind = (
        when(col("variants") == 1, "copy")
        .when(col("contents") == 1, "status_update")
        .otherwise("conflict")
    )
    return id_stats.select(
        "id",
        "row_count",
        "uploads",
        "variants",
        kind.alias("kind"),
        "first_seen",
        "last_seen",
    )


def find_duplicate_files(raw_orders: DataFrame) -> DataFrame:
    """Find uploads with the same lines as an earlier one, in any order, and name the original.

    An upload's fingerprint is its line count and two sums of independent 64-bit line hashes.
    Sums are order-independent, reflect duplicate lines, and merge across tasks at any upload size.
    """
    fields = [coalesce(name, lit("")) for name in ORDER_FIELDS]
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *fields).cast("decimal(20,0)")
        for seed in (1, 2)
    }
    fingerprint_columns = ["row_count", *hashes]
    uploads = materialize(
        raw_orders.groupBy("file_id").agg(
            F.min("uploaded_at").alias("uploaded_at"),
            count("*").alias("row_count"),
            *(F.sum(line_hash).alias(name) for name, line_hash in hashes.items()),
        )
    )
    originals = (
        uploads.groupBy(*fingerprint_columns)
        .agg(
            min_by("file_id", struct("uploaded_at", "file_id")).alias(
                "original_file_id"
            ),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_large_lookup(uploads, originals, fingerprint_columns, "inner")
        .filter("file_id != original_file_id")
        .select("file_id", "original_file_id", "row_count")
    )


def find_overlapping_files(raw_orders: DataFrame) -> DataFrame:
    """Find uploads that duplicate lines of earlier ones, and the main source of those lines.

    Each line is attributed to the first upload containing it, which avoids pairwise comparison.
    Lines without an id cannot be matched.
    """
    lines = materialize(
        _filter_duplicate_id_rows(raw_orders).select(
            struct(*ORDER_FIELDS).alias("line"), "file_id", "uploaded_at"
        )
    )
    line_sources = lines.groupBy("line").agg(
        min_by("file_id", struct("uploaded_at", "file_id")).alias("source_file_id")
    )
    overlaps = (
        join_large_lookup(lines, line_sources, ["line"], "inner")
        .filter("file_id != source_file_id")
        .groupBy("file_id", "source_file_id")
        .count()
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("repeated_rows"),
            F.min(struct(-col("count"), "source_file_id")).alias("main"),
            F.max("count").alias("source_rows"),
        )
    )
    row_counts = raw_orders.groupBy("file_id").agg(count("*").alias("row_count"))
    return row_counts.join(overlaps, "file_id").select(
        "file_id", "row_count", "repeated_rows", "main.source_file_id", "source_rows"
    )


def find_overstated_gold(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find customers whose gold totals change if only the latest cleaned row per order counts.

    ``total_spent`` is ``net_spent`` plus the ``repeat_excess`` from superseded rows and the
    ``catalog_excess`` from products with duplicate catalog entries.
    """
    has_id = isnotnull("id")
    price = Money.of("total_price")
    duplicate_products = (
        prepare_catalog(catalog).groupBy("product").count().filter("count > 1")
    )
    fanout = coalesce("count", lit(1))
    published = join_lookup(orders, duplicate_products, ["product"]).select(
        "customer_name",
        when(has_id, fanout).alias("total_orders"),
        *price.columns("sent"),
        *(price * fanout).columns("total"),
    )
    lines = orders.select("id", "customer_name", "total_price", *UPLOAD_SORT_COLUMNS)
    deduplicated = (
        newest_per_key(lines.filter(has_id), ["id"], UPLOAD_SORT_COLUMNS)
        .unionByName(lines.filter(~has_id))
        .select(
            "customer_name",
            has_id.cast("int").alias("net_orders"),
            *price.columns("net"),
        )
    )
    combined = published.unionByName(deduplicated, allowMissingColumns=True)
    sent, total, net = map(Money.named, ("sent", "total", "net"))
    return (
        combined.groupBy("customer_name")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in combined.columns[1:]))
        .filter(
            (col("total_orders") != col("net_orders")) | ((total - net).amount() != 0)
        )
        .select(
            "customer_name",
            "total_orders",
            "net_orders",
            total.amount().alias("total_spent"),
            net.amount().alias("net_spent"),
            (sent - net).amount().alias("repeat_excess"),
            (total - sent).amount().alias("catalog_excess"),
        )
    )
