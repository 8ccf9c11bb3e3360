"""Tables that are updated incrementally from each batch of uploads instead of being rebuilt.

The caller assigns each batch an id. Replaying a batch under the same id, e.g. after a failure,
is a no-op, and no batch reads the rows of earlier ones; see :mod:`cupel.sinks.merge`.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from cupel import schemas
from cupel.functions.times import (
    format_run_timestamp,
    format_timestamp_column,
    timestamp_literal,
)
from cupel.operators import editions, summary
from cupel.operators.clean import clean_raw_orders, nullify_empty_fields
from cupel.operators.repeats import newest_per_key
from cupel.operators.skew import join_large_lookup
from cupel.sinks.merge import MergeOnReadTable, CopyOnWriteTable
from cupel.sinks.tables import append_batch


class IncrementalGold:
    """Gold stored as partial aggregates, so new silver rows can be merged in incrementally."""

    # Stored as booleans and a timestamp, because strings would force a sort-based aggregation.
    MARKS = ("was_there", "was_added", "updated_at")
    SCHEMA = (
        "customer_name string, total_orders bigint, priced_rows bigint, spent_cents decimal(38,0), "
        "spent_excess double, was_there boolean, was_added boolean, updated_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, self.SCHEMA, self._add_up)

    def read(self) -> DataFrame:
        """Return gold with the ``change`` since initial load: inserted, updated or unchanged."""
        change_type = (
            when(~col("was_there"), "inserted")
            .when(col("was_added"), "updated")
            .otherwise("unchanged")
        )
        gold = summary.with_spend_measures(self._table.read())
        gold = gold.withColumn(
            "last_updated", format_timestamp_column(col("updated_at"))
        )
        return gold.select(*schemas.GOLD_COLUMNS, change_type.alias("change"))

    def start(self, silver: DataFrame, run_time: datetime | None = None) -> bool:
        """Run the initial load from the existing silver rows, which are never read again."""
        return self._table.add("start", self._tallies(silver, False, run_time))

    def add(
        self, batch_id: int, silver: DataFrame, run_time: datetime | None = None
    ) -> bool:
        """Merge a batch of new silver rows, upserting their customers."""
        return self._table.add(batch_id, self._tallies(silver, True, run_time))

    def compact(self) -> None:
        """Compact the per-batch rows into one row per customer to make reads cheaper."""
        self._table.compact()

    def _tallies(
        self, silver: DataFrame, is_new: bool, run_time: datetime | None
    ) -> DataFrame:
        audit_values = (
            lit(not is_new),
            lit(is_new),
            lit(format_run_timestamp(run_time)).cast("timestamp_ntz"),
        )
        return summary.to_partial_aggregates(silver).withColumns(
            dict(zip(self.MARKS, audit_values))
        )

    def _add_up(self, partials: DataFrame) -> DataFrame:
        audit_exprs = (F.max(name).alias(name) for name in self.MARKS)
        return partials.groupBy("customer_name").agg(
            *summary.partial_merge_exprs(), *audit_exprs
        )


class CurrentOrders:
    """A table of the latest row per order id. Rows without an id go to a side table."""

    SCHEMA = (
        "id string, customer_name string, product string, amount double, quantity int, "
        "total_price double, status string, file_id bigint, uploaded_at timestamp_ntz, "
        "line_no bigint"
    )

    def __init__(self, spark: SparkSession, path: str, side_path: str):
        deduplicate = partial(
            newest_per_key, keys=["id"], order=schemas.UPLOAD_SORT_COLUMNS
        )
        self._table = MergeOnReadTable(spark, path, self.SCHEMA, deduplicate)
        self._side_path = side_path

    def read(self) -> DataFrame:
        return self._table.read().drop("line_no")

    def upsert(self, batch_id: int, raw_orders: DataFrame) -> bool:
        """Upsert orders by upload time, so late-arriving data never overwrites a newer row."""
        if batch_id in self._table.applied:
            return False
        cleaned = clean_raw_orders(raw_orders)
        append_batch(cleaned.filter(isnull("id")), self._side_path, batch_id)
        return self._table.add(
            batch_id, cleaned.dropna(subset=["id"]).drop("object_key")
        )

    def compact(self) -> None:
        """Remove superseded rows from the data files."""
        self._table.compact()


class SyncedUploads:
    """A table of the order lines from the latest version of each file still in the bucket.

    The manifest has one row per such upload, so it is never larger than the bucket listing.
    A line is visible only while its upload is in the manifest.
    """

    UPLOAD = ("object_key", "uploaded_at", "file_id", "loaded_by")
    MANIFEST = (
        "object_key string, uploaded_at timestamp_ntz, file_id bigint, loaded_by bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        single_partition = lit("current")
        self._manifest = CopyOnWriteTable(
            spark, f"{path}/manifest", self.MANIFEST, "uploads", single_partition
        )
        schema = f"{schemas.RAW_ORDERS}, loaded_by bigint"
        self._lines = MergeOnReadTable(
            spark, f"{path}/lines", schema, self._in_manifest
        )

    def read(self) -> DataFrame:
        return self._lines.read().drop("loaded_by")

    def sync(self, batch_id: int, raw_orders: DataFrame, listing: DataFrame) -> bool:
        """Load complete uploads; drop rows of replaced files and of objects not in ``listing``."""
        if batch_id in self._lines.applied:
            return False
        loaded_by = lit(batch_id).cast("bigint")
        incoming = nullify_empty_fields(raw_orders).withColumn("loaded_by", loaded_by)

        def update_manifest(manifest: DataFrame) -> DataFrame:
            # If an upload is redelivered, its existing manifest entry takes precedence.
            uploads = manifest.withColumn("stored", lit(True)).unionByName(
                incoming.select(*self.UPLOAD)
                .distinct()
                .withColumn("stored", lit(False))
            )
            latest = newest_per_key(
                uploads, ["object_key"], ["uploaded_at", "file_id", "stored"]
            )
            return latest.join(listing, "object_key", "left_semi")

        self._manifest.merge(batch_id, update_manifest, ["current"])
        return self._lines.add(batch_id, incoming)

    def compact(self) -> None:
        """Remove the lines of replaced and deleted uploads from the data files."""
        self._lines.compact()

    def _in_manifest(self, lines: DataFrame) -> DataFrame:
        return join_large_lookup(lines, self._manifest.read(), self.UPLOAD, "left_semi")


class CatalogHistory:
    """SCD Type 2 history of the catalog, with each version valid over ``[valid_from, valid_to)``.

    Versions are partitioned by end date, so merging an edition leaves older partitions untouched.
    """

    SCHEMA = f"{schemas.CATALOG}, valid_from timestamp_ntz, valid_to timestamp_ntz"

    def __init__(self, spark: SparkSession, path: str):
        end_date = coalesce(col("valid_to").cast("date").cast("string"), lit("never"))
        self._table = CopyOnWriteTable(spark, path, self.SCHEMA, "ended", end_date)

    def read(self) -> DataFrame:
        return self._table.read()

    def apply(self, catalog_editions: DataFrame) -> int:
        """Merge new editions, oldest first, and return the number merged."""
        merged_count = 0
        for published_at in editions.iter_publication_times(catalog_editions):
            if self._table.has_merged(published_at):
                continue
            if not merged_count:
                self._require_next(published_at)
            self._merge(catalog_editions, published_at)
            merged_count += 1
        return merged_count

    def _merge(self, catalog_editions: DataFrame, published_at: datetime) -> None:
        edition = catalog_editions.filter(
            col("published_at") == timestamp_literal(published_at)
        )
        self._table.merge(
            published_at,
            lambda history: editions.update_scd2_history(
                history, edition, published_at
            ),
            ["never", published_at.date().isoformat()],
        )

    def _require_next(self, published_at: datetime) -> None:
        (watermark,) = (
            self.read().agg(F.max(greatest("valid_from", "valid_to"))).first()
        )
        if watermark is not None and published_at < watermark:
            raise ValueError(
                f"the edition of {published_at} is older than the history, now at {watermark}"
            )
