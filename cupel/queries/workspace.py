"""Scratch workspace that stages a data lake snapshot in the input layout a job expects."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, when

from cupel import schemas, storage
from cupel.functions.object_keys import RAW_PREFIX, is_hidden, key_format
from cupel.operators.clean import nullify_empty_fields
from cupel.sinks.tables import export_csv, overwrite_parquet, overwrite_silver
from cupel.sources.tables import load

# A fixed run time keeps the audit timestamps, and therefore the results, reproducible.
RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)


class Workspace:
    """A new directory in the shared scratch space for one run over the tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir
        self.root = storage.new_scratch_path(spark, "run")
        self.silver = self.path("silver")
        self.gold = self.path("gold")
        self.checkpoint = self.path("checkpoint")
        # Whether any exported CSV field contains a line break.
        self.multi_line = False

    @cached_property
    def bucket(self) -> str:
        """The input root, holding copies of the snapshot that are deleted on application exit."""
        return f"{storage.create_temp_dir(self._spark, 'input')}/bucket"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return load(self._spark, self._data_dir, name)

    def export(self, df: DataFrame, directory: str, **options: str) -> str:
        """Write a DataFrame as CSV files to a directory in the bucket and return its path."""
        path = f"{self.bucket}/{directory}"
        self.multi_line |= export_csv(df, path, **options)
        return path

    def export_orders(self, directory: str = "raw") -> str:
        return self.export(
            self.table("raw_orders").select(*schemas.ORDER_FIELDS), directory
        )

    def export_uploads(self) -> None:
        """Export the orders under the raw prefix, choosing format and location by object key."""
        key = col("object_key")
        extension = coalesce(
            key_format(key, ("json", "parquet", "gz", "csv")), lit("txt")
        )
        kind = when(is_hidden(key), "hidden").when(
            key.rlike(r"^[^/]*/[^/]+\z"), extension
        )
        raw_orders = nullify_empty_fields(self.table("raw_orders")).filter(
            key.startswith(RAW_PREFIX)
        )
        staging_path = storage.create_temp_dir(self._spark, "uploads")
        uploads = raw_orders.select(
            *schemas.ORDER_FIELDS, kind.otherwise("nested").alias("kind")
        )
        uploads = overwrite_parquet(uploads, staging_path, "kind")

        def select_orders(upload_kind: str) -> DataFrame:
            return uploads.filter(col("kind") == upload_kind).select(
                *schemas.ORDER_FIELDS
            )

        self.export(select_orders("csv"), "raw")
        self.export(select_orders("gz"), "raw", compression="gzip")
        self.export(select_orders("txt"), "raw", extension="txt")
        self.export(select_orders("hidden"), "raw/_hidden")
        self.export(select_orders("nested"), "raw/nested")
        select_orders("json").write.json(
            f"{self.bucket}/raw", mode="append", ignoreNullFields=False
        )
        select_orders("parquet").write.parquet(f"{self.bucket}/raw", mode="append")

    def export_catalog(self) -> str:
        return self.export(self.table("product_catalog"), "catalog")

    def store_archive(self) -> str:
        """Write the silver archive, partitioned by status, and return its path."""
        overwrite_silver(self.table("silver_archive"), self.silver)
        return self.silver

    def upload_batches(self, num_batches: int = 3) -> list[DataFrame]:
        """Split the raw orders into consecutive batches of similar size, keeping uploads intact."""
        orders = self.table("raw_orders")
        percentiles = [i / num_batches for i in range(1, num_batches)]
        (split_points,) = orders.agg(
            percentile_approx("file_id", percentiles, 100)
        ).first()
        bounds = [-(2**63), *sorted(set(split_points or ())), 2**63]
        return [
            orders.filter(col("file_id").between(low, high - 1))
            for low, high in pairwise(bounds)
            if low < high
        ]
