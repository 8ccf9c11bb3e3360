"""Exactly-once updates to Parquet tables that tolerate a job failure at any point.

Replacing files is not atomic, so replacement rows are staged first. If a job is interrupted, the
next change completes it from the staged copy, which is cleared after the commit. Table files are
only ever deleted by Spark's own overwrite. Concurrent writers to the same table are not
supported.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cupel import storage
from cupel.errors import ForeignTableError
from cupel.sinks.tables import BATCH_COLUMN, overwrite_parquet, overwrite_partitions
from cupel.sources.tables import create_empty_df, read_table_or_empty

Transform = Callable[[DataFrame], DataFrame]


def _validate_table_folder(spark: SparkSession, path: str, prefix: str) -> None:
    entries = storage.matches(spark, f"{path}/[!_.]*")
    if any(not posixpath.basename(entry).startswith(prefix) for entry in entries):
        raise ForeignTableError(f"{path} holds another table; choose an empty folder")


class CommitLog:
    """A log of the change ids that have been committed to a table."""

    def __init__(self, spark: SparkSession, table_path: str):
        self._spark = spark
        self._folder = f"{table_path}/_changes/applied"

    def __bool__(self) -> bool:
        return storage.exists(self._spark, self._folder)

    def __contains__(self, change_id: object) -> bool:
        return storage.exists(self._spark, self._file(change_id))

    def add(self, change_id: object) -> None:
        storage.write_note(self._spark, self._file(change_id))

    def _file(self, change_id: object) -> str:
        return f"{self._folder}/{quote(str(change_id), safe='')}"


class StagingArea:
    """Uncommitted rows for a table, plus a metadata file written once they are fully staged."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.rows_path = f"{path}/staged"
        self._note_path = f"{path}/staged.json"

    def put(self, rows: DataFrame, *partition_by: str, **metadata: object) -> None:
        overwrite_parquet(rows, self.rows_path, *partition_by)
        metadata_json = json.dumps(
            {"schema": rows.schema.toNullable().toDDL(), **metadata}
        )
        storage.write_note(self._spark, self._note_path, metadata_json)

    def pending(self) -> tuple[DataFrame, dict] | None:
        """Return the staged rows and their metadata, or None if nothing is staged."""
        if not (
            metadata_json := storage.read_metadata_file(self._spark, self._note_path)
        ):
            return None
        metadata = json.loads(metadata_json)
        return (
            read_table_or_empty(self._spark, self.rows_path, metadata["schema"]),
            metadata,
        )

    def clear(self) -> None:
        storage.write_note(self._spark, self._note_path)
        overwrite_parquet(create_empty_df(self._spark, "nothing int"), self.rows_path)


class PartitionedTable:
    """A Parquet table with exactly-once partition overwrites, tracked by change id."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._spark = spark
        self._path = path
        self._column = column
        self._staging = StagingArea(spark, f"{path}/_changes")
        self.applied = CommitLog(spark, path)

    def replace(
        self, change_id: str, rows: DataFrame, covered: Sequence[str] = ()
    ) -> None:
        """Overwrite the partitions that are present in ``rows``.

        Partitions listed in ``covered`` are truncated if they receive no rows.
        """
        self._staging.put(rows, self._column, change_id=change_id, covered=covered)
        self.complete_staged()

    def complete_staged(self) -> None:
        """Commit the staged change, if there is one."""
        if not (pending := self._staging.pending()):
            return
        staged_df, metadata = pending
        overwrite_partitions(staged_df, self._path, self._column)
        for partition_dir in (
            f"{self._column}={value}" for value in metadata["covered"]
        ):
            if not storage.exists(
                self._spark, f"{self._staging.rows_path}/{partition_dir}"
            ):
                overwrite_parquet(
                    staged_df.drop(self._column).limit(0),
                    f"{self._path}/{partition_dir}",
                )
        self.applied.add(metadata["change_id"])
        self._staging.clear()


class CopyOnWriteTable:
    """A table that merges each batch exactly once by rewriting the affected partitions.

    ``partition`` assigns each row to a ``<column>=<value>`` partition. Use this for batches about
    as large as the partitions they affect; for smaller ones, use :class:`MergeOnReadTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        column: str,
        partition: Column,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._column = column
        self._partition = partition.cast("string").alias(column)
        self._table = PartitionedTable(spark, path, column)

    def read(self, partition_values: Sequence[str] | None = None) -> DataFrame:
        """Complete any interrupted commit, then read the table.

        Partial output from a failed first batch is ignored.
        """
        self._table.complete_staged()
        if not self._table.applied:
            return create_empty_df(self._spark, self._schema)
        df = read_table_or_empty(
            self._spark, self._path, f"{self._schema}, {self._column} string"
        )
        filtered_df = (
            df
            if partition_values is None
            else df.filter(col(self._column).isin(partition_values))
        )
        return filtered_df.drop(self._column)

    def has_merged(self, batch_id: object) -> bool:
        """Complete any interrupted commit, then return whether the batch has been merged."""
        self._table.complete_staged()
        return batch_id in self._table.applied

    def merge(
        self, batch_id: object, merge_fn: Transform, partition_values: list[str]
    ) -> bool:
        """Rewrite the given partitions with ``merge_fn``; return False for a replayed batch.

        ``merge_fn`` receives their current rows and must not return rows for other partitions.
        """
        if self.has_merged(batch_id):
            return False
        columns = StructType.fromDDL(self._schema).names
        merged_df = merge_fn(self.read(partition_values)).select(
            *columns, self._partition
        )
        if self._table.applied:
            self._table.replace(str(batch_id), merged_df, partition_values)
        else:  # The initial load has no existing rows to lose, so it skips staging.
            _validate_table_folder(self._spark, self._path, f"{self._column}=")
            overwrite_parquet(merged_df, self._path, self._column)
            self._table.applied.add(batch_id)
        return True


class MergeOnReadTable:
    """A table that appends each batch in reduced form and merges the batches at read time.

    Adding a batch reads no existing data and writes its rows once, so the cost is independent of
    the table's size and age. ``reduce`` must give the same result on partially reduced input, as
    sums and latest-record selection do. :meth:`compact` materializes the merged result.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, reduce: Transform):
        self._spark = spark
        self.path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._reduce = reduce
        self._batches = f"{path}/batches"
        self._started_note = f"{path}/_changes/started"
        self._staging = StagingArea(spark, f"{path}/_changes")
        self.applied = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Return the merged result of all committed batches, even if a compaction is incomplete."""
        if pending := self._staging.pending():
            return pending[0]
        df = read_table_or_empty(
            self._spark, self._batches, f"{self._schema}, {BATCH_COLUMN} string"
        )
        started_batch_id = storage.read_metadata_file(self._spark, self._started_note)
        if started_batch_id and started_batch_id not in self.applied:
            df = df.filter(col(BATCH_COLUMN) != started_batch_id)
        return self._reduce(df.drop(BATCH_COLUMN)).select(*self._columns)

    def add(self, batch_id: int | str, rows: DataFrame) -> bool:
        """Reduce a batch and append it; return False for a replayed batch."""
        if batch_id in self.applied:
            return False
        _validate_table_folder(self._spark, self.path, "batches")
        self._complete_compaction()
        started_batch_id = storage.read_metadata_file(self._spark, self._started_note)
        if started_batch_id and started_batch_id not in self.applied:
            overwrite_parquet(
                create_empty_df(self._spark, self._schema),
                self._folder(started_batch_id),
            )
        storage.write_note(self._spark, self._started_note, str(batch_id))
        overwrite_parquet(
            self._reduce(rows).select(*self._columns), self._folder(batch_id)
        )
        self.applied.add(batch_id)
        return True

    def compact(self) -> None:
        """Replace all batches with their merged result, letting AQE size the files by bytes."""
        _validate_table_folder(self._spark, self.path, "batches")
        self._complete_compaction()
        self._staging.put(self.read().hint("rebalance"))
        self._complete_compaction()

    def _complete_compaction(self) -> None:
        if pending := self._staging.pending():
            compacted_df = pending[0].withColumn(BATCH_COLUMN, lit("compacted"))
            overwrite_parquet(compacted_df, self._batches, BATCH_COLUMN)
            self._staging.clear()

    def _folder(self, batch_id: int | str) -> str:
        return f"{self._batches}/{BATCH_COLUMN}={quote(str(batch_id), safe='')}"
