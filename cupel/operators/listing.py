"""Queries over an object listing of ``(bucket, object_key, size_bytes, uploaded_at)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    count,
    count_if,
    equal_null,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    when,
)

from cupel.functions.object_keys import (
    RAW_PREFIX,
    is_data_file,
    is_folder_marker,
    is_hidden,
    key_format,
)
from cupel.operators.events import extract_object_changes
from cupel.operators.skew import join_lookup, with_running_totals

SMALL_FILE_BYTES = 1024 * 1024

# Spark's readers skip names that start with an underscore or a dot.
_VISIBLE_NAME_PATTERN = r"[^/_.][^/]*"
_INPUT_MODES = ["raw_folder", "root_csv", "skip"]


def input_files(listing: DataFrame) -> DataFrame:
    """Select the data files in each bucket's raw folder, falling back to CSV files at its root.

    A bucket with neither gets one row with mode ``skip``.
    """
    key = col("object_key")
    raw_folder, root_csv, skip = range(len(_INPUT_MODES))
    ranked = listing.select(
        "bucket",
        "object_key",
        when(
            key.rlike(rf"^{RAW_PREFIX}{_VISIBLE_NAME_PATTERN}\z") & is_data_file(key),
            raw_folder,
        )
        .when(key.rlike(rf"^{_VISIBLE_NAME_PATTERN}\.csv\z"), root_csv)
        .otherwise(skip)
        .alias("choice"),
    )
    mode_index = col("choice")
    bucket_modes = ranked.groupBy("bucket").agg(F.min(mode_index).alias("choice"))
    files = join_lookup(
        ranked.filter(mode_index != skip),
        bucket_modes,
        ["bucket", "choice"],
        "left_semi",
    )
    return files.unionByName(
        bucket_modes.filter(mode_index == skip), allowMissingColumns=True
    ).select(
        "bucket",
        "object_key",
        get(lit(_INPUT_MODES), mode_index).alias("mode"),
        key_format(key).alias("format"),
    )


def _folder(key: Column) -> Column:
    return regexp_extract(key, r"(?s)^.*/", 0)


def compute_folder_usage(
    listing: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compute recursive file, byte and small-file totals per bucket and folder. The root is ``''``.

    Objects are pre-aggregated by parent folder, so only subtotals are rolled up to ancestors.
    """
    key = col("object_key")
    folder_totals = (
        listing.filter(~is_folder_marker(key))
        .groupBy("bucket", _folder(key).alias("path"))
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
            F.max("uploaded_at").alias("last_upload"),
        )
    )
    totals_with_segments = folder_totals.withColumn(
        "steps", regexp_extract_all("path", lit("[^/]*/"), 0)
    )
    return (
        totals_with_segments.withColumn(
            "depth", explode(sequence(lit(0), F.size("steps")))
        )
        .groupBy(
            "bucket",
            array_join(F.slice("steps", 1, "depth"), "").alias("folder"),
            "depth",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("file_count", "total_bytes", "small_files")
            ),
            F.max("last_upload").alias("last_upload"),
        )
    )


def plan_compaction_groups(
    listing: DataFrame, target_bytes: int, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Group small data files with the same folder and format for compaction.

    Files are sorted by key and split into groups at every ``target_bytes`` of cumulative size, so
    each group is a key range that exceeds the target by less than one small file. Single-file
    groups are skipped. Hidden files are excluded because compaction would expose them as data.
    """
    key = col("object_key")
    size = col("size_bytes")
    partition_columns = ["bucket", "folder", "format"]
    small_files = listing.filter(
        is_data_file(key) & ~is_hidden(key) & (size < small_file_bytes)
    ).select(
        "bucket",
        _folder(key).alias("folder"),
        key_format(key).alias("format"),
        key,
        size,
    )
    start_offset = col("running_size_bytes") - size
    return (
        with_running_totals(
            small_files, partition_columns, ["object_key"], ["size_bytes"]
        )
        .groupBy(
            *partition_columns,
            call_function("div", start_offset, lit(target_bytes)).alias("group_no"),
        )
        .agg(
            count("*").alias("file_count"),
            F.sum(size).alias("total_bytes"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
        .filter("file_count > 1")
    )


def reconcile_with_events(listing: DataFrame, events: DataFrame) -> DataFrame:
    """Find listed objects with no creation event, and missing objects with no deletion event.

    Both inputs share one aggregation, so frequently overwritten keys are partially aggregated
    before the shuffle.
    """
    is_creation = col("created")
    event_time = col("event_time")
    objects = (
        extract_object_changes(events)
        .unionByName(listing, allowMissingColumns=True)
        .groupBy("bucket", "object_key")
        .agg(
            F.max(when(is_creation, event_time)).alias("last_created"),
            F.max(when(~is_creation, event_time)).alias("last_deleted"),
            F.max("uploaded_at").alias("uploaded_at"),
        )
    )
    uploaded_at = col("uploaded_at")
    last_created = col("last_created")
    has_create_event = equal_null(last_created >= uploaded_at, lit(True))
    has_delete_event = equal_null(col("last_deleted") >= last_created, lit(True))
    finding = when(uploaded_at.isNotNull() & ~has_create_event, "unannounced").when(
        uploaded_at.isNull() & last_created.isNotNull() & ~has_delete_event, "vanished"
    )
    return objects.select(
        "bucket", "object_key", finding.alias("finding"), "last_created", "uploaded_at"
    ).dropna(subset=["finding"])
