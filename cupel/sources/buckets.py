"""Readers for object store bucket listings and event notification files."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    substr,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from cupel import schemas, storage
from cupel.functions.text import has_content
from cupel.functions.times import to_utc_ntz


def _list_hidden_files(spark: SparkSession, root: str) -> set[tuple[str, int, int]]:
    """List, level by level, the files Spark ignores because of their file or directory name."""
    level_glob = storage.escape_glob(root)
    hidden_files = set()
    while storage.glob_exists(spark, f"{level_glob}/*"):
        hidden_files.update(
            storage.iter_files(spark, f"{level_glob}/{{[_.]*,*._COPYING_}}")
        )
        level_glob += "/[!_.]*"
    return hidden_files


def list_objects(spark: SparkSession, root: str, bucket: str = "") -> DataFrame:
    """List the files under ``root`` in the ``bucket_listing`` schema without opening them.

    Spark's scan omits empty and hidden files, so those few are looked up individually.
    """
    root = storage.qualify_path(spark, root)
    files = spark.read.load(
        storage.escape_glob(root), "binaryFile", recursiveFileLookup=True
    )
    skipped_files = _list_hidden_files(spark, root)
    listing = files.select(
        "path", "length", unix_millis("modificationTime").alias("millis")
    )
    if listing.count() < len(files._jdf.inputFiles()):
        input_paths = [
            unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()
        ]
        empty_files = spark.createDataFrame(pa.table({"path": input_paths})).join(
            listing, "path", "left_anti"
        )
        for (path,) in empty_files.collect():
            skipped_files.update(storage.iter_files(spark, storage.escape_glob(path)))
    if skipped_files:
        columns = dict(zip(listing.columns, zip(*skipped_files)))
        listing = listing.union(spark.createDataFrame(pa.table(columns))).distinct()
    return listing.select(
        xxhash64("path", "millis").alias("file_id"),
        lit(bucket).alias("bucket"),
        substr("path", lit(len(root) + 2)).alias("object_key"),
        col("length").alias("size_bytes"),
        to_utc_ntz(timestamp_millis("millis")).alias("uploaded_at"),
    )


def read_events(
    spark: SparkSession, path: str, file_format: str = "json", stream: bool = False
) -> DataFrame:
    """Read notifications in the ``file_events`` schema, as a batch or as a file stream.

    JSON files contain one raw object store payload per line. Identical payloads share an
    ``event_id``. ``event_time`` comes from the payload and ``sent_at`` from the file's
    modification time. Files in other formats must already match the schema.
    """
    reader = spark.readStream if stream else spark.read
    if file_format != "json":
        return reader.load(path, file_format, schemas.FILE_EVENTS)
    payload = col("value")
    payload_times = (
        get_json_object(payload, json_path)
        for json_path in ("$.Records[0].eventTime", "$.time")
    )
    lines = reader.text(path).filter(has_content(payload))
    events = lines.withColumn(
        "event_time", coalesce(*payload_times).try_cast("timestamp_ntz")
    )
    return events.select(
        xxhash64(payload).alias("event_id"),
        "event_time",
        to_utc_ntz(col("_metadata.file_modification_time")).alias("sent_at"),
        payload.alias("payload"),
    )
