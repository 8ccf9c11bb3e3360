"""Read Parquet uploads as one DataFrame per schema.

Schema merging would add each file's missing columns as nulls, breaking the column aliases and
defaults that depend on which columns a feed has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cupel import storage
from cupel.operators.clean import KNOWN_COLUMNS

# binaryFile only reads entire files. Above this size it is cheaper to let Spark read the footer.
_FETCHED_WHOLE_BYTES = 32 * 1024 * 1024


def _read_small_file_layouts(files: DataFrame) -> DataFrame:
    """Return each file's ``path`` and ``layout`` (the names and types of its known columns)."""
    known_columns = set(KNOWN_COLUMNS)

    # Defined locally so that it is serialized by value with the task.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schemas = (
                pq.read_schema(pa.BufferReader(c.as_buffer())) for c in batch["content"]
            )
            layouts = [
                str(
                    sorted(
                        (f.name, str(f.type))
                        for f in schema
                        if f.name.lower() in known_columns
                    )
                )
                for schema in schemas
            ]
            yield pa.record_batch({"path": batch["path"], "layout": layouts})

    return files.select("path", "content").mapInArrow(
        read_footers, "path string, layout string"
    )


def read_by_layout(
    spark: SparkSession, path: str | list[str], **options: str
) -> list[DataFrame]:
    """Read the files matching ``path`` and reader ``options``, grouped by schema.

    Only paths and layouts are collected; Spark's reader needs the paths on the driver anyway.
    """
    files = spark.read.load(path, "binaryFile", **options)
    if files.select("path").isEmpty():
        return []
    is_small = col("length") <= _FETCHED_WHOLE_BYTES
    large_files = files.filter(~is_small).select("path", lit(None))
    paths_by_layout = defaultdict(list)
    for file_path, layout in (
        _read_small_file_layouts(files.filter(is_small)).union(large_files).collect()
    ):
        file_path = storage.escape_glob(file_path)
        paths_by_layout[layout or spark.read.parquet(file_path).schema.json()].append(
            file_path
        )
    return [
        spark.read.parquet(*sorted(paths))
        for _, paths in sorted(paths_by_layout.items())
    ]
