"""Read CSV and JSON Lines uploads as blocks of lines, each paired with its file's header.

Spark's readers apply one schema to every file in a scan. Each upload can have a different schema,
so the files are read as text into one DataFrame with these columns:

* ``file_id``: the file identifier;
* ``format``: csv or json based on the file extension, otherwise null;
* ``header``: the column names from the first non-blank line of a CSV file;
* ``lines``: a block of non-blank data lines. A file with no data lines yields one empty block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from cupel.functions.csv_text import field_value, split_csv_fields
from cupel.functions.evaluation import with_pushdown_barrier, let
from cupel.functions.object_keys import key_format
from cupel.functions.text import split_non_blank_lines, has_content
from cupel.operators.skew import join_lookup, repartition_for_parallelism
from cupel.sizing import get_shuffle_partitions
from cupel.sources.raw_files import recursive_read_options
from cupel.storage import materialize

Materializer = Callable[[DataFrame], DataFrame]

TEXT_FORMATS = ("csv", "json")
BLOCK_SIZE = 100_000

# With quoting disabled and two Unicode noncharacters as the delimiter, the CSV reader returns whole
# lines. It is used because it skips each file's header by position, whichever task reads it.
_CSV_LINE_READ_OPTIONS = {
    "header": "true",
    "sep": "\ufdd0\ufdd1",
    "quote": "",
    "nullValue": "\ufdd0\ufdd1",
}


def _parse_header(header_line: Column) -> Column:
    return transform(split_csv_fields(header_line), field_value)


def _split_into_chunks(body: Column, is_csv: Column, size: int) -> Column:
    """Split a file at the next newline after every ``size`` characters, repeating its header."""

    def split_body(header: Column) -> Column:
        data = substr(body, length(header) + 1)
        chunks = regexp_extract_all(data, lit(rf"(?s).{{1,{size}}}+[^\n]*+\n?|\A\z"), 0)
        return transform(chunks, lambda chunk: concat(header, chunk))

    header = when(is_csv, regexp_extract(body, r"\A\s*+[^\n]*+\n?", 0)).otherwise("")
    return when(octet_length(body) > size, let(header, split_body)).otherwise(
        array(body)
    )


def split_uploads_into_blocks(
    uploads: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Split files stored as ``(file_id, object_key, body)`` rows into blocks.

    Small files are parsed by the task that reads them. Large files are only split there, and
    their blocks are repartitioned for parallel parsing.
    """
    is_csv = col("format") == "csv"
    lines = col("lines")
    chunks = when(
        isnotnull("format"), _split_into_chunks(col("body"), is_csv, block_size)
    )
    files = uploads.withColumn("format", key_format(col("object_key"), TEXT_FORMATS))
    is_large = zeroifnull(octet_length("body")) > block_size
    small_file_chunks, large_file_chunks = (
        files.filter(predicate).select(
            "file_id", "format", explode_outer(chunks).alias("text")
        )
        for predicate in (~is_large, is_large)
    )
    return (
        repartition_for_parallelism(small_file_chunks, source=uploads)
        .union(
            large_file_chunks.repartition(get_shuffle_partitions(uploads.sparkSession))
        )
        .withColumn("lines", with_pushdown_barrier(split_non_blank_lines(col("text"))))
        .select(
            "file_id",
            "format",
            when(is_csv, _parse_header(get(lines, 0))).alias("header"),
            when(is_csv, F.slice(lines, 2, F.size(lines)))
            .otherwise(lines)
            .alias("lines"),
        )
    )


def read_json_blocks(
    spark: SparkSession, path: str | list[str], **options: str
) -> DataFrame:
    """Read the JSON Lines files matching ``path`` and reader ``options``, one block per line.

    Files can be of any size, and the file path is used as ``file_id``. Blank files are omitted.
    """
    lines = spark.read.text(path, **options).filter(has_content(col("value")))
    return lines.select(
        col("_metadata.file_path").alias("file_id"),
        lit("json").alias("format"),
        lit(None).cast("array<string>").alias("header"),
        array("value").alias("lines"),
    )


def read_csv_headers(
    spark: SparkSession, paths: str | list[str], **options: str
) -> DataFrame:
    """Return the ``header`` of each non-blank CSV file, with its URI as ``file_id``."""
    file_id = col("_metadata.file_path").alias("file_id")
    line = col("value")
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    return (
        spark.read.text(paths, **options)
        .filter(has_content(line))
        .select(file_id, line, position)
        .groupBy("file_id")
        .agg(_parse_header(min_by(line, "place")).alias("header"))
    )


def read_csv_blocks(
    spark: SparkSession,
    paths: str | list[str],
    materializer: Materializer = materialize,
    **options: str,
) -> DataFrame:
    """Read CSV files as one block per line. Headers are read and materialized in a first pass."""
    file_id = col("_metadata.file_path").alias("file_id")
    line = col("value")
    headers = materializer(read_csv_headers(spark, paths, **options))
    data = spark.read.load(
        paths, "csv", "value string", **_CSV_LINE_READ_OPTIONS, **options
    )
    data = data.filter(has_content(line)).select(file_id, array(line).alias("lines"))
    return (
        join_lookup(data, headers, ["file_id"])
        .unionByName(headers.withColumn("lines", array()))
        .select("file_id", lit("csv").alias("format"), "header", "lines")
    )


def read_folder_blocks(
    spark: SparkSession, directory: str, materializer: Materializer = materialize
) -> DataFrame:
    """Recursively read the CSV and JSON Lines files in a directory as blocks."""
    csv_blocks = read_csv_blocks(
        spark, directory, materializer, **recursive_read_options("csv")
    )
    return csv_blocks.unionByName(
        read_json_blocks(spark, directory, **recursive_read_options("json"))
    )
