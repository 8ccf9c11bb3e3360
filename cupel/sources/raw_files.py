"""Readers for raw order files and the catalog, using Spark's CSV, JSON and Parquet sources."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from cupel import schemas, storage
from cupel.functions.csv_text import STANDARD_QUOTING
from cupel.functions.object_keys import (
    DATA_FORMATS,
    RAW_PREFIX,
    is_data_file,
    is_hidden,
)
from cupel.sources.buckets import list_objects

# Read fields as strings: schema inference costs an extra pass and turns customer 007 into 7.
# With enforceSchema off, a mismatched header fails the read instead of misaligning columns.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", **STANDARD_QUOTING}
READ_OPTIONS = {
    "csv": CSV_OPTIONS,
    "json": {"primitivesAsString": "true"},
    "parquet": {"mergeSchema": "true"},
}


def build_extension_glob(*formats: str) -> str:
    """Build a case-insensitive glob matching the file extensions of the given formats."""
    extensions = ("".join(f"[{char}{char.upper()}]" for char in fmt) for fmt in formats)
    return f"*.{{{','.join(extensions)}}}"


def recursive_read_options(*formats: str) -> dict[str, str]:
    """Return reader options that recursively select files of the given formats."""
    return {
        "recursiveFileLookup": "true",
        "pathGlobFilter": build_extension_glob(*formats),
    }


def infer_format_from_path(path: str) -> str | None:
    """Infer the format from the extension, or return None for a path treated as a directory."""
    return next((fmt for fmt in DATA_FORMATS if path.lower().endswith(f".{fmt}")), None)


def read_files(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read files, directories or glob patterns in a single format.

    ``multi_line`` allows line breaks in quoted CSV fields, but prevents splitting a file across
    tasks. Additional ``options``, such as ``schema`` or ``inferSchema``, are passed to the
    reader.
    """
    if multi_line and file_format == "csv":
        options["multiLine"] = "true"
    return spark.read.load(
        path, file_format, **{**READ_OPTIONS[file_format], **options}
    )


def build_other_extensions_glob(*formats: str) -> str:
    """Build a case-insensitive glob excluding the file extensions of the given formats."""

    def case_variants(chars: Iterable[str]) -> str:
        return "".join(
            sorted({variant for char in chars for variant in (char, char.upper())})
        )

    # A matching name shares a (possibly empty) tail with an extension, and either has a
    # different character before that tail or consists of the tail alone.
    suffixes = [f".{fmt}" for fmt in formats]
    patterns = []
    for tail in sorted(
        {suffix[i:] for suffix in suffixes for i in range(1, len(suffix) + 1)}
    ):
        preceding = {
            suffix[-len(tail) - 1] for suffix in suffixes if suffix[1:].endswith(tail)
        }
        tail_glob = "".join(f"[{case_variants(char)}]" for char in tail)
        patterns += [f"*[!{case_variants(preceding)}]{tail_glob}", tail_glob]
    return f"{{{','.join(filter(None, patterns))}}}"


def _discover_folder_inputs(
    spark: SparkSession,
    folder: str,
    get_format: Callable[[str], str | None],
    globs: dict[str, str],
) -> dict[str, dict]:
    """Return reader arguments per format found in a folder; ``globs`` maps formats to patterns.

    Following Spark's convention, names that start with an underscore or a dot are ignored.
    """
    folder = folder.rstrip("/")
    subfolders = set(map(posixpath.dirname, storage.matches(spark, f"{folder}/*/*")))
    paths_by_format = defaultdict(list)
    for path in storage.matches(spark, f"{folder}/[!_.]*"):
        if path not in subfolders and (file_format := get_format(path)):
            paths_by_format[file_format].append(storage.escape_glob(path))
    # Loading a folder is cheaper than loading a file list, but would also read its subfolders.
    return {
        fmt: (
            {"path": paths}
            if subfolders
            else {"path": folder, "pathGlobFilter": globs[fmt]}
        )
        for fmt, paths in sorted(paths_by_format.items())
    }


def raw_folder(root: str) -> str:
    return f"{root.rstrip('/')}/{RAW_PREFIX}"


def locate_input(
    spark: SparkSession, path: str, every_file: bool = False
) -> dict[str, dict]:
    """Return reader arguments for each file format found at an input path.

    A file path is classified by its extension. Any other path is a root whose input is its raw
    folder or, failing that, its own ``.csv`` files. The two are never combined, and the result may
    be empty. With ``every_file``, all files in the raw folder other than JSON Lines and Parquet
    are treated as CSV, with compression inferred from the extension.
    """
    if file_format := infer_format_from_path(path):
        return {file_format: {"path": path}}
    globs, default_format = {
        fmt: build_extension_glob(fmt) for fmt in DATA_FORMATS
    }, None
    if every_file:
        globs["csv"], default_format = (
            build_other_extensions_glob("json", "parquet"),
            "csv",
        )

    def get_raw_file_format(file_path: str) -> str | None:
        return infer_format_from_path(file_path) or default_format

    def get_root_file_format(file_path: str) -> str | None:
        return "csv" if file_path.endswith(".csv") else None

    raw_inputs = _discover_folder_inputs(
        spark, raw_folder(path), get_raw_file_format, globs
    )
    return raw_inputs or _discover_folder_inputs(
        spark, path, get_root_file_format, {"csv": "*.csv"}
    )


def read_input(
    spark: SparkSession, path: str, multi_line: bool = False
) -> list[DataFrame]:
    """Read one DataFrame per format found by :func:`locate_input`. An explicit file must exist."""
    return [
        read_files(spark, file_format=fmt, multi_line=multi_line, **reader_args)
        for fmt, reader_args in locate_input(spark, path).items()
    ]


def list_skipped_files(
    spark: SparkSession, folder: str, any_depth: bool = False, every_file: bool = False
) -> DataFrame:
    """Return the ``file_id`` and reason (``outcome``) for each skipped file under a folder."""
    key = col("object_key")
    outcome = (
        when(is_hidden(key) | key.endswith("._COPYING_"), "hidden")
        .when(key.contains("/") & lit(not any_depth), "in_subfolder")
        .when(~is_data_file(key) & lit(not every_file), "unsupported")
        .when(col("size_bytes") == 0, "empty")
    )
    path = concat(lit(f"{storage.qualify_path(spark, folder)}/"), key)
    objects = list_objects(spark, folder)
    return objects.select(path.alias("file_id"), outcome.alias("outcome")).dropna()


def read_catalog(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the product catalog in its extension's format (CSV by default). The path must exist."""
    return read_files(spark, path, infer_format_from_path(path) or "csv", multi_line)


def stream_csv_orders(
    spark: SparkSession,
    folder: str,
    schema: str = schemas.ORDER_STRING_SCHEMA,
    files_per_batch: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Stream CSV files as they arrive in a folder. Files are tracked by name and read once."""
    options = {
        **CSV_OPTIONS,
        "multiLine": multi_line,
        "pathGlobFilter": build_extension_glob("csv"),
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(folder, "csv", schema, **options)


def stream_csv_paths(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each CSV file under a folder, recursively, without opening it."""
    options = {**recursive_read_options("csv"), "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.load(folder, "binaryFile", schemas.BINARY_FILES, **options)[
        ["path"]
    ]
