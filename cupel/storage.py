"""Small file-system helpers and shared scratch space, for any URI that Spark can read."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, combinations, product

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import OverlappingPathsError


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches at least one file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in a single call."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (entries := fs.globStatus(hadoop_path)):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_first_children(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """Map each non-hidden entry to its first child, or None if empty. Files map to themselves."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/[!_.]*")
    first_children = {}
    for entry in fs.globStatus(hadoop_path) or ():
        children = fs.listStatus(entry.getPath())
        first_children[entry.getPath().toString()] = (
            children[0].getPath().toString() if children else None
        )
    return first_children


def iter_files(spark: SparkSession, pattern: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield (path, size, mtime in ms) for a glob's files. Meant for small listings."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or ())
    while pending:
        entry = pending.pop()
        if entry.isDirectory():
            pending += fs.listStatus(entry.getPath())
        else:
            yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


def read_metadata_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small metadata file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_disjoint_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str] = ()
) -> None:
    """Raise if an output path equals, contains or is nested in another output or an input."""
    for pair in chain(combinations(outputs, 2), product(outputs, inputs)):
        outer, inner = sorted(qualify_path(spark, path) + "/" for path in pair)
        if inner.startswith(outer):
            raise OverlappingPathsError(f"the output {pair[0]} overlaps with {pair[1]}")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/cupel/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _materialize_to_parquet(rows: DataFrame, path: str, **options: str) -> DataFrame:
    spark = rows.sparkSession
    # The shuffle files are never read after the write, so clean them up immediately.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.options(**options).parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a temporary table and return a scan of it.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_temp_dir(rows.sparkSession, "step"))


class ScratchSpace:
    """Context manager for temporary tables scoped to a ``with`` block.

    The tables are stored in a directory that is created on entry and deleted on exit. Results
    used after the block must not depend on them, so pass those through :func:`materialize`.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, **options: str) -> None:
        self._spark = spark
        self._options = options

    def __enter__(self) -> ScratchSpace:
        self._folder = create_temp_dir(self._spark, "steps")
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only valid until the block exits."""
        return _materialize_to_parquet(
            rows, f"{self._folder}/{uuid.uuid4().hex}", **self._options
        )
