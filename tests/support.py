"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.session import build_session
from cupel.sources.tables import LAKE_TABLES, load, table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the snapshot {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session() -> SparkSession:
    session = build_session(
        os.environ.get("TEST_MASTER", "local[*]"),
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny jobs gain nothing from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Share the codegen cache across sessions.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def create_session_with_config(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    """Create a session in the same Spark application with its own configuration."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class LakeSnapshot:
    """A data lake snapshot and the Spark settings used to query it."""

    spark: SparkSession
    path: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def session(self) -> SparkSession:
        return create_session_with_config(self.spark, self.settings)

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return query(self.session(), self.path)

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.path, name)

    def sql(self, sql_text: str) -> duckdb.DuckDBPyRelation:
        """Query an in-memory DuckDB database with the lake tables registered as views."""
        connection = duckdb.connect(config={"threads": 2})
        for name in LAKE_TABLES:
            path = table_path(self.path, name)
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(name)
        return connection.sql(sql_text)

    def rows(self, sql_text: str) -> list[tuple]:
        return self.sql(sql_text).fetchall()

    def assert_matches(self, result: DataFrame, sql_text: str) -> None:
        """Assert that column names, types and rows match the DuckDB query, ignoring order."""
        expected = self.sql(sql_text)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert dict(result.dtypes) == dict(zip(expected.columns, types)), result.dtypes
        assert_same_rows(result.select(*expected.columns), expected.fetchall())


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that using it starts no Python workers."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    dtype: str,
    values: Iterable,
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"place int, value {dtype}", enumerate(values)).repartition(2)
    results = df.select("place", function(col("value"))).collect()
    return [result for _, result in sorted(results)]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaN values as equal."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:5]}, missing {list(expected - actual)[:5]}"


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def get_data_file_mtimes(path: str | Path) -> dict[str, int]:
    """Return the modification times of a table's Parquet files, keyed by relative path."""
    relative_paths = (file.relative_to(path) for file in Path(path).rglob("*.parquet"))
    return {
        str(file): (path / file).stat().st_mtime_ns
        for file in relative_paths
        if not any(part.startswith(("_", ".")) for part in file.parts)
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    most_rows_of_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Collect Spark's input, shuffle and output task metrics for stages run within the block."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    max_quantile = spark.sparkContext._gateway.new_array(jvm.double, 1)
    max_quantile[0] = 1.0

    def iter_stages_newest_first() -> Iterator:
        context.listenerBus().waitUntilEmpty()
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = ExecutionMetrics()
    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    ):
        metrics.rows_read += stage.inputRecords()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        task_summary = context.statusStore().taskSummary(
            stage.stageId(), stage.attemptId(), max_quantile
        )
        if task_summary.isDefined():
            max_written = task_summary.get().shuffleWriteMetrics().writeRecords().head()
            max_read = task_summary.get().shuffleReadMetrics().readRecords().head()
            metrics.most_rows_of_a_task = int(
                max(metrics.most_rows_of_a_task, max_written, max_read)
            )


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    """Simulate a job being killed at the step this stub replaces."""
    raise Stopped
