"""Every job exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds a snapshot of the lake, one Parquet table per name in
:data:`cupel.sources.tables.LAKE_TABLES`. Jobs write any output to a new directory in the shared
scratch space, so queries never modify the lake and their results are reproducible.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "refresh",
    "feeds",
    "events",
    "maintenance",
    "incremental",
    "streams",
    "catalog",
    "quality",
    "analytics",
    "learning",
    "steps",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
