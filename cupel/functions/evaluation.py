"""Helpers to evaluate an expensive expression once per row, however often it is referenced."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding the value to a lambda variable so it is evaluated once."""
    return transform(array(value), body)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown on a top-level column so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push a filter below the generator that produces its input.
    """
    return explode(array(value))
