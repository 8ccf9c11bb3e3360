"""Binary search over a small sorted array literal, as an alternative to a range join."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, try_element_at, when


def array_literal(values: Sequence[str | int], element_type: str) -> Column:
    """Build an array literal, sent to the JVM as a single value rather than element by element."""
    return from_json(lit(json.dumps(values)), "array<string>").cast(
        f"array<{element_type}>"
    )


def with_bucket_index(
    df: DataFrame, output_col: str, input_col: str, bounds: Sequence[str]
) -> DataFrame:
    """Add ``output_col``: the number of ``bounds`` at or below ``input_col``, or 0 for null.

    The bounds must be ascending; they are passed as strings and cast to the column's type. Each
    binary search step is a separate projection, which keeps the search in generated code.
    """
    bounds_array = array_literal(bounds, dict(df.dtypes)[input_col])
    index, value = col(output_col), col(input_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        probe = index + (1 << bit)
        df = df.withColumn(
            output_col,
            when(try_element_at(bounds_array, probe) <= value, probe).otherwise(index),
        )
    return df
