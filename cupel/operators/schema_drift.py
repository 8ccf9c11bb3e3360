"""Detect schema drift in the column types and headers of uploads.

All public functions take the blocks produced by :mod:`cupel.sources.feed_blocks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    lower,
    map_keys,
    posexplode,
    reverse,
    size,
    sort_array,
    substr,
    trim,
    when,
)

from cupel.functions.csv_text import field_value, split_csv_fields
from cupel.functions.evaluation import with_pushdown_barrier
from cupel.functions.json_text import parse_tagged_object, infer_tagged_type
from cupel.functions.numbers import parse_number
from cupel.functions.times import parse_date
from cupel.schemas import ORDER_FIELDS

# One bit per type, narrowest first. A column is compatible with a type if all its values are.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8, "date": 16}


def _type_bitmask(*types: str) -> int:
    return sum(_TYPE_BITS[name] for name in types)


def _compatible_type_mask(value: Column) -> Column:
    integer_mask = (
        when(
            value.try_cast("int").isNotNull(), _type_bitmask("int", "bigint", "double")
        )
        .when(value.try_cast("bigint").isNotNull(), _type_bitmask("bigint", "double"))
        .otherwise(_type_bitmask("double"))
    )
    return (
        when(value.rlike(r"^[+-]?[0-9]+\z"), integer_mask)
        .when(
            parse_number(value).isNotNull() | (trim(value) == "NaN"),
            _type_bitmask("double"),
        )
        .when(value.rlike(r"^(?i:true|false)\z"), _type_bitmask("boolean"))
        .when(parse_date(value).isNotNull(), _type_bitmask("date"))
        .when(value.isNotNull(), _type_bitmask())
    )


def csv_column_types(blocks: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and header position."""
    cells = (
        blocks.filter("format = 'csv'")
        .withColumn("line", explode_outer("lines"))
        .withColumn("fields", split_csv_fields(col("line")))
        .select(
            "file_id", "fields", posexplode("header").alias("offset", "column_name")
        )
        .withColumn("field", get("fields", col("offset")))
        .withColumn("value", field_value(col("field")))
    )
    column_stats = cells.groupBy("file_id", "offset", "column_name").agg(
        bit_and(_compatible_type_mask(col("value"))).alias("fits"),
        count("value").alias("value_count"),
    )
    type_mask = col("fits")
    candidates = (
        when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return column_stats.select(
        "file_id",
        (col("offset") + 1).alias("position"),
        "column_name",
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        "value_count",
    )


def find_header_mismatches(
    blocks: DataFrame, expected: Sequence[str] = ORDER_FIELDS
) -> DataFrame:
    """Find CSV files with an unexpected header, which a fixed-schema read would reject.

    ``misread`` lists the columns a positional read would map incorrectly: ``amount=quantity``
    means that amount would be populated from the file's quantity column.
    """
    actual_names = {
        name: lower(get("header", index)) for index, name in enumerate(expected)
    }
    mismatches = (
        when(~actual.eqNullSafe(name), concat_ws("", lit(f"{name}="), actual))
        for name, actual in actual_names.items()
    )
    drift_columns = {
        "misread": concat_ws(",", *mismatches),
        "extra_columns": greatest(size("header") - len(expected), lit(0)),
    }
    return (
        blocks.filter("format = 'csv'")
        .withColumn("header", with_pushdown_barrier(col("header")))
        .withColumns(drift_columns)
        .filter("header is not null and (misread != '' or extra_columns > 0)")
        .groupBy("file_id", *drift_columns)
        .agg(F.sum(size("lines")).alias("row_count"))
    )


def json_field_types(blocks: DataFrame) -> DataFrame:
    """Infer one merged type per top-level field, with its file, line and value counts.

    If a line has duplicate keys, the last value is used.
    """
    entries = (
        blocks.filter("format = 'json'")
        .withColumn("line", explode("lines"))
        .withColumn("object", with_pushdown_barrier(parse_tagged_object(col("line"))))
        .withColumn("last_first", reverse(map_keys("object")))
        .select(
            "file_id",
            "last_first",
            posexplode("object").alias("offset", "name", "value"),
        )
        .filter("array_position(last_first, name) = size(last_first) - offset")
    )
    file_type_counts = entries.groupBy(
        substr("name", lit(2)).alias("field"),
        "file_id",
        infer_tagged_type(col("value")).alias("kind"),
    ).agg(count("*").alias("lines"))
    field_stats = file_type_counts.groupBy("field").agg(
        sort_array(collect_set("kind")).alias("kinds"),
        count_distinct("file_id").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum(when(isnull("kind"), 0).otherwise(col("lines"))).alias("value_count"),
    )
    merged_type = (
        when(size("kinds") == 1, get("kinds", 0))
        .when(col("kinds") == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return field_stats.select(
        "field",
        merged_type.alias("inferred_type"),
        "file_count",
        "line_count",
        "value_count",
    )
