"""Parse orders from uploads whose column layout varies by file.

Input blocks come from :mod:`cupel.sources.feed_blocks`. Each file's layout is stored as a bitmask
of the known columns it contains rather than as a schema, so a single query plan handles any
number of files and layouts.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_keys,
    map_values,
    reverse,
    shiftleft,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from cupel.functions.csv_text import field_value, split_csv_fields
from cupel.functions.evaluation import with_pushdown_barrier, let
from cupel.functions.json_text import field_names, parse_object
from cupel.operators.clean import (
    COLUMN_ALIASES,
    COLUMN_DEFAULTS,
    KNOWN_COLUMNS,
    cast_numeric_columns,
    normalize_orders,
)
from cupel.operators.skew import join_large_lookup
from cupel.schemas import ORDER_FIELDS


def _lowercase_names(names: Column | str) -> Column:
    return transform(names, lower)


def _layout_bitmask(names: Column) -> Column:
    def build_bitmask(present_names: Column) -> Column:
        flags = (
            array_contains(present_names, name).cast("int") for name in KNOWN_COLUMNS
        )
        return reduce(
            operator.add, (shiftleft(flag, bit) for bit, flag in enumerate(flags))
        )

    return zeroifnull(let(array_compact(names), build_bitmask))


def _has_any_column(*names: str) -> Column:
    """Check whether the ``layout`` bitmask includes any of the given columns."""
    return (
        col("layout").bitwiseAND(sum(1 << KNOWN_COLUMNS.index(name) for name in names))
        != 0
    )


def _has_required_columns() -> Column:
    return _has_any_column(*COLUMN_ALIASES["product"]) & _has_any_column(
        *COLUMN_ALIASES["customer_name"]
    )


def _column_index(names: Column | str, name: str) -> Column:
    """Return the 0-based index of the first occurrence of ``name``, or -1 if it is absent."""
    return array_position(names, name).cast("int") - 1


def _parse_csv_lines(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV line with ``columns`` as strings, resolving the header once per block."""
    lines = (
        blocks.filter("format = 'csv'")
        .withColumn("header", _lowercase_names("header"))
        .withColumn("layout", with_pushdown_barrier(_layout_bitmask(col("header"))))
        .withColumns(
            {
                "width": size("header"),
                **{name: _column_index("header", name) for name in columns},
            }
        )
        .withColumn("line", explode("lines"))
        .withColumn("fields", split_csv_fields(col("line")))
    )
    raw_values = lines.withColumns({name: get("fields", col(name)) for name in columns})
    return raw_values.withColumns({name: field_value(col(name)) for name in columns})


def _parse_json_record(line: Column, ignore_case: bool) -> Column:
    """Parse a JSON line into ``names`` and ``values``, reversed so the last duplicate key wins.

    Both arrays are null for a malformed line.
    """

    def build_record(fields: Column) -> Column:
        names = reverse(map_keys(fields))
        return struct(
            (_lowercase_names(names) if ignore_case else names).alias("names"),
            reverse(map_values(fields)).alias("values"),
        )

    return let(parse_object(line), build_record)


def _with_json_values(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    return records.withColumns(
        {name: get("values", _column_index("names", name)) for name in columns}
    )


def scan_csv(blocks: DataFrame) -> DataFrame:
    """Extract the six order fields from CSV lines as strings, using each file's header.

    ``malformed`` flags lines whose field count differs from the header's.
    """
    is_malformed = (size("fields") != col("width")).alias("malformed")
    return _parse_csv_lines(blocks, ORDER_FIELDS).select(
        "file_id", *ORDER_FIELDS, is_malformed
    )


def scan_json(blocks: DataFrame) -> DataFrame:
    """Extract the six order fields from JSON lines, keeping non-object lines in ``corrupt_line``."""
    line = col("line")
    records = (
        blocks.filter("format = 'json'")
        .withColumn("line", explode("lines"))
        .withColumn("record", _parse_json_record(line, ignore_case=False))
        .select("file_id", line, "record.*")
    )
    corrupt_line = when(isnull("names"), line).alias("corrupt_line")
    raw_orders = _with_json_values(records, ORDER_FIELDS).select(
        "file_id", *ORDER_FIELDS, corrupt_line
    )
    return cast_numeric_columns(raw_orders)


def detect_block_layouts(blocks: DataFrame) -> DataFrame:
    """Return each block's ``row_count`` and column bitmask (``shown``), ignoring name case."""
    json_names = transform("lines", lambda line: coalesce(field_names(line), array()))
    names = when(col("format") == "csv", col("header"))
    names = _lowercase_names(names.otherwise(array_distinct(flatten(json_names))))
    return blocks.select(
        "file_id",
        "format",
        _layout_bitmask(names).alias("shown"),
        array_size("lines").alias("row_count"),
    )


def detect_table_layouts(df: DataFrame, file_format: str) -> DataFrame:
    """Return block layouts for a scan of files that share a schema, treating each row as a block."""
    return df.select(
        col("_metadata.file_path").alias("file_id"),
        lit(file_format).alias("format"),
        _layout_bitmask(_lowercase_names(lit(df.columns))).alias("shown"),
        lit(1).alias("row_count"),
    )


def parse_json(blocks: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Parse JSON Lines blocks into the :func:`detect_block_layouts` columns plus ``records``.

    Each record holds the known columns. Materialize the result to share it between file reporting
    and cleaning, so each line is parsed only once.
    """

    def extract_known_columns(record: Column) -> Column:
        values = (
            get(record["values"], _column_index(record["names"], name))
            for name in KNOWN_COLUMNS
        )
        return struct(
            *(value.alias(name) for value, name in zip(values, KNOWN_COLUMNS))
        )

    records = transform("lines", lambda line: _parse_json_record(line, ignore_case))
    return (
        blocks.filter("format = 'json'")
        .withColumn("records", with_pushdown_barrier(records))
        .select(
            "file_id",
            "format",
            _layout_bitmask(
                array_distinct(flatten(array_compact("records.names")))
            ).alias("shown"),
            array_size("records").alias("row_count"),
            transform("records", extract_known_columns).alias("records"),
        )
    )


def aggregate_file_layouts(block_layouts: DataFrame) -> DataFrame:
    """Return one row per file with its ``layout``, ``row_count`` and ``outcome``.

    ``lacks`` lists missing required columns. ``uneven`` flags files whose blocks differ in layout.
    """
    missing_product = ~_has_any_column(*COLUMN_ALIASES["product"])
    missing_customer = ~_has_any_column(*COLUMN_ALIASES["customer_name"])
    outcome = (
        when(isnull("format"), "unsupported")
        .when(col("row_count") == 0, "empty")
        .when(missing_product, "no_product")
        .when(missing_customer, "no_customer")
        .otherwise("ready")
    )
    missing_columns = concat_ws(
        ",", when(missing_product, "product"), when(missing_customer, "customer")
    )
    return (
        block_layouts.groupBy("file_id", "format")
        .agg(
            bit_or("shown").alias("layout"),
            (bit_or("shown") != bit_and("shown")).alias("uneven"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumns(
            {"lacks": when(isnotnull("format"), missing_columns), "outcome": outcome}
        )
    )


def preflight(blocks: DataFrame) -> DataFrame:
    """Report each file's format, column mapping and whether it can be loaded."""

    def resolve_source_column(field: str) -> Column:
        return coalesce(
            *(when(_has_any_column(alias), alias) for alias in COLUMN_ALIASES[field])
        )

    is_supported = isnotnull("format")
    return aggregate_file_layouts(detect_block_layouts(blocks)).select(
        "file_id",
        "format",
        "row_count",
        resolve_source_column("customer_name").alias("customer_source"),
        resolve_source_column("id").alias("id_source"),
        resolve_source_column("status").alias("status_source"),
        when(is_supported, _has_any_column("amount")).alias("has_amount"),
        when(is_supported, _has_any_column("quantity")).alias("has_quantity"),
        "outcome",
    )


def _clean_lines(lines: DataFrame) -> DataFrame:
    """Build orders from lines with all known columns, resolving aliases and defaults by ``layout``."""

    def resolve_field(field: str) -> Column:
        resolved = lit(COLUMN_DEFAULTS.get(field)).cast("string")
        for alias in reversed(COLUMN_ALIASES[field]):
            resolved = when(_has_any_column(alias), col(alias)).otherwise(resolved)
        return resolved.alias(field)

    valid_lines = lines.filter(_has_required_columns())
    return normalize_orders(
        valid_lines.select("file_id", "format", *map(resolve_field, ORDER_FIELDS))
    )


def clean_csv(blocks: DataFrame) -> DataFrame:
    """Return cleaned orders from CSV blocks, with ``file_id`` and ``format``.

    Files missing a product or customer column are skipped; :func:`aggregate_file_layouts`
    reports them.
    """
    return _clean_lines(_parse_csv_lines(blocks, KNOWN_COLUMNS))


def clean_json(parsed_blocks: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Return cleaned orders from :func:`parse_json` output, with ``file_id`` and ``format``.

    A file's layout is the union of the columns in its lines. Most blocks already have the full
    layout, so only ``uneven`` files are looked up in ``file_layouts``, the output of
    :func:`aggregate_file_layouts`. Files missing a product or customer column are skipped.
    """
    uneven_layouts = file_layouts.filter("uneven").select("file_id", "layout")
    layout = coalesce("layout", "shown").alias("layout")
    blocks = join_large_lookup(parsed_blocks, uneven_layouts, ["file_id"])
    return _clean_lines(blocks.select("file_id", "format", layout, inline("records")))
