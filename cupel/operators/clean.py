"""Clean raw orders: resolve aliases, apply defaults, trim keys, cast types and add line totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from cupel.errors import MissingColumnError
from cupel.functions.money import line_total
from cupel.functions.numbers import finite_or_null, parse_number, whole_units
from cupel.functions.text import empty_to_null, trim_key
from cupel.schemas import ORDER_FIELDS

# Accepted source columns for each order field, in priority order, and default values for the
# optional fields.
COLUMN_ALIASES = {
    "id": ("id", "customer_name", "customer_id"),
    "customer_name": ("customer_name", "customer_id", "id"),
    "product": ("product",),
    "amount": ("amount",),
    "quantity": ("quantity",),
    "status": ("status", "category"),
}
COLUMN_DEFAULTS = {"amount": 0.0, "quantity": 1, "status": "COMPLETED"}
KNOWN_COLUMNS = tuple(
    dict.fromkeys(alias for names in COLUMN_ALIASES.values() for alias in names)
)


def nullify_empty_fields(raw: DataFrame) -> DataFrame:
    """Convert empty strings in raw order fields to null, as a CSV reader would."""
    return raw.withColumns({name: empty_to_null(name) for name in ORDER_FIELDS})


def resolve_columns(
    raw: DataFrame,
    passthrough_cols: Sequence[str] = (),
    aliases: Mapping[str, Sequence[str]] = COLUMN_ALIASES,
    defaults: Mapping[str, object] = COLUMN_DEFAULTS,
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the six order fields, mapped from the feed's schema.

    Columns are resolved by case-insensitive name, never by value: a null quantity stays null, and
    the default applies only when the column is missing.
    """
    source_names = {name.lower(): name for name in reversed(raw.columns)}
    fields = []
    for field in ORDER_FIELDS:
        matches = [
            source_names[alias] for alias in aliases[field] if alias in source_names
        ]
        if not matches and field not in defaults:
            expected = " or ".join(aliases["customer_name" if field == "id" else field])
            raise MissingColumnError(
                f"the feed lacks the column {expected}; it has {raw.columns}"
            )
        fields.append(
            (col(matches[0]) if matches else lit(defaults[field])).alias(field)
        )
    return raw.select(*passthrough_cols, *fields)


def trim_keys(orders: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from the two join and grouping keys."""
    return orders.withColumns(
        {name: trim_key(col(name)) for name in ("customer_name", "product")}
    )


def normalize_text_fields(raw_orders: DataFrame) -> DataFrame:
    """Convert empty fields to null and trim keys in raw orders, leaving numbers as strings."""
    return trim_keys(nullify_empty_fields(raw_orders))


def _as_double(orders: DataFrame, name: str) -> Column:
    if isinstance(orders.schema[name].dataType, NumericType):
        return col(name).cast("double")
    return parse_number(col(name).cast("string"))


def cast_numeric_columns(orders: DataFrame) -> DataFrame:
    """Cast ``amount`` to a finite double and ``quantity`` to an int; invalid values become null."""
    parsed = orders.withColumns(
        {name: _as_double(orders, name) for name in ("amount", "quantity")}
    )
    return parsed.withColumns(
        {
            "amount": finite_or_null(col("amount")),
            "quantity": whole_units(col("quantity")),
        }
    )


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Trim the keys, cast numeric columns and add ``total_price``. No rows are dropped."""
    return cast_numeric_columns(trim_keys(orders)).withColumns(
        {
            "status": col("status").cast("string"),
            "total_price": line_total(col("amount"), col("quantity")),
        }
    )


def clean_feed(raw: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Return cleaned orders from a parsed feed with any supported schema."""
    return normalize_orders(resolve_columns(raw, passthrough_cols))


def clean_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean raw order lines, preserving the upload metadata columns."""
    return normalize_orders(nullify_empty_fields(raw_orders))


def union_orders(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union cleaned feeds, casting ``id`` to string if its type differs between them."""
    if len({feed.schema["id"].dataType for feed in feeds}) > 1:
        feeds = [feed.withColumn("id", col("id").cast("string")) for feed in feeds]
    combined, *others = feeds
    for feed in others:
        combined = combined.unionByName(feed)
    return combined
