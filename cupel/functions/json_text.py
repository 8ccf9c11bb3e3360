"""Strict JSON parsing for text with an unknown schema.

Spark's parsers stop after the first value and ignore trailing content. To detect such content, the
text is parsed as the first element of a two-element array. The second element is a sentinel
derived from the text's own hash, so trailing content cannot spoof it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    schema_of_variant,
    substr,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cupel.functions.evaluation import let

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Captures the text before the next number that Spark would reformat, then the number itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++|(?:-?[1-9][0-9]*+|0)(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
)
# Unicode noncharacters, reserved for internal use. They mark numbers temporarily quoted as strings.
_NUMBER_MARKER = "\ufdd0\ufdd1"

# The parts of a document to extract: a mapping of field names to shapes for an object, a list
# holding the element shape for an array, or None for a scalar.
Shape = Mapping[str, "Shape"] | list["Shape"] | None


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    sentinel = xxhash64(text).cast("string")
    return concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]')), sentinel


def parse_json_variant(text: Column, shape: Mapping[str, Shape]) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value.

    Variants do not support duplicate keys, so an object that has them is rebuilt from the fields
    in ``shape``, keeping the last value for each key.
    """
    wrapped_json, sentinel = _wrap_with_sentinel(text)
    parsed = let(
        try_parse_json(wrapped_json),
        lambda pair: when(
            text_at(pair, "$[1].seal") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )
    return coalesce(
        parsed,
        try_parse_json(
            _rebuild_json_object(_parse_object_fields(_tag_strings(text)), shape)
        ),
    )


def _rebuild_json_object(fields: Column, shape: Mapping[str, Shape]) -> Column:
    def serialize_object(entries: Column) -> Column:
        def serialize_member(name: str) -> Column:
            matches = F.filter(entries, lambda entry: entry["key"] == f"s{name}")
            last_value = try_element_at(matches, lit(-1))["value"]
            return concat(
                lit(f'"{name}":'),
                let(last_value, lambda v: _rebuild_json_value(v, shape[name])),
            )

        members = concat_ws(",", *map(serialize_member, shape))
        return when(entries.isNotNull(), concat(lit("{"), members, lit("}")))

    return let(map_entries(fields), serialize_object)


def _rebuild_json_value(tagged: Column, shape: Shape) -> Column:
    """Serialize a tagged value as JSON, or as ``null`` if it does not match ``shape``."""
    if shape is None:
        quoted = btrim(to_json(array(substr(tagged, lit(2)))), lit("[]"))
        text = when(tagged.startswith("s"), quoted).when(
            ~tagged.rlike(r"^[\[{]"), tagged
        )
    elif isinstance(shape, list):
        elements = from_json(tagged, "array<string>")
        rebuilt = transform(
            elements, lambda element: _rebuild_json_value(element, shape[0])
        )
        text = concat(lit("["), array_join(rebuilt, ","), lit("]"))
    else:
        text = _rebuild_json_object(from_json(tagged, "map<string,string>"), shape)
    return coalesce(text, lit("null"))


def _parse_object_fields(text: Column) -> Column:
    wrapped_json, sentinel = _wrap_with_sentinel(text)
    return let(
        from_json(wrapped_json, "array<map<string,string>>", _STANDARD_JSON),
        lambda pair: when(get(pair, 1)["seal"] == sentinel, get(pair, 0)),
    )


def field_names(text: Column) -> Column:
    """Return the top-level keys, or null unless the text is exactly one JSON object."""
    return map_keys(_parse_object_fields(text))


def parse_object(text: Column) -> Column:
    """Return the top-level fields as a map, or null unless the text is exactly one JSON object.

    Strings are unescaped and other values become JSON text, preserving the original number
    formatting. All entries for a duplicate key are kept, in order.
    """

    def strip_number_markers(_: Column, value: Column) -> Column:
        return (
            when(~value.contains(_NUMBER_MARKER), value)
            .when(
                value.startswith(_NUMBER_MARKER),
                substr(value, lit(len(_NUMBER_MARKER) + 1)),
            )
            .otherwise(regexp_replace(value, f'"{_NUMBER_MARKER}([^"]*+)"', "$1"))
        )

    marked_json = regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return transform_values(
        let(marked_json, _parse_object_fields), strip_number_markers
    )


def _tag_strings(text: Column) -> Column:
    return regexp_replace(text, _STRING_TOKEN, '"s$1"')


def parse_tagged_object(text: Column) -> Column:
    """Parse top-level fields, prefixing keys and strings with ``s`` to distinguish "1" from 1."""
    return let(_tag_strings(text), _parse_object_fields)


def infer_tagged_type(value: Column) -> Column:
    """Infer a tagged value's type (string, struct, array, boolean, bigint, double); null if null."""
    return (
        when(value.startswith("s"), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull(), "bigint"
        )
        .when(value.isNotNull(), "double")
    )


def text_at(variant: Column, path: str) -> Column:
    """Return the value at ``path`` cast to a string, or null if it is missing."""
    return try_variant_get(variant, path, "string")


def _type_at(variant: Column, path: str) -> Column:
    return schema_of_variant(try_variant_get(variant, path, "variant"))


def string_at(variant: Column, path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string, otherwise null."""
    return when(_type_at(variant, path) == "STRING", text_at(variant, path))


def integer_at(variant: Column, path: str) -> Column:
    """Return the value at ``path`` if it is an integer-valued JSON number, otherwise null."""
    is_number = _type_at(variant, path).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_integer = try_variant_get(variant, path, "double") % 1 == 0
    return when(is_number & is_integer, try_variant_get(variant, path, "bigint"))
