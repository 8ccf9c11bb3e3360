"""Strict parsing, canonical serialization and schema validation of individual JSON values."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

_JSON_SCHEMA_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_LIMIT_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}


def canonical(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def parse_json_object(text: str) -> dict | None:
    """Parse a JSON object, reading whole-number floats such as ``2.0`` as integers.

    Return ``None`` if the text is not a valid JSON object or cannot be serialized canonically.
    """
    try:
        value = json.loads(text, parse_float=_parse_number)
        canonical(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def find_schema_violations(
    value: Any, schema: Mapping[str, Any] | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a value against a JSON Schema, yielding the path and keyword of each violation.

    Supports ``type``, ``enum``, ``pattern``, ``items``, ``properties``, ``required``,
    ``additionalProperties`` and inclusive bounds on numbers, string lengths and array lengths.
    """
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} unexpected"
        return

    allowed_types = schema.get("type", list(_JSON_SCHEMA_TYPES))
    allowed_types = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _JSON_SCHEMA_TYPES[name] for name in allowed_types):
        yield f"{path} type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if type(value) in _LIMIT_KEYWORDS:
        min_keyword, max_keyword = _LIMIT_KEYWORDS[type(value)]
        size = len(value) if isinstance(value, str | list) else value
        if size < schema.get(min_keyword, size):
            yield f"{path} {min_keyword}"
        if size > schema.get(max_keyword, size):
            yield f"{path} {max_keyword}"

    if isinstance(value, str) and not re.search(schema.get("pattern", ""), value):
        yield f"{path} pattern"
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        for name in sorted(set(schema.get("required", ())) - value.keys()):
            yield f"{path}.{name} required"
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_schema_violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )
