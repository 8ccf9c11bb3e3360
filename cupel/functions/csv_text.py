"""Parse CSV lines with any field count. ``from_csv`` needs a fixed schema and hides ragged rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# RFC 4180 quoting for Spark's CSV reader and writer: a doubled quote is the only escape sequence.
# With the default options, backslash and NUL are also treated as special characters.
STANDARD_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'\G("{_QUOTED_TEXT}"|[^,]*+),'


def split_csv_fields(line: Column) -> Column:
    """Split a line into raw fields on unquoted commas, preserving the quotes."""
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD))
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_value(field: Column) -> Column:
    """Unquote a field, unescaping ``""`` to ``"`` inside the quotes. Empty fields become null.

    A field with malformed quoting is returned unchanged.
    """
    unquoted = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf'^"{_QUOTED_TEXT}"\z')
    return (
        when(field.isin("", '""'), None)
        .when(is_quoted, replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
