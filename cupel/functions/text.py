"""Text cleaning. Case and Unicode form are never normalized, so keys compare exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, split, trim, when


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null, as in CSV. Strings of spaces are preserved."""
    return nullif(text, lit(""))


def trim_key(value: Column) -> Column:
    """Cast to string and trim surrounding spaces. Tabs and non-breaking spaces are preserved."""
    return trim(value.cast("string"))


def is_missing(text: Column | str) -> Column:
    """Check whether a field is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text), lit("")) == ""


def has_content(line: Column) -> Column:
    """Check whether a line is non-blank. Usually short-circuits on the first character."""
    return (line >= "!") | line.rlike(r"\S")


def split_non_blank_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop blank lines. LF-only text avoids the regex split."""
    lines = when(text.contains("\r"), split(text, r"\r?\n")).otherwise(
        split(text, "\n")
    )
    return F.filter(lines, has_content)
