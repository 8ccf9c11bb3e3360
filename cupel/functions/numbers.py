"""Numeric parsing for dirty text. Anything but a plain number becomes null instead of raising."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def is_finite(number: Column | str) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal number as a double, allowing a sign, an exponent and surrounding spaces.

    The cast validates the syntax but also accepts ``NaN``, ``1d`` and ``0x1p3``, so the
    characters are checked first. Values outside the double range overflow to infinity.
    """
    return when(text.rlike(r"^[0-9.eE +-]*+\z"), text.try_cast("double"))


def whole_units(number: Column) -> Column:
    """Truncate toward zero, returning null if the result overflows an int."""
    return number.try_cast("int")
