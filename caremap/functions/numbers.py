"""Parsing and rounding helpers.

Registry counts and coordinates arrive as text.  A value counts as a number
only when it is a plain decimal literal, optionally signed and padded with
white space; words such as ``NaN``, ``twelve`` or ``200+`` are not numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.text import col

# A plain decimal literal with optional sign and surrounding ASCII white space.
DECIMAL_LITERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_decimal(c: str | Column) -> Column:
    """Text to double when it is a plain decimal literal, else NULL.

    Already-numeric columns are cast through their text form, so both text and
    double coordinates are accepted.
    """
    text = col(c).cast("string")
    return F.when(text.rlike(DECIMAL_LITERAL), text.try_cast("double"))


def zero_if_missing(c: Column) -> Column:
    """NULL and NaN become 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def saturate(x: Column, cap: float) -> Column:
    """``min(x / cap, 1)`` with no lower clamp."""
    return F.least(x / F.lit(float(cap)), F.lit(1.0))
