"""Trust weight of a record from the number of sources it lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.text import col, comma_count, is_blank


def source_count(source_types: str | Column) -> Column:
    """1 + commas in ``source_types``; NULL, ``''`` or blank text gives 1.

    Repeated and empty items count, so ``'a,,'`` lists three sources.
    """
    s = col(source_types)
    return F.when(is_blank(s), F.lit(1)).otherwise(comma_count(s) + 1).cast("int")


def trust_weight_decimal(source_types: str | Column) -> Column:
    """``min(source_count / 3, 1)`` as a six-place decimal: 0.333333, 0.666667 or 1."""
    n = source_count(source_types)
    return F.least(F.round(n.cast("decimal(12,6)") / F.lit(3), 6), F.lit(1)).cast("decimal(7,6)")


def trust_weight(source_types: str | Column) -> Column:
    """Trust weight as a double."""
    return trust_weight_decimal(source_types).cast("double")
