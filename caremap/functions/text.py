"""Text rules of the registry: NUL stripping, space trimming and emptiness.

Three notions of "present" occur in the registry's rules and are kept apart:

* ``is_null``      -- the value is NULL;
* ``is_empty``     -- NULL or exactly ``''`` (no trimming);
* ``is_blank``     -- NULL or ``''`` after trimming spaces.

Trimming always removes U+0020 only; tabs and other white space stay, which is
what Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_nul(c: str | Column) -> Column:
    """Remove every U+0000 character."""
    return F.translate(col(c), NUL, "")


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 characters only."""
    return F.trim(col(c))


def clean_text(c: str | Column) -> Column:
    """Strip NUL, trim spaces, then turn ``''`` into NULL."""
    return F.nullif(trim_spaces(strip_nul(c)), F.lit(""))


def is_empty(c: str | Column) -> Column:
    """NULL or exactly ``''``."""
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: str | Column) -> Column:
    """NULL or ``''`` after trimming spaces."""
    c = col(c)
    return c.isNull() | (trim_spaces(c) == F.lit(""))


def has_nul(c: str | Column) -> Column:
    """True when the text contains U+0000; NULL text gives False."""
    return F.coalesce(F.instr(col(c), NUL) > 0, F.lit(False))


def lower_trim(c: str | Column) -> Column:
    """Normalised join key: lower-cased, spaces trimmed."""
    return F.lower(trim_spaces(c))


def comma_count(c: str | Column) -> Column:
    """Number of ``,`` characters in the text (NULL for NULL)."""
    c = col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))


def item_count_empty_zero(c: str | Column) -> Column:
    """Items of a comma list: 0 when NULL or exactly ``''``, else 1 + commas.

    Repeated and empty items count, so ``'a,,'`` has three items.
    """
    c = col(c)
    return F.when(is_empty(c), F.lit(0)).otherwise(comma_count(c) + 1).cast("int")


def item_count_blank_zero(c: str | Column) -> Column:
    """Items of a comma list: 0 when blank after trimming spaces, else 1 + commas."""
    c = col(c)
    return F.when(is_blank(c), F.lit(0)).otherwise(comma_count(c) + 1).cast("int")
