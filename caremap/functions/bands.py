"""Traffic-light and severity bands used by the review and map views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.text import col


def gap_band(gap: str | Column) -> Column:
    """> 100 severe, > 50 high, > 25 moderate, else low; NULL is 'no data'."""
    g = col(gap)
    return (F.when(g.isNull(), "no data").when(g > 100, "severe").when(g > 50, "high")
            .when(g > 25, "moderate").otherwise("low"))


def coverage_band(pct: str | Column) -> Column:
    """Coverage clamped to 0-100: >= 75 green, >= 50 amber, else red; NULL stays NULL."""
    p = F.least(F.greatest(col(pct), F.lit(0.0)), F.lit(100.0))
    return F.when(col(pct).isNull(), F.lit(None).cast("string")).when(p >= 75, "green").when(p >= 50, "amber").otherwise("red")


def percent_band(pct: str | Column) -> Column:
    """A 0-100 score (such as a referral score): >= 70 green, >= 40 amber, else red; NULL stays NULL."""
    p = col(pct)
    return F.when(p.isNull(), F.lit(None).cast("string")).when(p >= 70, "green").when(p >= 40, "amber").otherwise("red")


def signal_band(score_0_10: str | Column) -> Column:
    """A 0-10 signal taken as a percentage (x 10), banded as ``percent_band``."""
    return percent_band(col(score_0_10) * 10)


def heavy_band(heavy_score: str | Column) -> Column:
    """Review severity: >= 4 red, >= 2 amber, else green."""
    h = col(heavy_score)
    return F.when(h >= 4, "red").when(h >= 2, "amber").otherwise("green")
