"""Small helpers that the operators of this package share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.session import new_workspace

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Spark's setting for deleting a query's shuffle files when it has ended.
DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read again.

    This cuts the lineage: a lost executor re-reads the files instead of
    recomputing what led to them.  What was shuffled for them is no longer
    needed then and is deleted at once, so that long jobs don't pile it up.
    """
    spark = df.sparkSession
    path = f"{new_workspace(spark, label)}/rows"
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Number of words of a text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)
