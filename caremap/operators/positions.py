"""Exact positions in a sorted table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caremap.sources.sinks import write_and_reload

#: monotonically_increasing_id() counts rows in its lowest bits and partitions above them.
ROW_BITS = 33


def with_positions(rows: DataFrame, order: list[Column], path: str, name: str = "position") -> DataFrame:
    """``rows`` with their position from 1 in the given order, stored at ``path``.

    The table is dealt to sorted ranges, so that every task numbers its own; a
    range starts after all rows of the ranges before it, whose sizes are one
    number per range.  Storing the result keeps ranges and numbers together even
    if an executor is lost.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.monotonically_increasing_id()
    placed = write_and_reload(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("_at", at), path)
    part = F.shiftright("_at", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .withColumn(name, F.col("_start") + within + 1).drop("_part", "_start", "_at"))


def keyed_records(records: DataFrame, key: str, path: str, name: str = "sync_key") -> DataFrame:
    """Distinct records with a unique key made from one that several may share.

    A shared key gets '#' and the record's position among those that share it,
    by all other columns in turn.
    """
    records = write_and_reload(records.distinct(), f"{path}/distinct")
    counts = records.groupBy(key).agg(F.count("*").alias("_n"))
    shared = records.join(counts.filter("_n > 1").select(key), key, "left_semi").select(records.columns)
    order = [F.col(c).asc_nulls_first() for c in [key, *[c for c in records.columns if c != key]]]
    placed = with_positions(shared, order, f"{path}/shared", "_position")
    firsts = placed.groupBy(key).agg(F.min("_position").alias("_first"))
    numbered = F.concat(F.col(key), F.lit("#"), F.col("_position") - F.col("_first") + 1)
    return (records.join(counts.filter("_n = 1").select(key), key, "left_semi").select(F.col(key).alias(name), *records.columns)
            .unionByName(placed.join(firsts, key).select(numbered.alias(name), *records.columns)))
