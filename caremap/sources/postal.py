"""Postal lookup: one row per postcode from a postal service, or the gazetteer as fallback."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSTAL_SCHEMA = T.StructType([
    T.StructField("pincode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("block", T.StringType()),
    T.StructField("circle", T.StringType()),
    T.StructField("office_count", T.IntegerType()),
    T.StructField("source_label", T.StringType()),
])


def empty_postal(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], POSTAL_SCHEMA)


def gazetteer_as_postal(gazetteer: DataFrame) -> DataFrame:
    """The gazetteer reshaped into the postal schema: one row per place, no dedup."""
    return gazetteer.filter(F.col("pincode").isNotNull()).select(
        "pincode", "state", "district", F.col("taluka").alias("block"),
        F.lit(None).cast("string").alias("circle"), F.lit(1).cast("int").alias("office_count"),
        F.lit("geonames_fallback").alias("source_label"))


def postcodes_or_fallback(primary: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The service-built postal table if it has rows, else the gazetteer fallback."""
    if not primary.isEmpty():
        return primary
    return gazetteer_as_postal(gazetteer)


REPLY_SCHEMA = ("array<struct<Status:string,PostOffice:array<struct<State:string,District:string,"
                "Block:string,Circle:string>>>>")


def lookup_postcodes(offices: DataFrame, fetch: Callable[[str], str], partitions: int | None = None) -> DataFrame:
    """Ask a postal service about every distinct post-office postcode.

    ``fetch(pincode)`` returns the service's JSON reply text.  Calls run on
    executors in batches (``mapInPandas``); concurrency is bounded by the
    number of partitions.  Replies are parsed with Spark's JSON reader: a
    reply with status ``Success`` gives the first office's state, district,
    block and circle plus the office count; failures are dropped.  Callers
    should store the result once, since Spark may re-run a task.
    """
    pins = (offices.filter(F.col("pincode").isNotNull())
            .select(F.lpad(F.col("pincode").cast("string"), 6, "0").alias("pincode")).distinct())
    if partitions:
        pins = pins.repartition(partitions, "pincode")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = []
            for pin in batch["pincode"]:
                try:
                    replies.append(fetch(pin))
                except Exception as exc:  # a failed call is recorded as a failed reply
                    replies.append(json.dumps([{"Status": f"Error: {type(exc).__name__}"}]))
            yield pd.DataFrame({"pincode": batch["pincode"], "reply": replies})

    replies = pins.mapInPandas(call, "pincode string, reply string")
    parsed = replies.select("pincode", F.get(F.from_json("reply", REPLY_SCHEMA), 0).alias("r"))
    first = F.get(F.col("r.PostOffice"), 0)
    return parsed.filter(F.col("r.Status") == "Success").select(
        "pincode", first.getField("State").alias("state"), first.getField("District").alias("district"),
        first.getField("Block").alias("block"), first.getField("Circle").alias("circle"),
        F.coalesce(F.array_size("r.PostOffice"), F.lit(0)).cast("int").alias("office_count"),
        F.lit("postalpincode_api").alias("source_label"))
