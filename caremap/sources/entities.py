"""Knowledge-base entity bindings: id, label and point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.numbers import parse_decimal

ENTITY_COLUMNS = ["wikidata_id", "name", "latitude", "longitude"]


def _parsed(points: DataFrame) -> DataFrame:
    return points.select(
        F.substring_index(F.col("item"), "/", -1).alias("wikidata_id"),
        F.col("item_label").alias("name"),
        parse_decimal("lat").alias("latitude"), parse_decimal("lon").alias("longitude"))


def read_entities(points: DataFrame) -> DataFrame:
    """Rows whose coordinates both parse; the id is the last path segment of the item URI."""
    return _parsed(points).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def count_dropped_entities(points: DataFrame) -> DataFrame:
    return _parsed(points).agg(F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull())
                               .alias("dropped_rows"))


def read_entity_bindings_json(spark, path: str) -> DataFrame:
    """Flatten a SPARQL JSON result (``results.bindings``) into item, label and point text."""
    raw = spark.read.option("multiLine", True).json(path)
    b = F.explode(F.col("results.bindings")).alias("b")
    return raw.select(b).select(
        F.col("b.item.value").alias("item"), F.col("b.itemLabel.value").alias("item_label"),
        F.col("b.lat.value").alias("lat"), F.col("b.lon.value").alias("lon"))
