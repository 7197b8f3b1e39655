"""Backfill lookups: one row per join key, so left joins never change row counts.

Each reduction picks values by a total order (least row, least source id), so
results do not depend on partitioning, and every reduction is an aggregate
that combines map-side: a hot postcode or name costs one partial row per input
partition, never one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.text import lower_trim
from caremap.operators.cleaning import city_key


def postcode_attributes(gazetteer: DataFrame, postal: DataFrame) -> DataFrame:
    """Gazetteer and postal attributes per postcode in one aggregate.

    Both inputs are stacked with a side marker and grouped once by pincode,
    so no join is needed and the shuffle happens once.  The gazetteer side
    keeps its least (state, district, place, lat, lon) row, the postal side its
    least (state, district) row, NULLs sorting first.
    """
    g = gazetteer.filter(F.col("pincode").isNotNull()).select(
        "pincode",
        F.struct("state", "district", "place_name", "latitude", "longitude").alias("g"),
        F.lit(None).cast("struct<state:string,district:string>").alias("p"))
    p = postal.filter(F.col("pincode").isNotNull()).select(
        "pincode",
        F.lit(None).cast("struct<state:string,district:string,place_name:string,latitude:double,longitude:double>").alias("g"),
        F.struct("state", "district").alias("p"))
    both = g.unionByName(p).groupBy("pincode").agg(F.min("g").alias("g"), F.min("p").alias("p"))
    return both.select(
        "pincode", F.col("g.state").alias("gp_state"), F.col("g.district").alias("gp_district"),
        F.col("g.place_name").alias("gp_place"), F.col("g.latitude").alias("gp_lat"),
        F.col("g.longitude").alias("gp_lon"), F.col("p.state").alias("pl_state"),
        F.col("p.district").alias("pl_district"))


def city_centroids(gazetteer: DataFrame) -> DataFrame:
    """Mean gazetteer point per normalised place name (six-digit runs removed)."""
    keyed = gazetteer.select(city_key("place_name").alias("city_key"), "latitude", "longitude")
    return (keyed.filter(F.col("city_key").isNotNull() & (F.col("city_key") != ""))
            .groupBy("city_key").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def _least_by_id(value: str, source_id: Column) -> Column:
    """The non-NULL ``value`` of the row with the least source id (ties by value)."""
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(source_id.alias("k"), v.alias("v")))).getField("v")


def entity_name_points(entities: DataFrame) -> DataFrame:
    """One point per normalised entity name, from the row with the least id."""
    rows = entities.filter(F.col("name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = (rows.groupBy(lower_trim("name").alias("name_key"))
            .agg(F.min(F.struct("wikidata_id", "latitude", "longitude")).alias("b")))
    return best.select(F.lit("wikidata").alias("source"), "name_key", F.lit(None).cast("string").alias("state_key"),
                       F.col("b.latitude").alias("latitude"), F.col("b.longitude").alias("longitude"),
                       F.lit(None).cast("string").alias("city"))


def name_state_points(lookup: DataFrame, source: str, id_col: str, name_col: str, state_col: str,
                      city_col: str) -> DataFrame:
    """One row per (name key, state key) of a map or place lookup.

    Latitude, longitude and city are each the non-NULL value from the row with
    the least source id; a NULL state key forms its own group.
    """
    rows = lookup.filter(F.col(name_col).isNotNull() & F.col("latitude").isNotNull()).select(
        lower_trim(name_col).alias("name_key"), lower_trim(state_col).alias("state_key"),
        F.col(id_col).cast("string").alias("_id"), "latitude", "longitude", F.col(city_col).alias("city"))
    sid = F.col("_id")
    return rows.groupBy("name_key", "state_key").agg(
        _least_by_id("latitude", sid).alias("latitude"), _least_by_id("longitude", sid).alias("longitude"),
        _least_by_id("city", sid).alias("city")
    ).select(F.lit(source).alias("source"), "name_key", "state_key", "latitude", "longitude", "city")


def map_name_points(map_elements: DataFrame) -> DataFrame:
    return name_state_points(map_elements, "osm", "osm_id", "name", "addr_state", "addr_city")


def place_name_points(places: DataFrame) -> DataFrame:
    return name_state_points(places, "overture", "id", "name", "state", "city")


def name_points(entities: DataFrame, map_elements: DataFrame, places: DataFrame) -> DataFrame:
    return (entity_name_points(entities).unionByName(map_name_points(map_elements))
            .unionByName(place_name_points(places)))
