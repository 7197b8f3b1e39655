"""Map elements: health-related nodes and ways with their tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.geo import INDIA_BOX, BoundingBox, in_box
from caremap.functions.patterns import HEALTH_AMENITIES, MAP_TAGS

MAP_COLUMNS = ["osm_id", "osm_type", "latitude", "longitude"] + [c for _, c in MAP_TAGS] + ["source_label"]


def _own_or_center(own: str, center: str):
    v = F.col(own)
    return F.when(v.isNull() | (v == 0), F.col(center)).otherwise(v)


def read_map_elements(elements: DataFrame, box: BoundingBox = INDIA_BOX,
                      amenities: list[str] = HEALTH_AMENITIES) -> DataFrame:
    """In-box nodes and ways with a health amenity or any healthcare tag.

    Each coordinate is the element's own unless NULL or 0, else its centre's.
    Repeated downloads of an element count once: rows are reduced to one per
    (type, id) by an aggregate that keeps the least row, so the pick is
    deterministic and combines map-side.
    """
    lat = _own_or_center("lat", "center.lat")
    lon = _own_or_center("lon", "center.lon")
    tags = F.col("tags")
    health = (F.coalesce(F.try_element_at(tags, F.lit("amenity")).isin(amenities), F.lit(False))
              | F.map_contains_key(tags, F.lit("healthcare")))
    kept = (elements.select(F.col("element_id"), F.col("element_type"), lat.alias("latitude"),
                            lon.alias("longitude"), tags)
            .filter(F.col("element_type").isin("node", "way") & health & in_box("latitude", "longitude", box)))
    projected = kept.select(
        F.col("element_id").cast("string").alias("osm_id"), F.col("element_type").alias("osm_type"),
        "latitude", "longitude",
        *[F.try_element_at(tags, F.lit(key)).alias(name) for key, name in MAP_TAGS])
    rest = [c for c in projected.columns if c not in ("osm_id", "osm_type")]
    return (projected.groupBy("osm_type", "osm_id").agg(F.min(F.struct(*rest)).alias("r"))
            .select("osm_id", "osm_type", *[F.col(f"r.{c}").alias(c) for c in rest])
            .withColumn("source_label", F.lit("overpass")))


def places_as_map_elements(places: DataFrame) -> DataFrame:
    """The places lookup reshaped into the map-elements schema."""
    null = F.lit(None).cast("string")
    return places.select(
        F.col("id").alias("osm_id"), F.lit("overture").alias("osm_type"), "latitude", "longitude",
        F.col("name"), F.col("name").alias("name_en"), F.col("category_primary").alias("amenity"),
        F.col("category_primary").alias("healthcare"), null.alias("operator"), null.alias("beds"),
        null.alias("emergency"), F.col("city").alias("addr_city"), F.col("state").alias("addr_state"),
        F.lit("overture_fallback").alias("source_label"))


def map_elements_or_fallback(primary: DataFrame | None, places: DataFrame, primary_available: bool = True) -> DataFrame:
    """The map-elements lookup, or the places reshaped when the primary is unavailable.

    Availability is a property of the download, not of its row count: an
    available but empty primary is kept as it is.
    """
    if primary_available and primary is not None:
        return primary
    return places_as_map_elements(places)


def read_overpass_json(spark, path: str) -> DataFrame:
    """Map elements from map API JSON payloads (``{"elements": [...]}``), one row per element.

    Tags are read as a string map, so any tag set is kept; the columns match
    the map-elements table, ready for ``read_map_elements``.
    """
    schema = ("elements array<struct<id:bigint,type:string,lat:double,lon:double,"
              "center:struct<lat:double,lon:double>,tags:map<string,string>>>")
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    e = F.explode("elements").alias("e")
    return raw.select(e).select(F.col("e.id").alias("element_id"), F.col("e.type").alias("element_type"),
                                F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"),
                                F.col("e.center").alias("center"),
                                F.coalesce(F.col("e.tags"), F.create_map().cast("map<string,string>")).alias("tags"))
