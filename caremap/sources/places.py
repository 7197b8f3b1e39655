"""Nested place records: keep health places inside the country box and flatten them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.geo import INDIA_BOX, BoundingBox
from caremap.functions.patterns import PLACE_KEYWORDS

PLACE_COLUMNS = ["id", "name", "category_primary", "longitude", "latitude", "confidence", "country", "state",
                 "city", "source_dataset"]


def read_places(places: DataFrame, box: BoundingBox = INDIA_BOX, keywords: list[str] = PLACE_KEYWORDS) -> DataFrame:
    """Places whose bounding box lies wholly in ``box`` and whose lower-cased
    primary category contains a keyword.

    The point is the box's (ymin, xmin) corner.  Country, state and city come
    from the first address, the dataset from the first source; an empty list
    gives NULLs.  The box filters are on nested fields, which Parquet scans
    push down.
    """
    cat = F.lower(F.col("categories.primary"))
    keyword_hit = reduce(lambda a, b: a | b, [cat.contains(k) for k in keywords])
    inside = ((F.col("bbox.ymin") >= box.lat_min) & (F.col("bbox.ymax") <= box.lat_max)
              & (F.col("bbox.xmin") >= box.lon_min) & (F.col("bbox.xmax") <= box.lon_max))
    first_address = F.get(F.col("addresses"), 0)
    first_source = F.get(F.col("sources"), 0)
    return places.filter(inside & keyword_hit).select(
        F.col("id"), F.col("names.primary").alias("name"), F.col("categories.primary").alias("category_primary"),
        F.col("bbox.xmin").alias("longitude"), F.col("bbox.ymin").alias("latitude"), F.col("confidence"),
        first_address.getField("country").alias("country"), first_address.getField("region").alias("state"),
        first_address.getField("locality").alias("city"), first_source.getField("dataset").alias("source_dataset"))
