"""Geography: the country box and great-circle distances."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.text import col


@dataclass(frozen=True)
class BoundingBox:
    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Country box of India in WGS84 degrees, bounds included.
INDIA_BOX = BoundingBox(lat_min=6.0, lat_max=37.5, lon_min=68.0, lon_max=97.5)

EARTH_RADIUS_KM = 6371.0


def lat_in_box(lat: str | Column, box: BoundingBox = INDIA_BOX) -> Column:
    return col(lat).between(box.lat_min, box.lat_max)


def lon_in_box(lon: str | Column, box: BoundingBox = INDIA_BOX) -> Column:
    return col(lon).between(box.lon_min, box.lon_max)


def in_box(lat: str | Column, lon: str | Column, box: BoundingBox = INDIA_BOX) -> Column:
    """True when both coordinates are inside the box; NULL or NaN fails."""
    return F.coalesce(lat_in_box(lat, box) & lon_in_box(lon, box), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))
