"""Points in polygons by grid cells.

A polygon is cut into the cells of a grid.  Cells that no edge touches lie
wholly inside or outside and need no geometry; only points in the other cells
are tested exactly, and only against the edges that matter there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GEOMETRY = "type string, coordinates array<array<array<double>>>"


def edges(boundaries: DataFrame, name: str, geometry: str) -> DataFrame:
    """Edges of all GeoJSON polygons: id, name, ring (0 is the outer one), x1, y1, x2, y2.

    Boundaries without a name, and those whose geometry is no polygon, have none.
    """
    shape = F.from_json(geometry, GEOMETRY)
    rings = (boundaries.filter(F.col(name).isNotNull()).select(F.col(name).alias("name"), F.xxhash64(name, geometry).alias("id"),
                                                              shape.alias("g")).filter("g.type = 'Polygon'")
             .select("id", "name", F.posexplode("g.coordinates").alias("ring", "p")))
    return (rings.select("id", "name", "ring", "p", F.posexplode("p").alias("i", "a"))
            .withColumn("b", F.get("p", (F.col("i") + 1) % F.size("p")))
            .select("id", "name", "ring", *[F.get(p, F.lit(i)).alias(c) for p, i, c in (("a", 0, "x1"), ("a", 1, "y1"), ("b", 0, "x2"), ("b", 1, "y2"))]))


def contains(sides: Column, x: Column, y: Column) -> Column:
    """Whether a point lies in a polygon or on its edge, from all edges that a ray to the east can meet."""
    def on_edge(e: Column) -> Column:
        return (((e.x2 - e.x1) * (y - e.y1) == (e.y2 - e.y1) * (x - e.x1)) & x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2))
                & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2)))

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & (x < (e.x2 - e.x1) * (y - e.y1) / (e.y2 - e.y1) + e.x1)

    rings = F.transform(F.filter(sides, crossed), lambda e: e.ring)

    def inside(ring: Column) -> Column:
        return F.size(F.filter(rings, lambda r: r == ring)) % 2 == 1

    return F.exists(sides, on_edge) | (inside(F.lit(0)) & ~F.exists(F.array_distinct(rings), lambda r: (r > 0) & inside(r)))


def grid_cells(boundaries: DataFrame, name: str, geometry: str, side: float = 0.5) -> DataFrame:
    """Cells that polygons cover: row, cell, name and sides, which is NULL where the whole cell lies inside."""
    row, cell = F.col("row"), F.col("cell")
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = (edges(boundaries, name, geometry)
            .withColumn("row", F.explode(F.sequence(F.floor(low / side) - 1, F.floor(high / side) + 1)))
            .filter((low <= (row + 1) * side) & (high >= row * side))
            .groupBy("id", "name", "row")
            .agg(F.collect_list(F.struct("ring", "x1", "y1", "x2", "y2")).alias("all"),
                 F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east")))
    cells = (rows.withColumn("cell", F.explode(F.sequence(F.floor(F.col("west") / side), F.floor(F.col("east") / side))))
             .withColumn("sides", F.filter("all", lambda e: F.greatest(e.x1, e.x2) >= cell * side)))
    touched = F.exists("sides", lambda e: (F.least(e.x1, e.x2) <= (cell + 1) * side))
    whole = contains(F.col("sides"), (cell + 0.5) * side, (row + 0.5) * side)
    return (cells.withColumns({"touched": touched, "whole": whole}).filter("touched or whole")
            .select("row", "cell", "name", F.when(F.col("touched"), F.col("sides")).alias("sides")))


def boundaries_of_points(points: DataFrame, boundaries: DataFrame, name: str = "state_name", geometry: str = "geometry",
                         side: float = 0.5) -> DataFrame:
    """``points`` (latitude, longitude and anything else) with the sorted distinct names of the boundaries they lie in."""
    places = (points.select("latitude", "longitude").distinct()
              .withColumns({"row": F.floor(F.col("latitude") / side), "cell": F.floor(F.col("longitude") / side)}))
    found = (places.join(grid_cells(boundaries, name, geometry, side), ["row", "cell"])
             .filter(F.col("sides").isNull() | contains(F.col("sides"), F.col("longitude"), F.col("latitude")))
             .groupBy("latitude", "longitude").agg(F.sort_array(F.collect_set("name")).alias("names")))
    return (points.join(found, ["latitude", "longitude"], "left")
            .select(*points.columns, F.coalesce("names", F.array().cast("array<string>")).alias("names")))
