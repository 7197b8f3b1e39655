"""Points in polygons against a plain test of every polygon."""

import json
import random

import pytest

from caremap.operators.boundaries import boundaries_of_points
from caremap.plans import boundaries
from caremap.plans.cleaning import canonical_states
from caremap.tables import BOUNDARIES, read_table


def lies_in(ring, x, y):
    """'edge', True or False for one ring."""
    inside = False
    for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:] + ring[:1], strict=True):
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return "edge"
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def covers(geometry, x, y):
    outer, *holes = [lies_in(r, x, y) for r in json.loads(geometry)["coordinates"]]
    return "edge" in (outer, *holes) or outer and not any(holes)


def test_cells_equal_testing_every_polygon(spark):
    draw = random.Random(4)
    star = [[80 + (6 if i % 2 else 2.5) * x, 20 + (6 if i % 2 else 2.5) * y] for i, (x, y) in enumerate(
        [(1, 0), (0.7, 0.7), (0, 1), (-0.7, 0.7), (-1, 0), (-0.7, -0.7), (0, -1), (0.7, -0.7)])]
    hole = [[79.5, 19.5], [80.5, 19.5], [80.5, 20.5], [79.5, 20.5], [79.5, 19.5]]
    box = [[78, 18], [90, 18], [90, 30], [78, 30], [78, 18]]
    shapes = [("star", [star + star[:1], hole]), ("box", [box]), ("line", [[[70, 10], [71, 11]]])]
    rows = [(n, json.dumps({"type": "Polygon", "coordinates": c})) for n, c in shapes]
    extra = [(None, rows[1][1]), ("point", json.dumps({"type": "Point", "coordinates": [80, 20]})), ("broken", "{")]
    frame = spark.createDataFrame(rows + extra, "state_name string, geometry string")
    points = [(draw.uniform(10, 32), draw.uniform(70, 92)) for _ in range(1500)]
    points += [(20.0, 80.0), (19.5, 80.0), (20.5, 80.5), (18.0, 78.0), (18.0, 85.0), (25.0, 90.0), (30.0, 90.0), (10.5, 70.5)] * 2
    want = sorted((lat, lon, sorted(n for n, g in rows if covers(g, lon, lat))) for lat, lon in points)
    for side in (0.5, 3.0):
        got = boundaries_of_points(spark.createDataFrame(points, "latitude double, longitude double"), frame, side=side)
        assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_state_check_equals_a_plain_one(spark, request, folder):
    tables = request.getfixturevalue(folder)
    shapes = [(r.state_name, r.geometry) for r in read_table(spark, tables, BOUNDARIES).collect() if r.state_name is not None]
    official = {r.address_stateOrRegion: r.state_canonical for r in canonical_states(spark, tables).collect()}
    found = boundaries.boundary_state_check(spark, tables).collect()
    for r in found:
        states = sorted({n for n, g in shapes if covers(g, r.longitude, r.latitude)})
        assert r.boundary_states == states
        if r.result in ("agrees", "differs"):
            assert r.state_canonical in official.values()
            plain = ["".join(c for c in x.lower() if c.isascii() and c.isalnum()) for x in (r.state_canonical, *states)]
            assert (r.result == "agrees") >= (plain[0] in plain[1:])
        else:
            assert r.result == ("unstated" if states else "outside")
    assert {r.result for r in found} >= {"agrees", "differs", "outside"}


def test_every_boundary_keeps_its_row(spark, mid_dir):
    joined = boundaries.state_boundary_gaps(spark, mid_dir)
    assert joined.count() == read_table(spark, mid_dir, BOUNDARIES).count()
    assert joined.filter("band = 'no data'").count() and joined.filter("band != 'no data'").count()
