"""Area reports and unique keys against plain counting."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caremap.operators.positions import keyed_records, with_positions
from caremap.plans import areas, changes, cleaning
from caremap.session import new_workspace
from caremap.streaming import parts
from caremap.tables import REGISTRY, read_table


def pin(text):
    text = (text or "").strip(" ")
    return text if re.fullmatch("[0-9]{6}", text) else None


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_area_evidence_equals_plain_counting(spark, request, folder):
    tables = request.getfixturevalue(folder)
    district = {r.pincode: r.gp_district for r in cleaning.postcode_attributes(spark, tables).collect()}
    want = defaultdict(lambda: [0, 0, set()])
    for r in cleaning.cleaned_registry(spark, tables).collect():
        code = pin(r.address_zipOrPostcode)
        city = None if r.address_city is None else re.sub("[0-9]{6}", "", r.address_city).lower().strip(" ")
        path = [r.state_canonical, district.get(code), city, code]
        n = len(r.source_types.split(",")) if (r.source_types or "").strip(" ") else 1
        for i in range(4):
            if all(path[:i + 1]):
                group = want[(["state", "district", "city", "pincode"][i], *path[:i + 1], *[None] * (3 - i))]
                group[0] += 1
                group[1] += {1: 333333, 2: 666667}.get(n, 1000000)
                group[2] |= {r.source_types} - {None}
    got = {tuple(r)[:5]: tuple(r)[5:] for r in areas.area_evidence_rollup(spark, tables).collect()}
    label = lambda n: "high" if n >= 3 else "medium" if n else "low"
    assert got == {k: (n, w / 1e6, len(s), label(len(s))) for k, (n, w, s) in want.items()}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_source_reach_is_near_the_exact_number(spark, request, folder):
    tables = request.getfixturevalue(folder)
    postcodes = cleaning.postcode_attributes(spark, tables)
    place = {r.pincode: (r.gp_state, r.gp_district) for r in postcodes.collect()}
    exact = defaultdict(set)
    registry = read_table(spark, tables, REGISTRY)
    for r in registry.select("address_zipOrPostcode", "source_ids").collect():
        state, district = place.get(pin(r.address_zipOrPostcode), (None, None))
        tags = {t.strip(" ") for t in (r.source_ids or "").split(",")} - {""}
        exact["country", None, None] |= tags
        if state is not None:
            exact["state", state, None] |= tags
            if district is not None:
                exact["district", state, district] |= tags
    root = new_workspace(spark, "reach-test")
    for piece in registry.randomSplit([1.0, 1.0, 1.0], seed=2):
        areas.add_sources(piece, postcodes, root)
    for found in (areas.source_reach(spark, tables), areas.ops.source_reach(parts.state(spark, root))):
        got = {(r.level, r.state, r.district): r.sources for r in found.collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - len(v)) <= max(2, 0.05 * len(v)) for k, v in exact.items())


def test_positions_equal_a_sorted_list(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 601).alias("a"), "id")
    placed = with_positions(rows, [F.col("a"), F.col("id")], f"{new_workspace(spark, 'positions-test')}/rows")
    assert [(r.a, r.id) for r in placed.orderBy("position").collect()] == sorted((i * 7919 % 601, i) for i in range(5000))
    assert [r.position for r in placed.orderBy("position").collect()] == list(range(1, 5001))


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_keyed_copy_equals_sorting_each_group(spark, request, folder):
    tables = request.getfixturevalue(folder)
    copy = changes.keyed_registry_copy(spark, tables)
    rows = [tuple(r) for r in copy.collect()]
    groups = defaultdict(list)
    first = ["facility_id", *[c for c in copy.columns if c not in ("sync_key", "unique_id", "facility_id")]]
    places = [copy.columns.index(c) for c in first]

    def key(row):
        values = [row[i] for i in places]
        return [(v is not None, v != v, 0 if v is None or v != v else v) for v in values]

    for row in rows:
        groups[row[copy.columns.index("unique_id")]].append(row)
    for unique_id, group in groups.items():
        names = [r[0] for r in sorted(group, key=key)]
        assert names == ([unique_id] if len(group) == 1 else [f"{unique_id}#{i + 1}" for i in range(len(group))])
    assert len({r[0] for r in rows}) == len(rows) == changes.seed_copy(read_table(spark, tables, REGISTRY)).distinct().count()


def test_one_key_may_hold_most_records(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 3 < 2, "hot").otherwise(F.col("id").cast("string")).alias("k"), "id")
    keyed = keyed_records(rows.unionByName(rows.limit(10)), "k", new_workspace(spark, "hot-key-test"), "name")
    hot = sorted((r.id, r.name) for r in keyed.filter("k = 'hot'").collect())
    assert [n for _, n in hot] == [f"hot#{i + 1}" for i in range(len(hot))] and keyed.count() == 4000
