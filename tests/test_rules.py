"""Hand-computed cases of the registry rules, on small rows built here."""

from pyspark.sql import functions as F

from caremap.functions.states import canonical_state
from caremap.functions.trust import trust_weight
from caremap.operators import cleaning, gaps


def test_clean_text_rules_and_idempotence(spark):
    df = spark.createDataFrame([(" A\u0000B ", None), (" \u0000 ", "  a,b "), ("\tx ", "")],
                               "name string, source_types string")
    once = cleaning.clean_registry_text(df)
    assert [tuple(r) for r in once.collect()] == [("AB", ""), (None, "a,b"), ("\tx", "")]
    twice = cleaning.clean_registry_text(once)
    assert [tuple(r) for r in twice.collect()] == [tuple(r) for r in once.collect()]


def test_validated_points(spark):
    df = spark.createDataFrame([("6.0", "68.0"), ("37.5", "97.5"), ("20", "100"), ("x", "80"), (" 19.1 ", "72.8"),
                                ("NaN", "70"), ("0", "0")], "latitude string, longitude string")
    df = df.withColumn("facility_id", F.lit(1).cast("bigint")).withColumn("unique_id", F.lit("u"))
    got = [(r.latitude, r.longitude) for r in cleaning.validate_coordinates(df).collect()]
    assert got == [(6.0, 68.0), (37.5, 97.5), (None, None), (None, None), (19.1, 72.8), (None, None), (None, None)]


def test_match_keys(spark):
    df = spark.createDataFrame([("Bandra West 400050", " Apollo ", " Maharashtra "), ("1234567", None, None)],
                               "address_city string, name string, address_stateOrRegion string")
    r = cleaning.with_match_keys(df).select("pin", "city_key", "name_key", "state_key").collect()
    assert tuple(r[0]) == ("400050", "bandra west", "apollo", "maharashtra")
    assert tuple(r[1]) == ("123456", "7", None, None)


def test_trust_weights(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",), ("a,a",), ("a,,",), ("a,b,c,d",), ("   ",)], "s string")
    assert [r[0] for r in df.select(trust_weight("s")).collect()] == [0.333333, 0.333333, 0.333333, 0.666667,
                                                                      1.0, 1.0, 0.333333]


def test_canonical_states(spark):
    df = spark.createDataFrame([("ORISSA",), ("tamil nadu",), (None,), ("J&K",), ("uttar  PRADESH",)], "s string")
    assert [r[0] for r in df.select(canonical_state("s")).collect()] == [
        "Odisha", "Tamil Nadu", None, "Jammu & Kashmir", "Uttar  Pradesh"]


def test_misaligned_examples(spark):
    df = spark.createDataFrame([("12 Sector 5 Road", "X", None, None), ("Ring Road Clinic", "X", None, None),
                                ("A", "City Hospital", None, None), ("Call 022-555-1234", "X", None, None)],
                               "name string, address_city string, capability string, organization_type string")
    assert [r[0] for r in df.select(cleaning.misaligned_predicate()).collect()] == [True, False, True, True]


def test_gap_formulas(spark):
    survey = spark.createDataFrame(
        [("D1", "S1", 98.2, 91.5, 87.3, 95.1), ("D2", "S2", None, None, None, None),
         ("D3", "S3", 55.0, 55.0, 55.0, 55.0)],
        "district_name string, state_ut string, hh_electricity_pct double, hh_improved_water_pct double, "
        "hh_improved_sanitation_pct double, birth_registered_pct double")
    demand = {r.demand_state: r.demand_index for r in gaps.state_demand(survey).collect()}
    assert demand == {"S1": 7.0, "S2": 50.0, "S3": 45.0}
    silver = spark.createDataFrame([("S3", "a,b,c")] * 30 + [("Unsurveyed", "a,b,c")] * 20,
                                   "state_canonical string, source_types string")
    rows = {r.state: r for r in gaps.state_gaps(silver, survey).collect()}
    assert (rows["S3"].supply_score, rows["S3"].gap_score) == (3.0, 15.0)
    assert (rows["S1"].supply_score, rows["S1"].gap_score) == (0.0, 70.0)
    assert rows["Unsurveyed"].demand_index is None and rows["Unsurveyed"].gap_score == 25.0
    assert rows["S1"].confidence == "low" and rows["S3"].confidence == "medium"


def test_density_grid_conserves_points(spark, small_dir):
    from caremap.plans import gaps as plans
    points = plans.heatmap_points(spark, small_dir)
    grid = gaps.density_grid(points, 0.5)
    assert grid.agg(F.sum("points")).first()[0] == points.count()


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_clusters(nodes, k):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for i, (p1, n1, _) in enumerate(nodes):
        for p2, n2, _ in nodes[i + 1:]:
            if p1 == p2 and _levenshtein(n1, n2) <= k:
                a, b = find((p1, n1)), find((p2, n2))
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comps = {}
    for p, n, c in nodes:
        comps.setdefault(find((p, n)), []).append((p, n, c))
    out = []
    for members in comps.values():
        if len(members) >= 2:
            name = min(m[1] for m in members)
            out += [(p, n, name, len(members), c) for p, n, c in members]
    return sorted(out)


def test_flagged_rows_never_exceed_total_issues(spark, odd_dir):
    from caremap.operators import audit
    from caremap.tables import REGISTRY, read_table
    raw = read_table(spark, odd_dir, REGISTRY)
    flagged = audit.flagged_count(raw).first()[0]
    counts = audit.issue_counts(raw).first()
    bands = {r.band: r.rows for r in audit.review_band_counts(raw).collect()}
    assert flagged <= counts.total_issue_count
    assert bands.get("red", 0) + bands.get("amber", 0) == flagged
    assert sum(bands.values()) == raw.count()


def test_bands(spark):
    from caremap.functions import bands
    df = spark.createDataFrame([(101.0, 80.0, 7.0, 70.0, 4), (51.0, -5.0, 3.9, 39.9, 2), (None, None, None, None, 0)],
                               "gap double, cov double, sig double, pct double, heavy int")
    got = [tuple(r) for r in df.select(bands.gap_band("gap"), bands.coverage_band("cov"), bands.signal_band("sig"),
                                       bands.percent_band("pct"), bands.heavy_band("heavy")).collect()]
    assert got == [("severe", "green", "green", "green", "red"), ("high", "red", "red", "red", "amber"),
                   ("no data", None, None, None, "green")]
