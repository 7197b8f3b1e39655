import math

import pytest
from pyspark.sql import functions as F
from caremap.plans import search


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(math.sqrt(x), 1.0))


def test_referral_job_runs_over_all_postcodes(spark, small_dir):
    df = search.nearby_referrals(spark, small_dir)
    assert df.filter(F.col("rank") > 10).count() == 0
    assert df.filter(F.col("distance_km") > 25.0).count() == 0


def test_a_tag_never_removes_items(spark):
    from caremap.operators.uploads import tag_from_upload

    rows = [("a", "x,x"), ("b", "x,,"), ("c", None), ("d", "x, lic")]
    silver = spark.createDataFrame([(n, "Goa", s) for n, s in rows], "name string, address_stateOrRegion string, source_types string")
    upload = spark.createDataFrame([(n, "goa") for n, _ in rows], "n string, s string")
    found = {r.name: r.source_types for r in tag_from_upload(silver, upload, "lic", "n", "s").collect()}
    assert found == {"a": "x,x,lic", "b": "x,,,lic", "c": "lic", "d": "x, lic"}
