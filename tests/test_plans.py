"""Plan properties: both join plans of the cleaning job agree, results ignore partitioning, no Python in scoring."""

import contextlib
import io

from caremap.operators import enrich
from caremap.plans import cleaning, gaps, scoring
from caremap.tables import REGISTRY, read_table
from tests.oracle import rows_of_df


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _sorted(df):
    return sorted(rows_of_df(df), key=repr)


def test_looking_up_distinct_keys_equals_joining_every_row(spark, odd_dir):
    raw = read_table(spark, odd_dir, REGISTRY)
    lk = cleaning.lookups(spark, odd_dir)
    every_row = enrich.prepare_registry(raw)
    for df, keys in enrich._reduced_lookups(lk):
        every_row = every_row.join(df, keys, "left")
    found = enrich.enrich_facilities(raw, lk)
    assert found.count() == raw.count()
    assert _sorted(found) == _sorted(enrich._resolve(every_row, raw.columns))


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    base = _sorted(gaps.state_gaps(spark, mid_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = _sorted(gaps.state_gaps(spark, mid_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = _sorted(gaps.state_gaps(spark, mid_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == three == seventeen


def test_scoring_plan_has_no_python(spark, small_dir):
    plan = scoring.scores(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_place_box_filters_reach_the_scan(spark, small_dir):
    plan = _explain(cleaning.places_rows(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(f in pushed[0] for f in ("GreaterThanOrEqual(bbox.ymin,6.0)", "LessThanOrEqual(bbox.ymax,37.5)",
                                                   "GreaterThanOrEqual(bbox.xmin,68.0)", "LessThanOrEqual(bbox.xmax,97.5)"))


def test_supply_scan_reads_only_needed_columns(spark, small_dir):
    plan = _explain(gaps.state_gaps(spark, small_dir))
    assert "ReadSchema: struct<source_types:string,address_stateOrRegion:string>" in plan


def test_cleaning_job_keeps_rows_and_uses_every_source(spark, mid_dir):
    import tempfile

    silver, written = cleaning.run_enrichment(spark, mid_dir, tempfile.mkdtemp(prefix="caremap-enrich-test-"))
    assert written == read_table(spark, mid_dir, REGISTRY).count() == silver.count()
    counts = {r.coord_source: r.rows for r in enrich.coord_source_counts(silver).collect()}
    assert set(counts) == {"original", "wikidata", "osm", "overture", "geonames_pin", "geonames_city", "none"}
    assert sum(counts.values()) == written
