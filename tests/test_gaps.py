import pytest

from caremap.operators import gaps as gap_rules
from caremap.plans import gaps
from tests.oracle import assert_same

CASES = [
    (gaps.state_gaps, gaps.STATE_GAPS_SQL, True),
    (gaps.high_confidence_gaps, gaps.HIGH_CONFIDENCE_GAPS_SQL, True),
    (gaps.state_gaps_from_context, gaps.STATE_GAPS_FROM_CONTEXT_SQL, True),
    (gaps.gap_bands, gaps.GAP_BANDS_SQL, False),
    (gaps.gap_kpis, gaps.GAP_KPIS_SQL, True),
    (gaps.heatmap_points, gaps.HEATMAP_POINTS_SQL, False),
    (gaps.density_grid, gaps.DENSITY_GRID_SQL, False),
    (gaps.coverage_bands, gaps.COVERAGE_BANDS_SQL, False),
    (gaps.state_gaps_by_capability, gaps.STATE_GAPS_BY_CAPABILITY_SQL, True),
    (gaps.heatmap_points_by_capability, gaps.HEATMAP_POINTS_BY_CAPABILITY_SQL, False),
    (gaps.state_capability_gaps, gaps.STATE_CAPABILITY_GAPS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_gaps_match_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered)


def test_repeated_scores_weigh_a_facility_as_often_as_a_join_would(spark):
    silver = spark.createDataFrame(
        [("a", "Goa", "x,y"), ("a", "Goa", "x"), ("b", "Goa", None), ("c", "Goa", "x"), (None, "Goa", "x")],
        "facility_id string, state_canonical string, source_types string")
    scores = spark.createDataFrame([("a", "icu"), ("a", "icu"), ("b", "icu"), ("c", "xray"), (None, "icu")],
                                   "facility_id string, capability string")
    joined, counted = (gap_rules.state_supply(rows(silver, scores, "icu")).first()
                       for rows in (gap_rules.scored_rows, gap_rules.counted_rows))
    assert counted.facility_count == joined.facility_count == 5
    assert counted.weight_sum == joined.weight_sum and abs(counted.mean_weight - joined.mean_weight) < 1e-5
    assert counted.source_type_variants == joined.source_type_variants == 2
