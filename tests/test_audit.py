import pytest

from caremap.plans import audit
from tests.oracle import assert_same

CASES = [
    (audit.field_profile, audit.FIELD_PROFILE_SQL, True),
    (audit.sparse_fields, audit.SPARSE_FIELDS_SQL, True),
    (audit.quality_metrics, audit.QUALITY_METRICS_SQL, True),
    (audit.issue_counts, audit.ISSUE_COUNTS_SQL, True),
    (audit.flagged_count, audit.FLAGGED_COUNT_SQL, True),
    (audit.readiness_kpis, audit.READINESS_KPIS_SQL, True),
    (audit.duplicate_ids, audit.DUPLICATE_IDS_SQL, True),
    (audit.null_byte_rows, audit.NULL_BYTE_ROWS_SQL, True),
    (audit.geo_contradictions, audit.GEO_CONTRADICTIONS_SQL, True),
    (audit.source_mismatches, audit.SOURCE_MISMATCHES_SQL, True),
    (audit.unsupported_claims, audit.UNSUPPORTED_CLAIMS_SQL, True),
    (audit.unsourced_claims, audit.UNSOURCED_CLAIMS_SQL, True),
    (audit.review_queue, audit.REVIEW_QUEUE_SQL, True),
    (audit.review_band_counts, audit.REVIEW_BAND_COUNTS_SQL, True),
    (audit.ranked_alerts, audit.RANKED_ALERTS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_audit_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered)


def test_issue_counts_example(spark):
    # Otherwise clean rows with ids 1, 1, 1, 2, NULL, NULL.
    from caremap.operators import audit as ops
    rows = [(i, "n", "c", "x", "a", "s1", "s1") for i in (1, 1, 1, 2, None, None)]
    df = spark.createDataFrame(rows, "facility_id bigint, name string, capability string, equipment string, "
                                     "specialties string, source_types string, source_ids string")
    df = df.selectExpr("*", "cast(null as string) as description", "cast(null as string) as address_city",
                       "cast(null as string) as latitude", "cast(null as string) as longitude")
    r = ops.issue_counts(df).first()
    assert (r.duplicate_id_count, r.duplicate_row_count, r.total_issue_count) == (1, 3, 3)
    assert ops.flagged_count(df).first().flagged_count == 0


def test_review_queue_example(spark):
    from caremap.operators import audit as ops
    df = spark.createDataFrame(
        [(7, "A\u0000B", None, "City", "State", "Cap", None, None, None, "id1", "0", "0")],
        "facility_id bigint, name string, description string, address_city string, address_stateOrRegion string, "
        "capability string, specialties string, equipment string, source_types string, source_ids string, "
        "latitude string, longitude string")
    r = ops.review_queue(df).first()
    assert (r.heavy_score, r.issue_score) == (10, 13)
