import pytest

from caremap.plans import scoring
from tests.oracle import assert_same, rows_of_df

CASES = [
    (scoring.capability_matches, scoring.CAPABILITY_MATCHES_SQL, False),
    (scoring.scores, scoring.SCORES_SQL, False),
    (scoring.capability_quality_scores, scoring.CAPABILITY_QUALITY_SCORES_SQL, False),
    (scoring.capability_context_scores, scoring.CAPABILITY_CONTEXT_SCORES_SQL, False),
    (scoring.score_distribution, scoring.SCORE_DISTRIBUTION_SQL, True),
    (scoring.top_scores, scoring.TOP_SCORES_SQL, True),
    (scoring.capability_summary, scoring.CAPABILITY_SUMMARY_SQL, True),
    (scoring.capability_coverage_by_state, scoring.CAPABILITY_COVERAGE_BY_STATE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_scoring_matches_sql(spark, request, job, sql, ordered, which):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir, ordered)


def test_quantiles_are_values_within_rank_tolerance(spark, mid_dir):
    import math
    from collections import defaultdict
    by_cap = defaultdict(list)
    for fid, cap, score, *_ in rows_of_df(scoring.scores(spark, mid_dir)):
        by_cap[cap].append(score)
    for cap, rows, *ps in rows_of_df(scoring.score_quantiles(spark, mid_dir)):
        values = sorted(by_cap[cap])
        assert rows == len(values)
        assert ps == sorted(ps)
        for q, p in zip([0.25, 0.5, 0.75, 0.9], ps):
            assert p in values
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            target = q * rows
            assert min(abs(r - target) for r in ranks) <= 0.01 * rows + 1 or math.isclose(p, values[math.ceil(target) - 1])


def test_hand_computed_components(spark):
    from pyspark.sql import functions as F
    from caremap.operators import scoring as ops
    # Term in the description, 5 specialties, 3 equipment, 3 procedures: 5 + 6.5 + 4.8.
    df = spark.createDataFrame([("ICU", "Has an icu ward", "a,b,c,d,e", "x,y,z", "p,q,r")],
                               "capability string, d_description string, d_specialties string, "
                               "d_equipment string, d_procedure string")
    assert df.select(F.round(ops.capability_evidence_score(), 2)).first()[0] == 16.3
    # 100 beds, 10 doctors, 20 facts: 4 + 1.4 + 5; junk counts as 0.
    df = spark.createDataFrame([("100", "10", "20"), ("null", "many", None)],
                               "d_capacity string, d_numberDoctors string, d_number_of_facts_about_the_organization string")
    assert [r[0] for r in df.select(F.round(ops.organizational_capacity_score(), 2)).collect()] == [10.4, 0.0]
    # Regional 80, 60, 90, 70 -> 11.25; digital: 3 platforms, logo, 500 followers -> 8.5.
    df = spark.createDataFrame([(80.0, 60.0, 90.0, 70.0, 3.0, True, 500.0)],
                               "a double, b double, c double, d double, p double, logo boolean, g double")
    df = df.select(F.struct(F.col("a").alias("women_literate_pct"), F.col("b").alias("diarrhoea_care_pct"),
                            F.col("c").alias("institutional_birth_pct"), F.col("d").alias("early_anc_visit_pct")).alias("_survey"),
                   F.col("p").alias("d_distinct_social_media_presence_count"), F.col("logo").alias("d_custom_logo_presence"),
                   F.col("g").alias("d_engagement_metrics_n_followers"))
    r = df.select(ops.regional_health_score(), ops.digital_presence_score()).first()
    assert (round(r[0], 2), round(r[1], 2)) == (11.25, 8.5)
    # Rating uses the unrounded total: 74.996 rounds to 75.0 but stays Partial Evidence.
    t = spark.createDataFrame([(74.996,), (68.45,)], "t double")
    got = t.select(F.round("t", 2), ops.rating(F.col("t"))).collect()
    assert [tuple(x) for x in got] == [(75.0, "Partial Evidence"), (68.45, "Partial Evidence")]


def test_substring_match_counts_icu_in_nicu(spark):
    from caremap.operators import scoring as ops
    raw = spark.createDataFrame([(1, "Level 2 NICU", "India")], "facility_id bigint, capability string, address_country string")
    for c in ["unique_id", "name", "address_line1", "address_line2", "address_line3", "address_city",
              "address_stateOrRegion", "address_zipOrPostcode", "address_countryCode"]:
        raw = raw.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    vocab = spark.createDataFrame([("ICU",), ("NICU",), ("Oncology",)], "capability string")
    got = sorted(r.capability for r in ops.capability_matches(raw, vocab).collect())
    assert got == ["ICU", "NICU"]


def matches_by_comparing_all(raw, vocab):
    from pyspark.sql import functions as F
    from caremap.operators import scoring as ops
    terms = vocab.select(F.lower("capability").alias("needle"), ops.normalised_term("capability").alias("term"))
    pairs = raw.filter("address_country = 'India'").crossJoin(terms).filter(
        F.lower(raw["capability"]).contains(F.col("needle")) & F.col("term").isNotNull())
    return sorted(rows_of_df(pairs.select(*ops.PAIR_COLUMNS, F.col("term").alias("capability"))), key=repr)


def test_matches_equal_comparing_all(spark, mid_dir, odd_dir):
    from caremap.operators import scoring as ops
    from caremap.tables import REGISTRY, VOCABULARY, read_table
    for tables_dir in (mid_dir, odd_dir):
        raw, vocab = read_table(spark, tables_dir, REGISTRY), read_table(spark, tables_dir, VOCABULARY)
        assert sorted(rows_of_df(ops.capability_matches(raw, vocab)), key=repr) == matches_by_comparing_all(raw, vocab)


def test_short_repeated_and_empty_terms(spark):
    from pyspark.sql import functions as F
    from caremap.operators import scoring as ops
    # Capability texts and terms made up for the test: short terms, a repeated term, overlapping grams.
    raw = spark.createDataFrame([(1, "ENT and ICU care", "India"), (2, "picu", "India"), (3, None, "India"),
                                 (4, "ab", "India"), (5, "", "India")],
                                "facility_id bigint, capability string, address_country string")
    for c in ops.PAIR_COLUMNS:
        if c not in raw.columns:
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    vocab = spark.createDataFrame([("ICU",), ("ICU",), ("en",), ("b",), ("care",), ("x",), ("",), (" ",), (None,)],
                                  "capability string")
    found = sorted(rows_of_df(ops.capability_matches(raw, vocab)), key=repr)
    # ICU twice in texts 1 and 2 (repeated term), "en" and "care" in text 1, "b" in text 4.
    assert found == matches_by_comparing_all(raw, vocab) and len(found) == 7


def test_scoring_without_the_optional_columns(spark, small_dir, tmp_path):
    import os
    from pyspark.sql import functions as F
    from caremap.operators.scoring import OPTIONAL_COLUMNS
    from caremap.tables import REGISTRY, read_table
    registry = read_table(spark, small_dir, REGISTRY)
    bare, nulls = tmp_path / "bare", tmp_path / "nulls"
    for folder in (bare, nulls):
        folder.mkdir()
        for name in os.listdir(small_dir):
            if name != f"{REGISTRY}.parquet":
                os.symlink(os.path.join(small_dir, name), folder / name)
    registry.drop(*OPTIONAL_COLUMNS).write.parquet(f"{bare}/{REGISTRY}.parquet")
    registry.withColumns({c: F.lit(None).cast(t) for c, t in OPTIONAL_COLUMNS.items()}).write.parquet(f"{nulls}/{REGISTRY}.parquet")
    got, want = (sorted(rows_of_df(scoring.scores(spark, str(f))), key=repr) for f in (bare, nulls))
    assert got == want and got


def test_the_job_shows_its_report(spark, small_dir, capfd):
    scoring.score_capabilities(spark, small_dir)
    shown = capfd.readouterr().err
    assert "Evidence: " in shown and "top: facility " in shown



def test_pairs_are_chosen_once_for_rows_with_an_id(spark, small_dir):
    plan = scoring.scores(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
