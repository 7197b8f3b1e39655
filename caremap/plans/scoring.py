"""The capability scoring job and the reports that read its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap.operators import scoring as ops
from caremap.operators.enrich import registry_without_lookups
from caremap.plans import sqltext as q
from caremap.session import new_workspace
from caremap.sources.sinks import report, write_table
from caremap.tables import POST_OFFICES, REGISTRY, SURVEY, VOCABULARY, load_table, read_table, table_path


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every facility and matched capability, as a lazy DataFrame."""
    registry = load_table(spark, table_path(tables_dir, REGISTRY), [*ops.PAIR_COLUMNS, "capability"], ops.OPTIONAL_COLUMNS)
    return ops.score_capabilities(registry, read_table(spark, tables_dir, VOCABULARY),
                                  read_table(spark, tables_dir, POST_OFFICES), read_table(spark, tables_dir, SURVEY))


def score_capabilities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring job: write the scores table, report its distribution and top pairs, return it."""
    path = f"{out_dir or new_workspace(spark, 'scoring')}/facility_capability_scores"
    written = write_table(scores(spark, tables_dir), path)
    stored = spark.read.parquet(path)
    report(f"scores: {written} rows")
    for row in ops.score_distribution(stored).collect():
        report(f"{row['confidence_rating']}: {row['count']} rows, mean {row['avg_score']:.2f}, {row['min_score']} to {row['max_score']}")
    for row in ops.top_scores(stored).collect():
        report(f"top: facility {row['facility_id']}, {row['capability']}, {row['confidence_score']:.2f}")
    return stored


def capability_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in India with each vocabulary term found in their capability text."""
    return ops.capability_matches(read_table(spark, tables_dir, REGISTRY), read_table(spark, tables_dir, VOCABULARY))


def capability_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality and capability-evidence components per scored pair."""
    return scores(spark, tables_dir).select("facility_id", "capability", "data_quality_score",
                                            "capability_evidence_score")


def capability_context_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisational-capacity, regional-health and digital-presence components per scored pair."""
    return scores(spark, tables_dir).select("facility_id", "capability", "organizational_capacity_score",
                                            "regional_health_score", "digital_presence_score")


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and score statistics per rating."""
    return ops.score_distribution(scores(spark, tables_dir))


def top_scores(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k highest-scoring pairs."""
    return ops.top_scores(scores(spark, tables_dir), k)


def capability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities, mean confidence and states per capability."""
    silver = registry_without_lookups(read_table(spark, tables_dir, REGISTRY))
    return ops.capability_summary(scores(spark, tables_dir), silver)


def capability_coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct facilities per state and capability by evidence rating."""
    silver = registry_without_lookups(read_table(spark, tables_dir, REGISTRY))
    return ops.capability_coverage_by_state(scores(spark, tables_dir), silver)


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of confidence per capability."""
    return ops.score_quantiles(scores(spark, tables_dir))



# ----------------------------------------------------------------------------- SQL statements

def _d(x: float) -> str:
    return f"CAST({x} AS DOUBLE)"


def _sat(x: str, cap: float) -> str:
    return f"least({x} / {_d(cap)}, {_d(1.0)})"


def _items(c: str) -> str:
    return (f"CAST(CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 0 "
            f"ELSE length({c}) - length(replace({c}, ',', '')) + 1 END AS DOUBLE)")


def _zero(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {_d(0.0)} ELSE {c} END"


_TERM = "trim(replace(replace(capability, '''', ''), '\"', ''), ' ')"
_PAIR = ["facility_id", "unique_id", "name", "address_line1", "address_line2", "address_line3", "address_city",
         "address_stateOrRegion", "address_zipOrPostcode", "address_country", "address_countryCode"]
_REG = ["women_literate_pct", "diarrhoea_care_pct", "institutional_birth_pct", "early_anc_visit_pct"]

CAPABILITY_MATCHES_SQL = f"""
WITH terms AS (
  SELECT lower(capability) AS needle,
    nullif(CASE WHEN regexp_matches({_TERM}, '(?i)diagnostic.*imaging.*(ct|mri)') THEN 'Diagnostic Imaging (CT and MRI)'
                ELSE {_TERM} END, '') AS term
  FROM capability_terms)
SELECT {", ".join("r." + c for c in _PAIR)}, t.term AS capability
FROM facility_records r JOIN terms t ON strpos(lower(r.capability), t.needle) > 0
WHERE r.address_country = 'India' AND t.term IS NOT NULL"""

_ORDER_SURVEY = ", ".join(f"s.{c} NULLS FIRST" for c in ["district_name", "state_ut"] + _REG)
_ORDER_PAIR = ", ".join(f"{c} NULLS FIRST" for c in _PAIR[1:]) + ", " + ", ".join(
    f"sv_{c} NULLS FIRST" for c in ["district_name", "state_ut"] + _REG)

SCORES_SQL = f"""
WITH pairs AS ({CAPABILITY_MATCHES_SQL}),
bridge AS (
  SELECT pin, sk, {", ".join(f"sv_{c}" for c in ["district_name", "state_ut"] + _REG)} FROM (
    SELECT o.pincode AS pin, {q.key('o.statename')} AS sk,
      {", ".join(f"s.{c} AS sv_{c}" for c in ["district_name", "state_ut"] + _REG)},
      row_number() OVER (PARTITION BY o.pincode, {q.key('o.statename')} ORDER BY {_ORDER_SURVEY}) AS rn
    FROM post_offices o JOIN district_indicators s
      ON {q.key('o.district')} = {q.key('s.district_name')} AND {q.key('o.statename')} = {q.key('s.state_ut')})
  WHERE rn = 1),
reached AS (
  SELECT p.*, {", ".join(f"b.sv_{c}" for c in ["district_name", "state_ut"] + _REG)},
    b.pin IS NOT NULL AS has_survey
  FROM pairs p LEFT JOIN bridge b
    ON b.pin = CASE WHEN regexp_matches(CAST(p.address_zipOrPostcode AS VARCHAR), '^\\s*[0-9]+\\s*$')
                    THEN TRY_CAST(regexp_extract(p.address_zipOrPostcode, '[0-9]+') AS BIGINT) END
   AND b.sk = {q.key('p.address_stateOrRegion')}),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, capability
                                 ORDER BY has_survey DESC, sv_district_name NULLS FIRST, sv_state_ut NULLS FIRST,
                                          {_ORDER_PAIR}) AS rn
    FROM reached) WHERE rn = 1),
rows AS (
  SELECT c.*, d.description AS d_description, d.specialties AS d_specialties, d.equipment AS d_equipment,
    d.procedure AS d_procedure, d.capacity AS d_capacity, d.numberDoctors AS d_numberDoctors,
    d.number_of_facts_about_the_organization AS d_facts, d.affiliated_staff_presence AS d_staff,
    d.custom_logo_presence AS d_logo, d.distinct_social_media_presence_count AS d_platforms,
    d.engagement_metrics_n_followers AS d_followers, d.phone_numbers AS d_phone, d.email AS d_email,
    d.websites AS d_websites
  FROM chosen c LEFT JOIN facility_records d ON d.facility_id = c.facility_id),
parts AS (
  SELECT facility_id, capability,
    CAST((CASE (CAST(address_line1 IS NOT NULL AS INTEGER) + CAST(address_city IS NOT NULL AS INTEGER)
               + CAST(address_stateOrRegion IS NOT NULL AS INTEGER) + CAST(address_zipOrPostcode IS NOT NULL AS INTEGER))
            WHEN 4 THEN 10 WHEN 3 THEN 6 WHEN 2 THEN 2 ELSE 0 END)
       + (CASE (CAST(d_phone IS NOT NULL AS INTEGER) + CAST(d_email IS NOT NULL AS INTEGER)
                + CAST(d_websites IS NOT NULL AS INTEGER)) WHEN 3 THEN 7 WHEN 2 THEN 4 WHEN 1 THEN 1 ELSE 0 END)
       + (CASE WHEN has_survey THEN 5 ELSE 0 END) + (CASE WHEN coalesce(d_staff, false) THEN 3 ELSE 0 END)
      AS INTEGER) AS dq,
    (CASE WHEN d_description IS NOT NULL AND strpos(lower(d_description), lower(capability)) > 0 THEN {_d(5.0)}
          ELSE {_d(0.0)} END)
      + {_d(13.0)} * {_sat(_items('d_specialties'), 10)}
      + {_d(12.0)} * {_sat(f"({_items('d_equipment')} + {_items('d_procedure')})", 15)} AS ce,
    {_d(8.0)} * {_sat(_zero(q.num('d_capacity')), 200)} + {_d(7.0)} * {_sat(_zero(q.num('d_numberDoctors')), 50)}
      + {_d(5.0)} * {_sat(_zero(q.num('d_facts')), 20)} AS oc,
    {_d(15.0)} * ({" + ".join(f"coalesce(sv_{c}, {_d(0.0)})" for c in _REG)}) / {_d(400.0)} AS rh,
    {_d(5.0)} * {_sat(_zero('CAST(d_platforms AS DOUBLE)'), 3)}
      + (CASE WHEN coalesce(d_logo, false) THEN {_d(2.0)} ELSE {_d(0.0)} END)
      + {_d(3.0)} * {_sat(_zero('CAST(d_followers AS DOUBLE)'), 1000)} AS dp
  FROM rows)
SELECT facility_id, capability, {q.spark_round('least(dq + ce + oc + rh + dp, 100.0)', 2)} AS confidence_score,
  CASE WHEN least(dq + ce + oc + rh + dp, 100.0) >= 75 THEN 'Strong Evidence'
       WHEN least(dq + ce + oc + rh + dp, 100.0) >= 50 THEN 'Partial Evidence'
       WHEN least(dq + ce + oc + rh + dp, 100.0) >= 25 THEN 'Weak Evidence' ELSE 'No Evidence' END AS confidence_rating,
  dq AS data_quality_score, {q.spark_round('ce', 2)} AS capability_evidence_score,
  {q.spark_round('oc', 2)} AS organizational_capacity_score, {q.spark_round('rh', 2)} AS regional_health_score,
  {q.spark_round('dp', 2)} AS digital_presence_score
FROM parts"""

SCORE_CAPABILITIES_SQL = SCORES_SQL

CAPABILITY_QUALITY_SCORES_SQL = f"""
SELECT facility_id, capability, data_quality_score, capability_evidence_score FROM ({SCORES_SQL})"""

CAPABILITY_CONTEXT_SCORES_SQL = f"""
SELECT facility_id, capability, organizational_capacity_score, regional_health_score, digital_presence_score
FROM ({SCORES_SQL})"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT confidence_rating, count(*) AS count,
  {q.ratio("sum(CAST(round(confidence_score * 100) AS HUGEINT))", '100 * count(*)', 2)} AS avg_score,
  min(confidence_score) AS min_score, max(confidence_score) AS max_score
FROM ({SCORES_SQL}) GROUP BY confidence_rating ORDER BY avg_score DESC, confidence_rating"""

TOP_SCORES_SQL = f"""
SELECT * FROM ({SCORES_SQL})
ORDER BY confidence_score DESC, facility_id NULLS LAST, capability NULLS FIRST, confidence_rating NULLS FIRST,
  data_quality_score NULLS FIRST, capability_evidence_score NULLS FIRST, organizational_capacity_score NULLS FIRST,
  regional_health_score NULLS FIRST, digital_presence_score NULLS FIRST
LIMIT 20"""

_LIGHT_SQL = f"""
SELECT facility_id, unique_id, {q.clean('name')} AS name, coalesce({q.clean('source_types')}, '') AS source_types,
  {q.canonical(q.clean('address_stateOrRegion'))} AS state_canonical FROM facility_records"""

CAPABILITY_SUMMARY_SQL = f"""
WITH s AS (SELECT * FROM ({SCORES_SQL}) WHERE facility_id IS NOT NULL),
c AS (SELECT * FROM ({_LIGHT_SQL}) WHERE facility_id IS NOT NULL),
j AS (SELECT s.capability, s.facility_id, s.confidence_score, c.state_canonical FROM s JOIN c ON s.facility_id = c.facility_id)
SELECT capability, count(DISTINCT facility_id) AS facility_count,
  {q.ratio("sum(CAST(round(confidence_score * 100) AS HUGEINT))", "100 * count(*)", 2)} AS avg_trust_weight,
  count(DISTINCT state_canonical) AS state_count
FROM j GROUP BY capability ORDER BY facility_count DESC, capability"""

CAPABILITY_COVERAGE_BY_STATE_SQL = f"""
WITH st AS (SELECT DISTINCT facility_id, state_canonical FROM ({_LIGHT_SQL})
            WHERE facility_id IS NOT NULL AND state_canonical IS NOT NULL),
j AS (SELECT s.facility_id, s.capability, s.confidence_rating, st.state_canonical
      FROM ({SCORES_SQL}) s JOIN st ON s.facility_id = st.facility_id)
SELECT state_canonical AS state, capability, count(DISTINCT facility_id) AS facilities,
  count(DISTINCT facility_id) FILTER (WHERE confidence_rating IN ('Strong Evidence', 'Partial Evidence')) AS credible,
  count(DISTINCT facility_id) FILTER (WHERE confidence_rating = 'Strong Evidence') AS strong,
  count(DISTINCT facility_id) FILTER (WHERE confidence_rating = 'Partial Evidence') AS partial,
  count(DISTINCT facility_id) FILTER (WHERE confidence_rating = 'Weak Evidence') AS weak,
  count(DISTINCT facility_id) FILTER (WHERE confidence_rating = 'No Evidence') AS no_evidence
FROM j GROUP BY 1, 2 ORDER BY state, capability"""
