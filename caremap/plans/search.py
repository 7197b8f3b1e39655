"""Search, detail, pick-list and referral jobs of the facility views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap.operators import search as ops
from caremap.operators.enrich import registry_without_lookups
from caremap.plans import sqltext as q
from caremap.plans.cleaning import ENRICHED_REGISTRY_SQL, GAZETTEER_SQL, cleaned_registry
from caremap.plans.scoring import _LIGHT_SQL, SCORES_SQL, scores
from caremap.tables import FACILITY_MART, REGISTRY, SURVEY, read_table


def _light(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_without_lookups(read_table(spark, tables_dir, REGISTRY))


def platform_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable facilities, surveyed states and districts, mean sex ratio."""
    return ops.platform_summary(_light(spark, tables_dir), read_table(spark, tables_dir, SURVEY))


def facility_search_page(spark: SparkSession, tables_dir: str, search: str | None = None, state: str | None = None,
                         page: int = 1, size: int = 50) -> DataFrame:
    """One page of the facility search with totals."""
    return ops.paginate(ops.search_matches(cleaned_registry(spark, tables_dir), search, state), page, size)


def facility_search_by_flag(spark: SparkSession, tables_dir: str, flag: str = "has_icu", search: str | None = None,
                            state: str | None = None, page: int = 1, size: int = 50) -> DataFrame:
    """Facility search restricted to facilities the mart marks with ``flag``."""
    flagged = ops.with_flag(cleaned_registry(spark, tables_dir), read_table(spark, tables_dir, FACILITY_MART), flag)
    return ops.paginate(ops.search_matches(flagged, search, state), page, size)


def state_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State pick-lists of the facility, district and referral views."""
    return ops.state_lists(_light(spark, tables_dir), read_table(spark, tables_dir, SURVEY),
                           read_table(spark, tables_dir, FACILITY_MART))


def district_indicator_rows(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """District survey rows, optionally for one state."""
    return ops.district_indicator_rows(read_table(spark, tables_dir, SURVEY), state)


def referral_search(spark: SparkSession, tables_dir: str, state: str = "Maharashtra", capability: str = "icu",
                    k: int = 20) -> DataFrame:
    """Top referral candidates of a state for one capability."""
    return ops.referral_search(read_table(spark, tables_dir, FACILITY_MART), state, capability, k)


def nearby_referrals(spark: SparkSession, tables_dir: str, capability: str = "emergency", radius_km: float = 25.0,
                     k: int = 10) -> DataFrame:
    """Top credible facilities for ``capability`` within ``radius_km`` of every postcode.

    Patients are placed at each gazetteer postcode's mean point, so the job
    answers the referral question for every postcode of the country at once.
    """
    from pyspark.sql import functions as F

    from caremap.operators.referrals import credible_facilities
    from caremap.operators.referrals import nearby_referrals as rank
    from caremap.plans.cleaning import gazetteer_rows

    patients = (gazetteer_rows(spark, tables_dir).groupBy(F.col("pincode").alias("patient_id"))
                .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))
    return rank(patients, credible_facilities(read_table(spark, tables_dir, FACILITY_MART), capability), radius_km, k)


def trust_signal_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-light bands of each mart facility's trust signals."""
    return ops.trust_signal_bands(read_table(spark, tables_dir, FACILITY_MART))


def capability_trust(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Scored capabilities of the requested facilities (all when ``ids`` is None)."""
    return ops.capability_trust(scores(spark, tables_dir), ids)


def trust_signals(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Mart trust signals of the requested facilities (all when ``ids`` is None)."""
    return ops.trust_signals(_light(spark, tables_dir), read_table(spark, tables_dir, FACILITY_MART), ids)


def facility_detail(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Full records of the requested facilities (all when ``ids`` is None)."""
    return ops.facility_detail(cleaned_registry(spark, tables_dir), scores(spark, tables_dir),
                               read_table(spark, tables_dir, FACILITY_MART), ids)


# ----------------------------------------------------------------------------- SQL statements

_VALID = "coalesce(regexp_matches(trim(name, ' '), '^[A-Za-z0-9]'), false)"
_SIGNALS = ["ts_branding", "ts_social", "ts_activity", "ts_engagement", "ts_estab", "ts_info", "ts_staff",
            "trust_score_overall"]

PLATFORM_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({_LIGHT_SQL}) WHERE {_VALID}) AS total_facilities,
  count(DISTINCT state_ut) AS states_covered, count(DISTINCT district_name) AS districts_covered,
  CASE WHEN count(females_per_1000_males) > 0 THEN
    {q.ratio(q.div_half_up(f"sum({q.scaled('females_per_1000_males')}) * 10000", 'count(females_per_1000_males)'),
             'CAST(10000000000 AS HUGEINT)', 1)} END AS avg_sex_ratio
FROM district_indicators"""


def _search_page_sql(rows: str, page: int = 1, size: int = 50) -> str:
    return f"""
WITH m AS (SELECT facility_id, name, organization_type, address_city, address_stateOrRegion AS state, address_country
           FROM ({rows}) WHERE {_VALID}),
t AS (SELECT count(*) AS total FROM m)
SELECT m.*, t.total, CAST({page} AS INTEGER) AS page, CAST({size} AS INTEGER) AS page_size,
  CAST(ceil(t.total / {size}) AS BIGINT) AS total_pages
FROM (SELECT * FROM m ORDER BY name NULLS FIRST, facility_id NULLS FIRST, organization_type NULLS FIRST,
      address_city NULLS FIRST, state NULLS FIRST, address_country NULLS FIRST LIMIT {size} OFFSET {(page - 1) * size}) m, t
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, organization_type NULLS FIRST, address_city NULLS FIRST,
  state NULLS FIRST, address_country NULLS FIRST"""


FACILITY_SEARCH_PAGE_SQL = _search_page_sql(f"SELECT * FROM ({ENRICHED_REGISTRY_SQL})")

FACILITY_SEARCH_BY_FLAG_SQL = _search_page_sql(
    f"SELECT * FROM ({ENRICHED_REGISTRY_SQL}) WHERE unique_id IN (SELECT unique_id FROM facility_gold WHERE has_icu)")

STATE_LISTS_SQL = f"""
SELECT list, state FROM (
  SELECT DISTINCT 'facilities' AS list, state_canonical AS state, 0 AS o FROM ({_LIGHT_SQL})
    WHERE state_canonical IS NOT NULL AND state_canonical <> ''
  UNION ALL SELECT DISTINCT 'districts', state_ut, 1 FROM district_indicators WHERE state_ut IS NOT NULL
  UNION ALL SELECT DISTINCT 'referral', state, 2 FROM facility_gold WHERE state IS NOT NULL AND state <> '')
ORDER BY o, state"""

DISTRICT_INDICATOR_ROWS_SQL = """
SELECT district_name, state_ut AS state, households_surveyed, hh_electricity_pct, hh_improved_water_pct,
  hh_improved_sanitation_pct, birth_registered_pct FROM district_indicators ORDER BY state, district_name"""

REFERRAL_SEARCH_SQL = f"""
SELECT facility_id, facility_name AS name, city, state, address, phone, email, website, latitude, longitude,
  {q.spark_round('icu_score', 2)} AS cap_score, icu_level AS cap_level,
  {q.spark_round('overall_trust_score', 2)} AS overall_trust_score, doctors, beds, total_specialties, total_equipment
FROM facility_gold WHERE state = 'Maharashtra' AND icu_level IN ('Strong Evidence', 'Partial Evidence')
ORDER BY icu_score DESC NULLS LAST, beds DESC NULLS LAST, facility_id LIMIT 20"""


def _signal_band(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} * 10 >= 70 THEN 'green' WHEN {c} * 10 >= 40 THEN 'amber' "
            f"ELSE 'red' END")


TRUST_SIGNAL_BANDS_SQL = f"""
SELECT facility_id, unique_id, {", ".join(f"{_signal_band(s)} AS {s}_band" for s in _SIGNALS)} FROM facility_gold"""

CAPABILITY_TRUST_SQL = f"""
SELECT facility_id, capability, {q.spark_round('confidence_score / 10', 1)} AS trust_score,
  confidence_rating AS trust_level, CAST(data_quality_score AS DOUBLE) AS data_completeness_score,
  {q.spark_round('capability_evidence_score', 2)} AS digital_footprint_score
FROM ({SCORES_SQL}) WHERE facility_id IS NOT NULL
ORDER BY facility_id, confidence_score DESC, capability"""

_MART_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["mid"] + _SIGNALS)

TRUST_SIGNALS_SQL = f"""
WITH g AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT unique_id, facility_id AS mid, {", ".join(_SIGNALS)},
      row_number() OVER (PARTITION BY unique_id ORDER BY {_MART_ORDER}) AS rn
    FROM facility_gold WHERE unique_id IS NOT NULL) WHERE rn = 1),
w AS (SELECT DISTINCT facility_id, unique_id FROM facility_records WHERE facility_id IS NOT NULL AND unique_id IS NOT NULL),
j AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT w.facility_id, g.*, row_number() OVER (PARTITION BY w.facility_id ORDER BY {_MART_ORDER}) AS rn
    FROM w JOIN g ON w.unique_id = g.unique_id) WHERE rn = 1)
SELECT facility_id, {", ".join(f"{q.spark_round(s, 1)} AS {s}" for s in _SIGNALS)} FROM j"""

_DETAIL_FIELDS = ["name", "description", "organization_type", "capability", "specialties", "equipment", "procedure",
                  "source_types", "source_ids", "address_city", "address_stateOrRegion", "address_country",
                  "latitude", "longitude"]

FACILITY_DETAIL_SQL = f"""
WITH s AS (SELECT * FROM ({ENRICHED_REGISTRY_SQL}) WHERE facility_id IS NOT NULL),
b AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY unique_id NULLS FIRST,
      {", ".join(f"{c} NULLS FIRST" for c in _DETAIL_FIELDS)}) AS rn FROM s) WHERE rn = 1),
ct AS (SELECT * FROM ({SCORES_SQL}) WHERE facility_id IS NOT NULL),
l AS (
  SELECT facility_id, list(struct_pack(capability := capability,
      trust_score := {q.spark_round('confidence_score / 10', 1)}, trust_level := confidence_rating,
      data_completeness_score := CAST(data_quality_score AS DOUBLE),
      digital_footprint_score := {q.spark_round('capability_evidence_score', 2)})
    ORDER BY confidence_score DESC, capability, confidence_rating, data_quality_score, capability_evidence_score) AS ts
  FROM ct GROUP BY facility_id),
sig AS ({TRUST_SIGNALS_SQL})
SELECT b.facility_id, {", ".join("b." + c for c in _DETAIL_FIELDS[:10])}, b.address_stateOrRegion AS state,
  b.address_country, CAST(b.latitude AS VARCHAR) AS latitude, CAST(b.longitude AS VARCHAR) AS longitude,
  coalesce(l.ts, []) AS trust_scores,
  CASE WHEN sig.facility_id IS NOT NULL THEN struct_pack({", ".join(f"{s} := sig.{s}" for s in _SIGNALS)}) END
    AS gold_trust_signals
FROM b LEFT JOIN l ON b.facility_id = l.facility_id LEFT JOIN sig ON b.facility_id = sig.facility_id"""


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return f"(12742.0 * asin(least(sqrt({a}), 1.0)))"


NEARBY_REFERRALS_SQL = f"""
WITH p AS (SELECT pincode AS patient_id, avg(latitude) AS p_lat, avg(longitude) AS p_lon
           FROM ({GAZETTEER_SQL}) GROUP BY pincode),
f AS (SELECT facility_id, facility_name AS name, city, state, latitude, longitude, emergency_score AS cap_score,
             emergency_level AS cap_level, overall_trust_score
      FROM facility_gold WHERE emergency_level IN ('Strong Evidence', 'Partial Evidence')
        AND latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT p.patient_id, f.*, {_haversine_sql('p.p_lat', 'p.p_lon', 'f.latitude', 'f.longitude')} AS distance_km
      FROM p, f WHERE p.p_lat IS NOT NULL AND p.p_lon IS NOT NULL),
s AS (SELECT *, 0.6 * (1 - distance_km / 25.0) + (1 - 0.6) * coalesce(overall_trust_score, 0.0) / 10 AS score
      FROM d WHERE distance_km <= 25.0),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY score DESC, distance_km, facility_id) AS rank FROM s)
SELECT patient_id, rank, facility_id, name, city, state, latitude, longitude,
  {q.spark_round('distance_km', 3)} AS distance_km, {q.spark_round('cap_score', 2)} AS cap_score, cap_level,
  {q.spark_round('overall_trust_score', 2)} AS overall_trust_score, {q.spark_round('score', 4)} AS score
FROM r WHERE rank <= 10"""
