"""Gap analysis jobs: state need against trusted supply, map points and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap.operators import gaps as ops
from caremap.operators.enrich import registry_without_lookups
from caremap.plans import sqltext as q
from caremap.plans.cleaning import ENRICHED_REGISTRY_SQL, cleaned_registry
from caremap.plans.scoring import SCORES_SQL, scores
from caremap.tables import DISTRICT_MART, REGISTRY, SURVEY, read_table

DEFAULT_CAPABILITY = "ICU"


def _supply_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows for supply: the cleaning job keeps one row per input row and
    derives state_canonical and source_types from the row alone, so the lookup
    joins are not needed here."""
    return registry_without_lookups(read_table(spark, tables_dir, REGISTRY))


def state_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: survey need against trust-weighted supply, largest gap first."""
    return ops.state_gaps(_supply_rows(spark, tables_dir), read_table(spark, tables_dir, SURVEY))


def state_gaps_by_capability(spark: SparkSession, tables_dir: str, capability: str = DEFAULT_CAPABILITY) -> DataFrame:
    """State gaps counting only facilities scored for ``capability``."""
    rows = ops.counted_rows(_supply_rows(spark, tables_dir), scores(spark, tables_dir), capability)
    return ops.state_gaps(rows, read_table(spark, tables_dir, SURVEY))


def state_capability_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Need against credible supply per state and capability."""
    return ops.state_capability_gaps(_supply_rows(spark, tables_dir), scores(spark, tables_dir),
                                     read_table(spark, tables_dir, SURVEY))


def high_confidence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State gap rows with high confidence."""
    return ops.high_confidence(state_gaps(spark, tables_dir))


def state_gaps_from_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State gaps from the district mart."""
    return ops.state_gaps_from_context(read_table(spark, tables_dir, DISTRICT_MART),
                                       read_table(spark, tables_dir, SURVEY))


def gap_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of the default gap view."""
    return ops.gap_kpis(state_gaps_from_context(spark, tables_dir))


def gap_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity band of each state's gap in the default gap view (missing gaps kept)."""
    return ops.gap_bands(ops.state_gaps_from_context(read_table(spark, tables_dir, DISTRICT_MART),
                                                     read_table(spark, tables_dir, SURVEY), zero_fill=False))


def heatmap_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-box cleaned facility points with trust weights."""
    return ops.heatmap_points(cleaned_registry(spark, tables_dir))


def heatmap_points_by_capability(spark: SparkSession, tables_dir: str,
                                 capability: str = DEFAULT_CAPABILITY) -> DataFrame:
    """Heatmap points of facilities scored for ``capability``."""
    rows = ops.scored_rows(cleaned_registry(spark, tables_dir), scores(spark, tables_dir), capability)
    return ops.heatmap_points(rows)


def density_grid(spark: SparkSession, tables_dir: str, cell_degrees: float = 0.5) -> DataFrame:
    """Trust-weighted facility density per grid cell."""
    return ops.density_grid(heatmap_points(spark, tables_dir), cell_degrees)


def coverage_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic-light bands of each district's coverage indicators."""
    return ops.coverage_bands(read_table(spark, tables_dir, SURVEY))


# ----------------------------------------------------------------------------- SQL statements

_COV = [("hh_electricity_pct", "avg_electricity"), ("hh_improved_water_pct", "avg_water"),
        ("hh_improved_sanitation_pct", "avg_sanitation"), ("birth_registered_pct", "avg_birth_reg")]
_E10 = "CAST(10000000000 AS HUGEINT)"

SUPPLY_ROWS_SQL = f"""
SELECT facility_id, coalesce({q.clean('source_types')}, '') AS source_types,
  {q.canonical(q.clean('address_stateOrRegion'))} AS state_canonical FROM facility_records"""


def _demand_sums(prefix: str = "") -> str:
    parts = []
    for i, (src, _) in enumerate(_COV):
        parts.append(f"sum({q.scaled(prefix + src)}) AS s{i}, count({prefix}{src}) AS n{i}")
    return ", ".join(parts)


def _demand_outputs() -> str:
    """Coverage means to 1 place and the demand index, from s0..s3 and n0..n3."""
    means = []
    for i, (_, out) in enumerate(_COV):
        m = f"CASE WHEN n{i} > 0 THEN {q.div_half_up(f's{i} * 10000', f'n{i}')} END"
        means.append((m, out))
    cols = [f"CASE WHEN m{i} IS NOT NULL THEN {q.ratio(f'm{i}', _E10, 1)} END AS {out}"
            for i, (_, out) in enumerate(_COV)]
    total = " + ".join(f"(100 * {_E10} - coalesce(m{i}, 50 * {_E10}))" for i in range(4))
    cols.append(f"{q.ratio(total, f'4 * {_E10}', 1)} AS demand_index")
    return ", ".join(f"{m} AS m{i}" for i, (m, _) in enumerate(means)), ", ".join(cols)


_M, _OUT = _demand_outputs()


def _state_gaps_sql(supply_rows: str) -> str:
    return f"""
WITH supply AS (
  SELECT {q.key('state_canonical')} AS key, state_canonical AS supply_state, count(*) AS facility_count,
    sum(CAST({q.WEIGHT_MICROS} AS HUGEINT)) AS w, count(DISTINCT source_types) AS source_type_variants
  FROM ({supply_rows}) WHERE state_canonical IS NOT NULL AND state_canonical <> '' GROUP BY 1, 2),
supply2 AS (SELECT *, {q.div_half_up('w * 10000', 'facility_count')} AS mw FROM supply),
demand AS (
  SELECT {q.key('state_ut')} AS key, state_ut AS demand_state, count(DISTINCT district_name) AS district_count,
    {_demand_sums()} FROM district_indicators GROUP BY 1, 2),
demand2 AS (SELECT key, demand_state, district_count, {_OUT} FROM (SELECT *, {_M} FROM demand)),
j AS (SELECT coalesce(d.demand_state, s.supply_state) AS state, s.facility_count, s.mw, s.source_type_variants,
        d.demand_index, d.district_count, {", ".join(f"d.{o}" for _, o in _COV)},
        coalesce(s.w * 10000, 0) AS sup
      FROM demand2 d FULL OUTER JOIN supply2 s ON d.key = s.key)
SELECT state, coalesce(facility_count, 0) AS facility_count,
  coalesce({q.ratio('mw', _E10, 3)}, 0.0) AS avg_trust_weight,
  coalesce(source_type_variants, 0) AS source_type_variants, demand_index, district_count,
  {", ".join(o for _, o in _COV)},
  {q.ratio('sup', f'10 * {_E10}', 2)} AS supply_score,
  {q.ratio(f'CAST(round(coalesce(demand_index, 50.0) * 10) AS HUGEINT) * {_E10}', f'greatest(sup, {_E10})', 2)} AS gap_score,
  CASE WHEN coalesce(source_type_variants, 0) >= 3 THEN 'high' WHEN coalesce(source_type_variants, 0) >= 1 THEN 'medium'
       ELSE 'low' END AS confidence
FROM j ORDER BY gap_score DESC NULLS LAST, state NULLS FIRST"""


STATE_GAPS_SQL = _state_gaps_sql(SUPPLY_ROWS_SQL)

HIGH_CONFIDENCE_GAPS_SQL = f"""
SELECT * FROM ({STATE_GAPS_SQL}) WHERE confidence = 'high' ORDER BY gap_score DESC NULLS LAST, state NULLS FIRST"""

_E13 = "CAST(10000000000000 AS HUGEINT)"

_CONTEXT_BASE_SQL = f"""
WITH j AS (
  SELECT c.state, c.district, c.facility_count_total, c.avg_trust_score, c.demand_supply_gap_score,
    s.care_gap_classification, {", ".join("s." + src for src, _ in _COV)}
  FROM district_context c LEFT JOIN district_indicators s
    ON {q.key('c.district')} = {q.key('s.district_name')} AND {q.key('c.state')} = {q.key('s.state_ut')}
  WHERE c.state IS NOT NULL AND c.state <> ''),
g AS (
  SELECT state, sum(facility_count_total) AS facility_count,
    sum({q.scaled('avg_trust_score')}) AS ta, count(avg_trust_score) AS tn,
    count(DISTINCT district) AS district_count, {_demand_sums()},
    sum({q.scaled('demand_supply_gap_score')}) AS ga, count(demand_supply_gap_score) AS gn,
    first(care_gap_classification ORDER BY district, care_gap_classification)
      FILTER (WHERE care_gap_classification IS NOT NULL) AS care_gap_classification
  FROM j GROUP BY state),
g2 AS (
  SELECT *, CASE WHEN tn > 0 THEN {q.div_half_up('ta * 1000000', 'tn')} END AS mt,
    CASE WHEN tn > 0 THEN {q.div_half_up('ta * 10000', 'tn')} END AS mr,
    CASE WHEN gn > 0 THEN {q.div_half_up('ga * 10000', 'gn')} END AS mg, {_M}
  FROM g)
SELECT state, facility_count, {q.ratio('mt', _E13, 3)} AS avg_trust_weight, district_count,
  {_OUT},
  {q.ratio('facility_count * mt', f'10 * {_E13}', 2)} AS supply_score,
  {q.ratio('mg', _E10, 2)} AS gap_score, care_gap_classification,
  CAST(CASE WHEN mr >= 7 * {_E10} THEN 3 WHEN mr >= 4 * {_E10} THEN 2 ELSE 1 END AS INTEGER) AS source_type_variants,
  CASE WHEN mr >= 7 * {_E10} THEN 'high' ELSE 'medium' END AS confidence
FROM g2"""

GAP_BANDS_SQL = f"""
SELECT state, gap_score, CASE WHEN gap_score IS NULL THEN 'no data' WHEN gap_score > 100 THEN 'severe'
  WHEN gap_score > 50 THEN 'high' WHEN gap_score > 25 THEN 'moderate' ELSE 'low' END AS band
FROM ({_CONTEXT_BASE_SQL})"""

STATE_GAPS_FROM_CONTEXT_SQL = f"""
SELECT state, coalesce(facility_count, 0) AS facility_count, coalesce(avg_trust_weight, 0.0) AS avg_trust_weight,
  district_count, {", ".join(o for _, o in _COV)}, demand_index, coalesce(supply_score, 0.0) AS supply_score,
  coalesce(gap_score, 0.0) AS gap_score, care_gap_classification, source_type_variants, confidence
FROM ({_CONTEXT_BASE_SQL}) ORDER BY gap_score DESC NULLS LAST, state NULLS FIRST"""

GAP_KPIS_SQL = f"""
SELECT count(*) FILTER (WHERE gap_score > 50) AS severe_gap_states,
  count(*) FILTER (WHERE coalesce(demand_index, 0) > 60) AS high_demand_states,
  count(*) FILTER (WHERE facility_count = 0) AS no_facility_states,
  CASE WHEN count(gap_score) > 0 THEN
    {q.ratio(q.div_half_up(f"sum({q.scaled('gap_score')}) * 10000", 'count(gap_score)'), _E10, 1)} END AS avg_gap
FROM ({STATE_GAPS_FROM_CONTEXT_SQL})"""

HEATMAP_POINTS_SQL = f"""
SELECT facility_id, latitude, longitude, {q.TRUST_WEIGHT} AS trust_weight, capability, state_canonical AS state
FROM ({ENRICHED_REGISTRY_SQL})
WHERE coalesce(latitude BETWEEN 6.0 AND 37.5 AND longitude BETWEEN 68.0 AND 97.5, false)"""

DENSITY_GRID_SQL = f"""
SELECT floor(latitude / 0.5) * 0.5 AS cell_lat, floor(longitude / 0.5) * 0.5 AS cell_lon, count(*) AS points,
  CAST(sum(CAST(round(trust_weight * 1000000) AS HUGEINT)) AS DOUBLE) / 1000000 AS weight
FROM ({HEATMAP_POINTS_SQL}) GROUP BY 1, 2"""


def _band(c: str) -> str:
    v = f"least(greatest({c}, 0.0), 100.0)"
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN {v} >= 75 THEN 'green' WHEN {v} >= 50 THEN 'amber' ELSE 'red' END"


COVERAGE_BANDS_SQL = f"""
SELECT district_name, state_ut, {_band('hh_electricity_pct')} AS electricity_band,
  {_band('hh_improved_water_pct')} AS water_band, {_band('hh_improved_sanitation_pct')} AS sanitation_band,
  {_band('birth_registered_pct')} AS birth_reg_band FROM district_indicators"""

STATE_GAPS_BY_CAPABILITY_SQL = _state_gaps_sql(f"""
SELECT r.* FROM ({SUPPLY_ROWS_SQL}) r JOIN ({SCORES_SQL}) s
  ON r.facility_id = s.facility_id AND s.capability = '{DEFAULT_CAPABILITY}'""")

HEATMAP_POINTS_BY_CAPABILITY_SQL = f"""
SELECT h.* FROM ({HEATMAP_POINTS_SQL}) h JOIN ({SCORES_SQL}) s
  ON h.facility_id = s.facility_id AND s.capability = '{DEFAULT_CAPABILITY}'"""

STATE_CAPABILITY_GAPS_SQL = f"""
WITH cred AS (SELECT facility_id, capability, count(*) AS m FROM ({SCORES_SQL})
              WHERE facility_id IS NOT NULL AND confidence_rating IN ('Strong Evidence', 'Partial Evidence')
              GROUP BY 1, 2),
r AS (SELECT s.facility_id, s.source_types, s.state_canonical, c.capability, c.m
      FROM ({SUPPLY_ROWS_SQL}) s JOIN cred c ON s.facility_id = c.facility_id
      WHERE s.state_canonical IS NOT NULL AND s.state_canonical <> ''),
supply AS (
  SELECT {q.key('state_canonical')} AS key, state_canonical AS supply_state, capability, sum(m) AS facility_count,
    sum(CAST({q.WEIGHT_MICROS} AS HUGEINT) * m) AS w, count(DISTINCT source_types) AS source_type_variants
  FROM r GROUP BY 1, 2, 3),
supply2 AS (SELECT *, {q.div_half_up('w * 10000', 'facility_count')} AS mw FROM supply),
demand AS (
  SELECT {q.key('state_ut')} AS key, state_ut AS demand_state, {_demand_sums()} FROM district_indicators GROUP BY 1, 2),
demand2 AS (SELECT key, demand_state, demand_index FROM (SELECT key, demand_state, {_OUT} FROM (SELECT *, {_M} FROM demand)))
SELECT coalesce(d.demand_state, s.supply_state) AS state, s.capability, s.facility_count,
  {q.ratio('s.mw', _E10, 3)} AS avg_trust_weight, s.source_type_variants, d.demand_index,
  {q.ratio('s.w * 10000', f'10 * {_E10}', 2)} AS supply_score,
  {q.ratio(f'CAST(round(coalesce(d.demand_index, 50.0) * 10) AS HUGEINT) * {_E10}', f'greatest(s.w * 10000, {_E10})', 2)} AS gap_score,
  CASE WHEN s.source_type_variants >= 3 THEN 'high' WHEN s.source_type_variants >= 1 THEN 'medium' ELSE 'low' END AS confidence
FROM supply2 s LEFT JOIN demand2 d ON s.key = d.key
ORDER BY s.capability, gap_score DESC NULLS LAST, state NULLS FIRST"""
