"""Data-readiness audit jobs over the raw registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap.operators import audit as ops
from caremap.tables import ALERTS, REGISTRY, read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill rate of the fifteen profiled fields, critical ones marked, lowest first."""
    return ops.field_profile(_raw(spark, tables_dir))


def sparse_fields(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Profiled fields filled on fewer than ``threshold`` of the rows."""
    return ops.sparse_fields(ops.field_profile(_raw(spark, tables_dir)), threshold)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of readiness counts: valid points, filled core fields, multi-source rows."""
    return ops.quality_metrics(_raw(spark, tables_dir))


def issue_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped counts of each audit problem and of rows with any."""
    return ops.issue_counts(_raw(spark, tables_dir))


def flagged_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with at least one serious problem."""
    return ops.flagged_count(_raw(spark, tables_dir))


def readiness_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline readiness figures of the registry."""
    return ops.readiness_kpis(_raw(spark, tables_dir))


def duplicate_ids(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Facility ids carried by more than one record."""
    return ops.duplicate_ids(_raw(spark, tables_dir), k)


def null_byte_rows(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Records with NUL in the name or description."""
    return ops.null_byte_rows(_raw(spark, tables_dir), k)


def geo_contradictions(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Records naming a city with a missing or zero point."""
    return ops.geo_contradictions(_raw(spark, tables_dir), k)


def source_mismatches(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Records whose source type and source id counts differ."""
    return ops.source_mismatches(_raw(spark, tables_dir), k)


def unsupported_claims(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Records claiming capabilities with no equipment and no specialties."""
    return ops.unsupported_claims(_raw(spark, tables_dir), k)


def unsourced_claims(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Records claiming capabilities with no source types."""
    return ops.unsourced_claims(_raw(spark, tables_dir), k)


def review_queue(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Records most in need of review."""
    return ops.review_queue(_raw(spark, tables_dir), k)


def review_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per review severity band."""
    return ops.review_band_counts(_raw(spark, tables_dir))


def ranked_alerts(spark: SparkSession, tables_dir: str, k: int = 200) -> DataFrame:
    """Anomaly alerts by severity and recency."""
    return ops.ranked_alerts(read_table(spark, tables_dir, ALERTS), k)


# Shared predicates of the audit, written in SQL over the raw registry.
_NUL = "(coalesce(strpos(name, chr(0)) > 0, false) OR coalesce(strpos(description, chr(0)) > 0, false))"
_GEO = """coalesce(address_city IS NOT NULL AND trim(address_city, ' ') <> '' AND (
    latitude IS NULL OR trim(CAST(latitude AS VARCHAR), ' ') = '' OR longitude IS NULL OR trim(CAST(longitude AS VARCHAR), ' ') = ''
    OR (trim(CAST(latitude AS VARCHAR), ' ') IN ('0', '0.0') AND trim(CAST(longitude AS VARCHAR), ' ') IN ('0', '0.0'))), false)"""
_CNT = "CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE length({c}) - length(replace({c}, ',', '')) + 1 END"
_MISMATCH = f"(({_CNT.format(c='source_types')}) <> ({_CNT.format(c='source_ids')}))"
_EMPTY = "({c} IS NULL OR {c} = '')"
_CONTRA = f"(NOT {_EMPTY.format(c='capability')} AND {_EMPTY.format(c='equipment')} AND {_EMPTY.format(c='specialties')})"
_SUSP = f"(NOT {_EMPTY.format(c='capability')} AND {_EMPTY.format(c='source_types')})"
_HEAVY = (f"(CASE WHEN {_NUL} THEN 2 ELSE 0 END + CASE WHEN {_GEO} THEN 2 ELSE 0 END + "
          f"CASE WHEN {_MISMATCH} THEN 2 ELSE 0 END + CASE WHEN {_CONTRA} THEN 2 ELSE 0 END + "
          f"CASE WHEN {_SUSP} THEN 2 ELSE 0 END)")
_REVIEW_EMPTY = " + ".join(
    f"CASE WHEN {_EMPTY.format(c=f'CAST({c} AS VARCHAR)')} THEN 1 ELSE 0 END" for c in ops.REVIEW_FIELDS)
_NUM = r"CASE WHEN regexp_matches(CAST({c} AS VARCHAR), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') THEN CAST(regexp_extract(CAST({c} AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS DOUBLE) END"

NULL_BYTE_ROWS_SQL = f"""
SELECT facility_id, name, description, address_stateOrRegion AS state FROM facility_records
WHERE {_NUL}
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, description NULLS FIRST, state NULLS FIRST LIMIT 200"""

GEO_CONTRADICTIONS_SQL = f"""
SELECT facility_id, name, address_city, address_stateOrRegion AS state FROM facility_records
WHERE {_GEO}
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, address_city NULLS FIRST, state NULLS FIRST LIMIT 200"""

SOURCE_MISMATCHES_SQL = f"""
SELECT facility_id, name, source_types, source_ids FROM facility_records
WHERE {_MISMATCH}
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, source_types NULLS FIRST, source_ids NULLS FIRST LIMIT 200"""

UNSUPPORTED_CLAIMS_SQL = f"""
SELECT facility_id, name, capability, address_stateOrRegion AS state FROM facility_records
WHERE {_CONTRA}
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, capability NULLS FIRST, state NULLS FIRST LIMIT 200"""

UNSOURCED_CLAIMS_SQL = f"""
SELECT facility_id, name, capability, address_stateOrRegion AS state FROM facility_records
WHERE {_SUSP}
ORDER BY name NULLS FIRST, facility_id NULLS FIRST, capability NULLS FIRST, state NULLS FIRST LIMIT 200"""

DUPLICATE_IDS_SQL = """
SELECT facility_id, count(*) AS dup_count, max(name) AS sample_name FROM facility_records
WHERE facility_id IS NOT NULL GROUP BY facility_id HAVING count(*) > 1
ORDER BY dup_count DESC, facility_id LIMIT 200"""

ISSUE_COUNTS_SQL = f"""
WITH flagged AS (
  SELECT facility_id, {_NUL} AS nul, {_GEO} AS geo, {_MISMATCH} AS mis, {_CONTRA} AS contra, {_SUSP} AS susp
  FROM facility_records),
ids AS (SELECT facility_id FROM facility_records WHERE facility_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT
  (SELECT count(*) FROM ids) AS duplicate_id_count,
  count(*) FILTER (WHERE facility_id IN (SELECT facility_id FROM ids)) AS duplicate_row_count,
  count(*) FILTER (WHERE nul) AS nullbyte_count,
  count(*) FILTER (WHERE geo) AS geo_count,
  count(*) FILTER (WHERE mis) AS sourcemismatch_count,
  count(*) FILTER (WHERE contra) AS contradiction_count,
  count(*) FILTER (WHERE susp) AS suspicious_count,
  count(*) FILTER (WHERE nul OR geo OR mis OR contra OR susp OR facility_id IN (SELECT facility_id FROM ids)) AS total_issue_count
FROM flagged"""

FLAGGED_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_HEAVY} > 0) AS flagged_count FROM facility_records"

REVIEW_QUEUE_SQL = f"""
SELECT facility_id, name, address_city, address_stateOrRegion AS state, capability, source_types, source_ids,
  CAST({_HEAVY} AS INTEGER) AS heavy_score, CAST({_HEAVY} + {_REVIEW_EMPTY} AS INTEGER) AS issue_score
FROM facility_records
ORDER BY heavy_score DESC, issue_score DESC, name NULLS FIRST, facility_id NULLS FIRST, address_city NULLS FIRST,
  state NULLS FIRST, capability NULLS FIRST, source_types NULLS FIRST, source_ids NULLS FIRST
LIMIT 50"""

REVIEW_BAND_COUNTS_SQL = f"""
SELECT band, count(*) AS rows FROM (
  SELECT CASE WHEN {_HEAVY} >= 4 THEN 'red' WHEN {_HEAVY} >= 2 THEN 'amber' ELSE 'green' END AS band
  FROM facility_records)
GROUP BY band ORDER BY CASE band WHEN 'red' THEN 0 WHEN 'amber' THEN 1 ELSE 2 END"""

_PROFILE_ROWS = " UNION ALL ".join(
    f"SELECT '{key}' AS key, '{label}' AS label, {str(critical).lower()} AS critical, "
    + ("count(facility_id)" if key == "facility_id"
       else f"count(*) FILTER (WHERE {key} IS NOT NULL AND CAST({key} AS VARCHAR) <> '')")
    + " AS filled, count(*) AS total FROM facility_records"
    for key, label, critical in ops.PROFILE_FIELDS)

FIELD_PROFILE_SQL = f"""
SELECT key, label, critical, filled, CASE WHEN total = 0 THEN 0.0 ELSE filled / total END AS fill_rate, total
FROM ({_PROFILE_ROWS}) ORDER BY fill_rate, key"""

SPARSE_FIELDS_SQL = f"""
SELECT * FROM ({FIELD_PROFILE_SQL}) WHERE fill_rate < 0.5 ORDER BY fill_rate, key"""

QUALITY_METRICS_SQL = f"""
SELECT count(*) AS total,
  count(*) FILTER (WHERE coalesce(({_NUM.format(c='latitude')}) BETWEEN 6.0 AND 37.5
                   AND ({_NUM.format(c='longitude')}) BETWEEN 68.0 AND 97.5, false)) AS valid_gps,
  count(*) FILTER (WHERE coalesce(trim(organization_type, ' '), '') <> '') AS has_org_type,
  count(*) FILTER (WHERE coalesce(trim(capability, ' '), '') <> '') AS has_capability,
  count(*) FILTER (WHERE coalesce(trim(address_city, ' '), '') <> '') AS has_city,
  count(*) FILTER (WHERE coalesce(trim(address_stateOrRegion, ' '), '') <> '') AS has_state,
  count(*) FILTER (WHERE coalesce(trim(source_types, ' '), '') <> '' AND strpos(source_types, ',') > 0) AS multi_source
FROM facility_records"""

READINESS_KPIS_SQL = f"""
WITH p AS (SELECT sum(filled) AS s, max(total) AS t FROM ({_PROFILE_ROWS})),
c AS ({ISSUE_COUNTS_SQL}),
f AS ({FLAGGED_COUNT_SQL})
SELECT CASE WHEN t > 0 THEN CAST((s * 200 + t * 15) // (t * 30) AS INTEGER) END AS completeness_pct,
  c.total_issue_count AS total_issues, f.flagged_count AS flagged, c.duplicate_id_count AS duplicate_ids
FROM p, c, f"""

RANKED_ALERTS_SQL = """
SELECT facility_id, facility_name, alert_type, severity, description, strftime(detected_date, '%Y-%m-%d') AS detected_date
FROM anomaly_alerts
ORDER BY CASE WHEN severity = 'HIGH' THEN 0 WHEN severity = 'MEDIUM' THEN 1 ELSE 2 END,
  anomaly_alerts.detected_date DESC NULLS LAST, facility_id NULLS LAST, facility_name NULLS FIRST,
  alert_type NULLS FIRST, severity NULLS FIRST, description NULLS FIRST
LIMIT 200"""
