"""Table names and readers.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs take the folder as an argument and read only the tables they need, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY = "facility_records"
SURVEY = "district_indicators"
POST_OFFICES = "post_offices"
VOCABULARY = "capability_terms"
POSTCODE_LINES = "postcode_lines"
MAP_ELEMENTS = "map_elements"
PLACE_RECORDS = "place_records"
ENTITY_POINTS = "entity_points"
REGISTRY_CHANGES = "registry_changes"
FACILITY_MART = "facility_gold"
DISTRICT_MART = "district_context"
ALERTS = "anomaly_alerts"
REFERRAL_REQUESTS = "referral_requests"
UPLOAD_ROWS = "upload_rows"
BOUNDARIES = "state_boundaries"
EXPORT_CHUNKS = "export_chunks"

ALL_TABLES = [REGISTRY, SURVEY, POST_OFFICES, POSTCODE_LINES, MAP_ELEMENTS, PLACE_RECORDS,
              ENTITY_POINTS, REGISTRY_CHANGES, FACILITY_MART, DISTRICT_MART, ALERTS, VOCABULARY]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def load_table(spark: SparkSession, name_or_path: str, required: list[str] | None = None,
               optional: dict[str, str] | None = None) -> DataFrame:
    """Scan a table by catalog name or path, keeping required and optional columns.

    Column names match without regard to case.  A missing required column is
    an error; a missing optional column is added as a NULL of the given type,
    so later rules can read it unconditionally.
    """
    from pyspark.sql import functions as F

    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        df = spark.read.parquet(name_or_path)
    else:
        df = spark.table(name_or_path)
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name in required or []:
        if name.lower() not in by_lower:
            raise ValueError(f"required column {name} is missing from {name_or_path}")
        cols.append(F.col(by_lower[name.lower()]).alias(name))
    for name, dtype in (optional or {}).items():
        actual = by_lower.get(name.lower())
        cols.append(F.col(actual).alias(name) if actual else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols) if cols else df
