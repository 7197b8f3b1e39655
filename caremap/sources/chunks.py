"""Typed tables from chunked JSON row exports and a column manifest.

An export is a folder of chunk files, each one JSON array of row arrays
(values as JSON scalars), plus a manifest
``{"schema": {"columns": [{"name", "type_name", "type_text"}]}, "total_chunk_count", "total_row_count"}``.
Chunks are read in parallel as whole files and typed in one projection:
short rows are padded with NULL, values that do not parse become NULL,
booleans accept true or false in any case, decimals are cast straight from
text (rounding half up), ``''`` is kept only in string columns, and
zone-less timestamps stay zone-less.  Types without a rule become strings.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIMPLE_TYPES = {"STRING": "string", "BYTE": "tinyint", "SHORT": "smallint", "INT": "int", "INTEGER": "int",
                "LONG": "bigint", "FLOAT": "float", "DOUBLE": "double", "DATE": "date", "TIMESTAMP": "timestamp",
                "TIMESTAMP_NTZ": "timestamp_ntz", "BINARY": "binary"}
DEFAULT_DECIMAL = (38, 18)


def decimal_type(type_text: str | None) -> str:
    m = re.match(r"^\s*decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)\s*$", type_text or "", re.IGNORECASE)
    p, s = (int(m.group(1)), int(m.group(2))) if m else DEFAULT_DECIMAL
    return f"decimal({p},{s})"


def typed_value(text: Column, type_name: str, type_text: str | None = None) -> Column:
    """The text of one cell as the manifest's type."""
    name = (type_name or "STRING").upper()
    if name == "BOOLEAN":
        v = F.lower(F.trim(text))
        return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))
    if name == "DECIMAL":
        return F.nullif(text, F.lit("")).try_cast(decimal_type(type_text))
    target = SIMPLE_TYPES.get(name, "string")
    if target == "string":
        return text
    if target == "binary":
        return text.cast("binary")
    return F.nullif(text, F.lit("")).try_cast(target)


def typed_rows(chunks: DataFrame, text: str, columns: list[dict]) -> DataFrame:
    """Rows of JSON arrays of row arrays, typed by the manifest's columns; broken arrays have none."""
    rows = chunks.select(F.explode(F.from_json(text, "array<array<string>>")).alias("r"))
    return rows.select(*[typed_value(F.get(F.col("r"), i), c.get("type_name"), c.get("type_text")).alias(c["name"])
                         for i, c in enumerate(columns)])


def exported_columns(chunks: DataFrame) -> dict[str, list[dict]]:
    """The column manifest of every exported table, from the one chunk that has it."""
    found = chunks.filter(F.col("columns").isNotNull()).groupBy("table_name").agg(F.min_by("columns", "chunk_id").alias("columns"))
    return {r.table_name: [c.asDict() for c in r.columns] for r in found.orderBy("table_name").collect()}


def chunk_counts(chunks: DataFrame) -> DataFrame:
    """Chunks of every exported table, and how many of them are broken, as after an interrupted download."""
    broken = F.col("rows_json").isNotNull() & F.from_json("rows_json", "array<array<string>>", {"mode": "PERMISSIVE"}).isNull()
    return chunks.groupBy("table_name").agg(F.count("*").alias("chunks"), F.count_if(broken).alias("broken_chunks"))


def read_typed_chunks(spark: SparkSession, chunk_path: str, columns: list[dict]) -> DataFrame:
    """Rows of all chunk files under ``chunk_path`` typed by the manifest's columns."""
    chunks = spark.read.text(chunk_path, wholetext=True, recursiveFileLookup=True)
    return typed_rows(chunks, "value", columns)


def read_manifest(spark: SparkSession, path: str) -> dict:
    """The manifest, a single small JSON document."""
    return spark.read.option("multiLine", True).json(path).first().asDict(recursive=True)
