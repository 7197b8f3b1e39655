"""Jobs over uploaded lists, exports in chunks and the postal service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.operators.uploads import coverage_gap, tag_from_upload
from caremap.plans.cleaning import cleaned_registry
from caremap.session import new_workspace
from caremap.sources.chunks import chunk_counts, exported_columns, read_manifest, read_typed_chunks, typed_rows
from caremap.sources.postal import lookup_postcodes
from caremap.sources.sinks import copy_tables, write_and_reload
from caremap.sources.uploads import read_upload, sheet_table
from caremap.tables import EXPORT_CHUNKS, POST_OFFICES, UPLOAD_ROWS, read_table


#: Kinds of uploaded sheets with the row that names their columns; the coverage report starts with a title.
HEADER_ROWS = {"aerb": 0, "cghs": 0, "hmis": 1}
#: Columns of the coverage report that count facilities.
OFFICIAL_COUNTS = ["d_h_", "s_d_h_", "c_h_c_", "p_h_c_", "sub_centres"]


def ingest_upload_files(spark: SparkSession, upload_dir: str, names: dict[str, int], out_dir: str | None = None,
                        replace_dots: bool = False) -> DataFrame:
    """Load each named upload (workbook or CSV, header at the given row) and write one table each.

    Returns one report row per upload: rows written, or the error.
    """
    out = out_dir or new_workspace(spark, "uploads")
    items = [(name, (lambda n=name, h=header: read_upload(spark, f"{upload_dir}/{n}", header_row=h,
                                                          replace_dots=replace_dots)),
              f"{out}/{name}", None) for name, header in names.items()]
    return copy_tables(spark, items)


def uploaded_sheets(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The rows of all uploaded sheets of a kind: 'aerb' (licences), 'cghs' (empanelment) or 'hmis' (coverage)."""
    rows = read_table(spark, tables_dir, UPLOAD_ROWS).filter(F.col("kind") == kind)
    return sheet_table(rows, HEADER_ROWS[kind], replace_dots=True)


def ingest_uploads(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one table per kind of uploaded sheet; returns a report row for each."""
    out = out_dir or new_workspace(spark, "uploads")
    return copy_tables(spark, [(kind, lambda k=kind: uploaded_sheets(spark, tables_dir, k), f"{out}/{kind}", None)
                               for kind in HEADER_ROWS])


def upload_source_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned registry with source tags for facilities that the licence or the empanelment list names in their state."""
    tagged = cleaned_registry(spark, tables_dir)
    for kind, tag, name, state in (("aerb", "aerb_licensed", "institution_name", "state_ut"),
                                   ("cghs", "cghs_empanelled", "hospital_name", "state")):
        tagged = (tag_from_upload(tagged, uploaded_sheets(spark, tables_dir, kind), tag, name, state)
                  .withColumnRenamed("matched_upload", tag))
    return tagged


def official_coverage_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry facilities per district against the official counts of the coverage report.

    The official count adds up all kinds of facilities; cells that hold no
    number count as 0, and rows that were uploaded repeatedly count once.
    """
    counts = [F.coalesce(F.col(c).try_cast("bigint"), F.lit(0)) for c in OFFICIAL_COUNTS]
    report = uploaded_sheets(spark, tables_dir, "hmis").distinct().withColumn("facilities", sum(counts[1:], counts[0]))
    return coverage_gap(cleaned_registry(spark, tables_dir), report, "state_ut", "district", "facilities")


def copy_exported_files(spark: SparkSession, export_dir: str, tables: list[str], out_dir: str | None = None) -> DataFrame:
    """Rebuild each exported table from its chunk files and manifest and write it; report counts per table."""
    out = out_dir or new_workspace(spark, "mart-copies")
    items = []
    for name in tables:
        def reader(n=name):
            manifest = read_manifest(spark, f"{export_dir}/{n}/manifest")
            return read_typed_chunks(spark, f"{export_dir}/{n}/chunks", manifest["schema"]["columns"])
        try:
            expected = read_manifest(spark, f"{export_dir}/{name}/manifest").get("total_row_count")
        except Exception:  # a missing manifest is reported by the copy itself
            expected = None
        items.append((name, reader, f"{out}/{name}", expected))
    return copy_tables(spark, items)


def copy_mart_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write every table of the downloaded exports; report its rows, chunks and broken chunks, or the error.

    A chunk that was cut off while it was downloaded has no rows and counts as
    broken, so that it can be fetched again.
    """
    out = out_dir or new_workspace(spark, "mart-copies")
    chunks = read_table(spark, tables_dir, EXPORT_CHUNKS)
    items = [(name, lambda n=name, c=columns: typed_rows(chunks.filter(F.col("table_name") == n), "rows_json", c),
              f"{out}/{name}", None) for name, columns in exported_columns(chunks).items()]
    return copy_tables(spark, items).drop("expected", "matches").join(chunk_counts(chunks), "table_name", "full")


def postal_service_lookup(spark: SparkSession, tables_dir: str, fetch: Callable[[str], str],
                          out_dir: str | None = None, partitions: int | None = None) -> DataFrame:
    """Look up every distinct post-office postcode with ``fetch`` and store the postal table once."""
    out = out_dir or new_workspace(spark, "postal-service")
    table = lookup_postcodes(read_table(spark, tables_dir, POST_OFFICES), fetch, partitions)
    return write_and_reload(table, f"{out}/postal")
