"""Uploaded sheets and exports as the tables hold them, with their dirt, against reading them row by row."""

import decimal
import json

import pytest

from caremap.plans import uploads
from caremap.sources.uploads import sheet_table
from caremap.tables import EXPORT_CHUNKS, REGISTRY, UPLOAD_ROWS, read_table


def test_sheets_with_their_own_headers(spark):
    rows = [(1, 0, [" Name ", "State/UT", None]), (1, 1, ["a", "x", "1"]), (1, 2, ["b"]), (1, 3, [None, " "]), (1, 4, []),
            (2, 0, ["State/UT", "Name", "Name"]), (2, 1, ["y", "c", "d", "e"])]
    table = sheet_table(spark.createDataFrame(rows, "upload_id long, row_number long, cells array<string>"))
    assert set(table.columns) == {"name", "state_ut", "column_2"}
    got = {tuple(r) for r in table.select("name", "state_ut", "column_2").collect()}
    assert got == {("a", "x", "1"), ("b", None, None), ("c", "y", None)}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_uploads_keep_every_row_with_text(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = read_table(spark, tables, UPLOAD_ROWS).collect()
    report = {r.table_name: r for r in uploads.ingest_uploads(spark, tables).collect()}
    for kind, header in uploads.HEADER_ROWS.items():
        want = sum(r.kind == kind and r.row_number > header and any((c or "").strip(" ") for c in r.cells) for r in rows)
        assert report[kind].status == "ok" and report[kind].rows == want > 0


def test_tags_keep_rows_and_reach_listed_facilities(spark, mid_dir):
    tagged = uploads.upload_source_tags(spark, mid_dir)
    assert tagged.count() == read_table(spark, mid_dir, REGISTRY).count()
    for tag in ("aerb_licensed", "cghs_empanelled"):
        listed = tagged.filter(f"array_contains(split(source_types, ','), '{tag}')")
        assert listed.count() == tagged.filter(tag).count() > 0


def test_coverage_gap_adds_up_the_report(spark, mid_dir):
    gap = uploads.official_coverage_gap(spark, mid_dir)
    assert gap.filter("gap != official_count - registry_count").count() == 0
    sheet = {tuple(r.cells) for r in read_table(spark, mid_dir, UPLOAD_ROWS).filter("kind = 'hmis' and row_number > 1").collect()}
    total = sum(int(c) for row in sheet if len(row) > 2 and row[1] and row[2] for c in row[3:8] if (c or "").strip().isdigit())
    assert gap.selectExpr("sum(official_count)").first()[0] == total


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_exports_are_typed_and_broken_chunks_counted(spark, request, folder):
    tables = request.getfixturevalue(folder)
    found, broken = {}, {}
    for r in read_table(spark, tables, EXPORT_CHUNKS).collect():
        try:
            found.setdefault(r.table_name, []).extend(json.loads(r.rows_json or "[]"))
        except ValueError:
            broken[r.table_name] = broken.get(r.table_name, 0) + 1
    for r in uploads.copy_mart_tables(spark, tables).collect():
        assert (r.status, r.rows, r.broken_chunks) == ("ok", len(found[r.table_name]), broken.get(r.table_name, 0))
        if r.table_name == "trust_scores":
            got = sorted(str(w) for w in spark.read.parquet(r.target).toPandas()["weight"])
            exact = decimal.Context(rounding=decimal.ROUND_HALF_UP)

            def weight(row):
                try:
                    value = decimal.Decimal(row[3]).quantize(decimal.Decimal("0.001"), context=exact)
                    return value if abs(value) < 1000 else None
                except (IndexError, TypeError, decimal.InvalidOperation):
                    return None

            assert got == sorted(str(weight(x)) for x in found["trust_scores"])
    assert broken
