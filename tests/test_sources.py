"""Source readers: workbooks and CSV uploads, chunk typing, gazetteer lines, postal replies."""

import io
import json
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from caremap.sources import chunks, gazetteer, postal, uploads


def _workbook(path, rows):
    """A minimal workbook with one sheet; shared strings for text, numbers inline."""
    strings, cells_xml = [], []
    for r, row in enumerate(rows, 1):
        cells = []
        for c, v in enumerate(row):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_workbook_upload(spark):
    folder = tempfile.mkdtemp(prefix="caremap-upload-test-")
    # Rows made up for the test: a title row, headers needing normalisation, an empty row, a sparse row.
    _workbook(os.path.join(folder, "list.xlsx"), [["Facility list 2024"], [" Name ", "City/Town", "Beds.Count"],
                                                  ["Apollo", "Pune", 120], [None, None, None], ["Care", None, 5]])
    with open(os.path.join(folder, "list.csv"), "w") as f:
        f.write("ignored,because,workbook wins\n")
    df = uploads.read_upload(spark, os.path.join(folder, "list"), header_row=1, replace_dots=True)
    assert df.columns == ["name", "city_town", "beds_count"]
    assert [tuple(r) for r in df.collect()] == [("Apollo", "Pune", "120"), ("Care", None, "5")]


def test_csv_upload_with_title_row(spark):
    folder = tempfile.mkdtemp(prefix="caremap-upload-test-")
    with open(os.path.join(folder, "cov.csv"), "w") as f:
        f.write('Report\n"District Name","State","Count"\n"A, East",X,3\n,,\n"B",Y,\n')
    df = uploads.read_upload(spark, os.path.join(folder, "cov"), header_row=1)
    assert df.columns == ["district_name", "state", "count"]
    assert [tuple(r) for r in df.collect()] == [("A, East", "X", "3"), ("B", "Y", None)]


def test_typed_chunks(spark):
    folder = tempfile.mkdtemp(prefix="caremap-chunks-test-")
    os.makedirs(os.path.join(folder, "c"))
    with open(os.path.join(folder, "c", "0.json"), "w") as f:
        json.dump([["1", "TRUE", "1.005", "2024-01-02", "x"], ["bad", "no", "oops", "", ""], ["3"]], f, indent=1)
    with open(os.path.join(folder, "c", "1.json"), "w") as f:
        json.dump([], f)
    cols = [{"name": "n", "type_name": "LONG"}, {"name": "b", "type_name": "BOOLEAN"},
            {"name": "d", "type_name": "DECIMAL", "type_text": "decimal(10,2)"},
            {"name": "day", "type_name": "DATE"}, {"name": "s", "type_name": "INTERVAL"}]
    rows = sorted((tuple(r) for r in chunks.read_typed_chunks(spark, os.path.join(folder, "c"), cols).collect()),
                  key=repr)
    import datetime
    import decimal
    assert rows == sorted([(1, True, decimal.Decimal("1.01"), datetime.date(2024, 1, 2), "x"),
                           (None, None, None, None, ""), (3, None, None, None, None)], key=repr)


def test_gazetteer_lines(spark):
    # Lines made up for the test: short, bad coordinate, five-digit postcode, accuracy forms.
    lines = ["IN\t400053\tMumbai\tMH\t01\tMumbai Suburban\t075\tT\t\t19.1\t72.8\t3",
             "IN\t40005\tX\t\t\t\t\t\t\t19.1\t72.8", "IN\t1\t2\t3", "IN\t400053\tY\tMH\t\t\t\t\t\tN/A\t72.8\t1",
             "IN\t1234567\tZ\tS\t\tD\t\tT\t\t 20.5 \t80\t 4x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in gazetteer.parse_gazetteer(df).collect()]
    assert got == [("400053", "Mumbai", "MH", "Mumbai Suburban", "T", 19.1, 72.8, 3),
                   ("040005", "X", None, None, None, 19.1, 72.8, None),
                   ("1234567", "Z", "S", "D", "T", 20.5, 80.0, None)]
    assert gazetteer.count_skipped_lines(df).first()[0] == 2


def test_postal_lookup_with_flaky_service(spark):
    offices = spark.createDataFrame([(400053,), (400053,), (110001,), (None,), (12345,)], "pincode bigint")

    def fetch(pin):
        # Replies made up for the test: success with prose-free JSON, a failure status, an exception.
        if pin == "110001":
            return json.dumps([{"Status": "Error"}])
        if pin == "012345":
            raise TimeoutError("slow")
        return json.dumps([{"Status": "Success", "PostOffice": [{"State": "MH", "District": "Mumbai",
                                                                   "Block": "B", "Circle": "C"}, {"State": "x"}]}])
    got = [tuple(r) for r in postal.lookup_postcodes(offices, fetch).collect()]
    assert got == [("400053", "MH", "Mumbai", "B", "C", 2, "postalpincode_api")]
    empty = postal.empty_postal(spark)
    gaz = spark.createDataFrame([("400053", "MH", "D", "T")], "pincode string, state string, district string, taluka string")
    assert postal.postcodes_or_fallback(empty, gaz).first().source_label == "geonames_fallback"
    assert F is not None


def test_zipped_gazetteer(spark):
    folder = tempfile.mkdtemp(prefix="caremap-zip-test-")
    # Lines made up for the test.
    with zipfile.ZipFile(os.path.join(folder, "IN.zip"), "w") as z:
        z.writestr("readme.md", "not data")
        z.writestr("IN.txt", "IN\t400053\tMumbai\tMH\t01\tD\t075\tT\t\t19.1\t72.8\t3\nIN\t1\t2\n")
    lines = gazetteer.read_gazetteer_zip(spark, os.path.join(folder, "IN.zip"))
    assert [r.pincode for r in gazetteer.parse_gazetteer(lines).collect()] == ["400053"]


def test_overpass_json_and_selection(spark):
    from caremap.sources import map_elements
    folder = tempfile.mkdtemp(prefix="caremap-osm-test-")
    # Elements made up for the test: a node, a way with a centre, a non-health node, one outside the box.
    payload = {"elements": [
        {"id": 1, "type": "node", "lat": 19.0, "lon": 72.8, "tags": {"amenity": "hospital", "name": "A"}},
        {"id": 2, "type": "way", "center": {"lat": 28.6, "lon": 77.2}, "tags": {"healthcare": "clinic"}},
        {"id": 3, "type": "node", "lat": 19.0, "lon": 72.8, "tags": {"amenity": "school"}},
        {"id": 4, "type": "node", "lat": 51.5, "lon": 0.1, "tags": {"amenity": "clinic"}},
        {"id": 1, "type": "node", "lat": 19.0, "lon": 72.8, "tags": {"amenity": "hospital", "name": "A"}}]}
    with open(os.path.join(folder, "osm.json"), "w") as f:
        json.dump(payload, f)
    rows = map_elements.read_map_elements(map_elements.read_overpass_json(spark, os.path.join(folder, "osm.json")))
    got = sorted((r.osm_id, r.osm_type, r.latitude, r.name) for r in rows.collect())
    assert got == [("1", "node", 19.0, "A"), ("2", "way", 28.6, None)]


def test_entity_bindings_json(spark):
    from caremap.sources import entities
    folder = tempfile.mkdtemp(prefix="caremap-sparql-test-")
    # Bindings made up for the test.
    doc = {"results": {"bindings": [
        {"item": {"value": "http://kb.example/entity/Q1"}, "itemLabel": {"value": "City Hospital"},
         "lat": {"value": "19.1"}, "lon": {"value": "72.9"}},
        {"item": {"value": "http://kb.example/entity/Q2"}, "lat": {"value": "x"}, "lon": {"value": "72.9"}}]}}
    with open(os.path.join(folder, "wd.json"), "w") as f:
        json.dump(doc, f)
    got = [tuple(r) for r in entities.read_entities(entities.read_entity_bindings_json(spark, folder)).collect()]
    assert got == [("Q1", "City Hospital", 19.1, 72.9)]


def test_load_table_adds_optional_columns(spark):
    from caremap.tables import load_table
    folder = tempfile.mkdtemp(prefix="caremap-load-test-")
    spark.createDataFrame([(1, "a")], "facility_id bigint, Name string").write.parquet(os.path.join(folder, "t"))
    df = load_table(spark, os.path.join(folder, "t"), ["facility_id", "name"], {"capacity": "string"})
    assert df.columns == ["facility_id", "name", "capacity"] and tuple(df.first()) == (1, "a", None)


def test_plain_gazetteer_text_and_catalog_sink(spark):
    from caremap.sources.sinks import save_as_table
    folder = tempfile.mkdtemp(prefix="caremap-text-test-")
    # Lines made up for the test.
    with open(os.path.join(folder, "IN.txt"), "w") as f:
        f.write("IN\t400053\tMumbai\tMH\t01\tD\t075\tT\t\t19.1\t72.8\t3\nIN\t110001\tDelhi\tDL\t07\tD\t001\tT\t\t28.6\t77.2\n")
    parsed = gazetteer.parse_gazetteer(gazetteer.read_gazetteer_text(spark, os.path.join(folder, "IN.txt")))
    assert save_as_table(parsed, "caremap_test_lookups.gazetteer") == 2
    assert save_as_table(parsed.limit(1), "caremap_test_lookups.gazetteer", mode="append") == 3
    assert sorted(r.pincode for r in spark.table("caremap_test_lookups.gazetteer").collect()) == ["110001", "400053",
                                                                                                    "400053"]
