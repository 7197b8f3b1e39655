"""Archives: exact round trips, revisits as a plain computation gives them, and damaged records."""

import base64
import hashlib
import io

import pytest
import zstandard

from caremap.llm import archives
from caremap.session import new_workspace

PAGES = "page_id long, url string, html string, record_type string"


def written(spark, rows, **options):
    folder = new_workspace(spark, "archive-test")
    files = archives.write_archives(spark.createDataFrame(rows, PAGES), folder, **options)
    return files, archives.read_archives(files, folder).collect()


def page(number, text):
    return f"urn:page:{number}:{hashlib.sha1(text.encode()).hexdigest()}"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_records_come_back_as_written(spark):
    long = "<p>Ein größerer Text.</p>\r\n\r\n" * 20_000
    rows = [(i, f"https://a.example/{i}", f"<html>page {i % 40} {'words ' * (i % 40)}</html>", "x") for i in range(300)]
    rows += [(300, None, None, None), (301, "http://b.example/a b\r\nX: y", "", None), (302, "u", long, None),
             (303, "u", long, None)]
    files, found = written(spark, rows)
    assert sum(r.records for r in files.collect()) == len(rows) == len(found)
    first = {}
    for i, _, html, _ in rows:
        first.setdefault(html or "", i)
    by_id = {int(r.record_id.split(":")[2]): r for r in found}
    for i, _, html, _ in rows:
        r = by_id[i]
        assert r.problem is None and r.payload_digest == digest(html)
        assert r.payload_bytes == len((html or "").encode())
        if first[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, (html or "").encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", by_id[first[html or ""]].record_id, None)
    assert by_id[301].target_uri == "http://b.example/a%20b%0D%0AX:%20y"
    assert by_id[300].target_uri is None


def test_rows_without_an_id_and_repeated_rows_have_one_response(spark):
    _, found = written(spark, [(None, "a", "x", None), (5, "a", "x", None), (5, "a", "x", None), (None, "b", "y", None),
                               (None, "b", "y", None)])
    kinds = sorted(((r.payload_digest == digest("x"), r.record_type, r.refers_to) for r in found), key=str)
    assert kinds == [(False, "response", None), (False, "revisit", page("", "y")), (True, "response", None),
                     (True, "revisit", page(5, "x")), (True, "revisit", page(5, "x"))]
    assert len({r.record_id for r in found}) == 5


def test_short_payloads_are_no_revisits_and_an_empty_table_has_no_archive(spark):
    _, found = written(spark, [(1, "a", "xy", None), (2, "a", "xy", None), (3, "a", "xyz", None), (4, "a", "xyz", None)],
                       least_revisit_bytes=3)
    assert sorted((r.record_id.split(":")[2], r.record_type, r.refers_to) for r in found) == [
        ("1", "response", None), ("2", "response", None), ("3", "response", None), ("4", "revisit", page(3, "xyz"))]
    files, found = written(spark, [])
    assert files.count() == 0 and found == []


@pytest.fixture
def archive():
    rows = [{"record_id": f"urn:page:{i}", "url": "u", "payload": f"some page text {i} ".encode() * 50, "refers_to": None,
             "sha1": hashlib.sha1(f"some page text {i} ".encode() * 50).hexdigest()} for i in range(200)]
    sink = io.BytesIO()
    assert archives.write_archive(iter(rows), sink, "2024-01-01T00:00:00Z") == 200
    return sink.getvalue()


def test_the_leading_frame_holds_the_dictionary(archive):
    assert archive[:4] == b"\x5d\x2a\x4d\x18"
    size = int.from_bytes(archive[4:8], "little")
    with pytest.raises(zstandard.ZstdError):
        zstandard.ZstdDecompressor().decompress(archive[8 + size:])
    assert len(list(archives.frames(io.BytesIO(archive), chunk=7))) == 200
    with pytest.raises(zstandard.ZstdError):
        list(archives.frames(io.BytesIO(archive[:-3])))


# The damaged records below are made up for the test.
@pytest.mark.parametrize("old, new, problem", [
    (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    (b"WARC-Date", b"X-Date", "missing warc-date"),
    (b"text 3 some", b"text 3  some", "the block is not as long as its header says"),
    (b"text 3 some", b"text 4 some", "the payload does not match its digest"),
    (b"\r\nContent-Length: 850\r\n\r\n", b"\r\nContent-Length: 851\r\n\r\n", "the payload is not as long as its header says"),
    (b"WARC-Type: response", b"WARC-Type: revisit", "a revisit that refers to nothing"),
])
def test_damaged_records_are_told(archive, old, new, problem):
    frame = list(archives.frames(io.BytesIO(archive)))[3]
    assert archives.parse_record(frame)["problem"] is None
    assert old in frame
    assert archives.parse_record(frame.replace(old, new, 1))["problem"] == problem
