"""Web pages in Zstandard-compressed WARC archives.

An archive starts with a skippable frame that holds a dictionary, trained on
the first pages of that archive.  Every record is a frame of its own, so that
a reader holds one record at a time and can start at any of them.  A page whose
payload another page already has becomes a revisit record that refers to it.

Each task writes one archive.  Archives get unique names and only those that a
finished task reported are read, so a task that runs twice does no harm.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.llm.token_files import open_folder
from caremap.session import new_workspace
from caremap.tables import read_table

#: First bytes of the skippable frame that holds an archive's dictionary, and of a compressed frame.
DICTIONARY_FRAME, COMPRESSED_FRAME = b"\x5d\x2a\x4d\x18", b"\x28\xb5\x2f\xfd"
#: Payload bytes from the start of an archive that its dictionary is trained on, and the dictionary's size.
TRAINING_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
FIELDS = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
RECORD = ", ".join(f"{c} string" for c in FIELDS) + ", payload_bytes long, payload binary, problem string"


def train_dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for the payloads, or None if there is too little text to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=1024, d=8)
    except zstandard.ZstdError:
        return None


def record_bytes(row: dict, date: str) -> bytes:
    """One record; a revisit keeps the length of its payload but not the payload."""
    body = b"" if row["refers_to"] else row["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    head = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"]),
        "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": row["refers_to"] and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode() + body + b"\r\n\r\n"


def write_archive(rows: Iterator[dict], sink: BinaryIO, date: str) -> int:
    """Write the rows as records and return their number."""
    first, size = [], 0
    for row in rows:
        first.append(row)
        size += len(row["payload"])
        if size >= TRAINING_BYTES:
            break
    dictionary = train_dictionary([r["payload"][:TRAINING_BYTES // 16] for r in first])
    if dictionary:
        packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        sink.write(DICTIONARY_FRAME + len(packed).to_bytes(4, "little") + packed)
    compressor = zstandard.ZstdCompressor(write_checksum=True, dict_data=dictionary)
    n = 0
    for row in itertools.chain(first, rows):
        sink.write(compressor.compress(record_bytes(row, date)))
        n += 1
    return n


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   text_col: str = "html", least_revisit_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write one record per row of ``pages`` and return the archives: file, records.

    Of the rows with equal payloads of at least ``least_revisit_bytes`` the one
    with the smallest id is a response and the others are revisits of it; all
    smaller payloads are responses.  ``date`` is when the pages were captured,
    by default now.

    A NULL text is an empty payload and a NULL url is left out.  Rows without an
    id come after those with one.  If rows share both the smallest id and the
    payload, the first of them by storage order is the response.  An empty
    table writes no archive.
    """
    when = f"{date or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    rows = (pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("page"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("payload"))
            .withColumns({"sha1": F.sha1("payload"), "row": F.monotonically_increasing_id()}))
    known = (rows.filter(F.length("payload") >= least_revisit_bytes)
             .groupBy("sha1", "page", "id").agg(F.count("*").alias("rows"), F.min("row").alias("row"))
             .groupBy("sha1").agg(F.min(F.struct(F.col("page").isNull().alias("last"), "page", "id", "rows", "row")).alias("first"),
                                  F.sum("rows").alias("copies"))
             .filter("copies > 1").select(F.col("sha1").alias("copied"), "first"))
    # The place of a row only matters where rows share the smallest id, and tells their records apart.
    is_first = F.col("page").eqNullSafe(F.col("first.page")) & ((F.col("first.rows") == 1) | (F.col("row") == F.col("first.row")))
    alone = F.col("first").isNull() & (F.length("payload") >= least_revisit_bytes)

    def name(page_id: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page_id, F.lit("")), F.lit(":"), "sha1")

    records = (rows.join(known, F.col("sha1") == F.col("copied"), "left")
               .select(F.when(is_first | alone, name("id")).otherwise(F.concat(name("id"), F.lit(":"), "row")).alias("record_id"),
                       "url", "payload", "sha1", F.when(F.col("first").isNotNull() & ~is_first, name("first.id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for one in range(len(batch)) for row in batch.slice(one, 1).to_pylist())
        first = next(listed, None)
        if first is None:
            return
        file = f"pages-{uuid.uuid4().hex}.warc.zst"
        where, path = open_folder(folder)
        with where.open_output_stream(f"{path}/{file}") as sink:
            n = write_archive(itertools.chain([first], listed), sink, when)
        yield pa.record_batch([pa.array([file]), pa.array([n])], names=["file", "records"])

    return stored(records.mapInArrow(write, "file string, records long"), "archives")


def frames(source: BinaryIO, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The decoded frames of an archive, read with the dictionary of its leading frame if it has one."""
    held = source.read(8)
    dictionary = None
    if held[:4] == DICTIONARY_FRAME:
        found = source.read(int.from_bytes(held[4:], "little"))
        if found[:4] == COMPRESSED_FRAME:
            found = zstandard.ZstdDecompressor().decompressobj().decompress(found)
        dictionary, held = zstandard.ZstdCompressionDict(found), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held := held or source.read(chunk):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if not held:
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(held))
            held = b"" if frame.eof else source.read(chunk)
        held = frame.unused_data
        yield b"".join(parts)


def header_lines(block: bytes) -> tuple[str, dict[str, str]]:
    """First line and fields of a header, by lower-case names."""
    first, *lines = block.decode("utf-8", "replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(frame: bytes) -> dict:
    """The record of a frame, with the first thing that is wrong with it as its ``problem``."""
    head, gap, rest = frame.partition(b"\r\n\r\n")
    version, fields = header_lines(head)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    out = dict.fromkeys([*FIELDS, "payload_bytes", "payload", "problem"])
    out |= {"record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest.partition(":")[2] or None}
    missing = [x for x in NEEDED if not fields.get(x)]
    if not gap or not version.startswith("WARC/1."):
        return out | {"problem": "no WARC header"}
    if missing:
        return out | {"problem": "missing " + ", ".join(missing)}
    if not fields["content-length"].isdecimal() or rest[int(fields["content-length"]):] != b"\r\n\r\n":
        return out | {"problem": "the block is not as long as its header says"}
    payload = rest[:-4]
    length = len(payload)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        said = header_lines(http)[1].get("content-length", "")
        length = int(said) if said.isdecimal() else len(payload)
        if kind == "response" and length != len(payload):
            return out | {"problem": "the payload is not as long as its header says"}
    out |= {"payload_bytes": length, "payload": None if kind == "revisit" else payload}
    if kind == "revisit":
        return out | {"problem": None if out["refers_to"] else "a revisit that refers to nothing"}
    if digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(payload).digest()).decode() != out["payload_digest"]:
        return out | {"problem": "the payload does not match its digest"}
    return out


def read_archives(files: DataFrame, folder: str, batch_bytes: int = 8 << 20) -> DataFrame:
    """All records of the archives that the column ``file`` names.

    Each archive is read by one task, record by record.  A record with a wrong
    header, length or digest is returned with its ``problem``; where a frame
    can't be decoded, the archive ends with a row that has only a problem.
    """
    spark = files.sparkSession
    schema = pa.schema([(c, pa.string()) for c in FIELDS] + [("payload_bytes", pa.int64()), ("payload", pa.binary()),
                                                             ("problem", pa.string())])

    def records(file: str) -> Iterator[dict]:
        where, path = open_folder(folder)
        with where.open_input_stream(f"{path}/{file}") as source:
            try:
                yield from map(parse_record, frames(source))
            except zstandard.ZstdError as error:
                yield {"problem": f"{file}: {error}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for file in batch["file"].to_pylist():
                for record in records(file):
                    held.append(record)
                    size += len(record.get("payload") or b"") + 500
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file").repartition(tasks).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report each page's record as read back.

    Fails if any record can't be read as it was written.
    """
    folder = new_workspace(spark, "page-archives")
    archives = write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = F.split("record_id", ":")[2].cast("long")
    kind = F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(F.raise_error("problem"))
    return read_archives(archives, folder).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", kind.alias("record_type"),
        F.split("refers_to", ":")[2].cast("long").alias("refers_to"))
