"""Uploaded sheets and CSV files: licence lists, empanelment lists, coverage reports.

The first existing of the candidate files wins.  Workbooks are read on
executors (``binaryFile`` + ``mapInPandas``) from their sheet XML and shared
strings, first sheet only, every cell as text.  Headers come from a chosen
row, lower-cased and stripped, with spaces and ``/`` (optionally ``.``)
turned into ``_``; rows with every cell NULL are dropped.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def normalise_header(name: str | None, replace_dots: bool = False) -> str:
    text = (name or "").strip().lower()
    text = re.sub(r"[ /]", "_", text)
    if replace_dots:
        text = text.replace(".", "_")
    return text


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def sheet_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the first sheet of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rel_id = first.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ElementTree.fromstring(z.read(path))
    out = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            v = c.find("m:v", _NS)
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            else:
                text = v.text
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def _workbook_lines(spark: SparkSession, path: str) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = sheet_rows(bytes(content))
                yield pd.DataFrame({"_pos": [r for r, _ in rows], "cells": [c for _, c in rows]})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        parse, "_pos long, cells array<string>")


def _csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """CSV lines as cell arrays.

    The schema is as wide as the widest line (commas counted on the raw text,
    an upper bound), so lines longer than the first one are kept whole.
    """
    widest = spark.read.text(path).agg(F.max(F.size(F.split("value", ",", -1)))).first()[0] or 1
    schema = ", ".join(f"_c{i} string" for i in range(widest))
    raw = spark.read.schema(schema).option("header", False).option("multiLine", True).csv(path)
    return raw.select(F.monotonically_increasing_id().alias("_pos"),
                      F.array(*[F.col(c) for c in raw.columns]).alias("cells"))


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_upload(spark: SparkSession, base_path: str, extensions: tuple[str, ...] = (".xlsx", ".csv"),
                header_row: int = 0, replace_dots: bool = False) -> DataFrame:
    """The first existing ``base_path + extension`` as a table of text columns."""
    chosen = next((base_path + e for e in extensions if _exists(spark, base_path + e)), None)
    if chosen is None:
        raise FileNotFoundError(f"no upload found for {base_path} with {', '.join(extensions)}")
    lines = _workbook_lines(spark, chosen) if chosen.endswith(".xlsx") else _csv_lines(spark, chosen)
    head = lines.orderBy("_pos").limit(header_row + 1).collect()
    header_pos, header = head[-1]["_pos"], list(head[-1]["cells"])
    while header and header[-1] is None:
        header.pop()
    names, seen = [], set()
    for i, h in enumerate(header):
        n = normalise_header(h, replace_dots) or f"column_{i}"
        while n in seen:
            n = f"{n}_{i}"
        seen.add(n)
        names.append(n)
    body = lines.filter(F.col("_pos") > header_pos)
    table = body.select(*[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])
    return table.dropna(how="all")


def sheet_table(rows: DataFrame, header_row: int = 0, replace_dots: bool = False) -> DataFrame:
    """One table of text columns from the rows of uploaded sheets of one kind.

    ``rows`` has upload_id, row_number and cells.  Every sheet names its columns
    in its own header row; sheets may order them differently or lack some.  Rows
    before the header and rows without any text are dropped, and short rows end
    in NULLs.
    """
    text = F.regexp_replace(F.lower(F.regexp_replace("h", r"^\s+|\s+$", "")), "[ /.]" if replace_dots else "[ /]", "_")
    heads = (rows.filter(F.col("row_number") == header_row).select("upload_id", F.posexplode("cells").alias("i", "h"))
             .select("upload_id", "i", F.coalesce(F.nullif(text, F.lit("")), F.concat(F.lit("column_"), "i")).alias("name"))
             .groupBy("upload_id", "name").agg(F.min("i").alias("i")))
    names = [r.name for r in heads.groupBy("name").agg(F.min("i").alias("i")).orderBy("i", "name").collect()]
    places = heads.groupBy("upload_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "i"))).alias("places"))
    body = (rows.filter((F.col("row_number") > header_row) & F.exists("cells", lambda c: F.trim(c) != ""))
            .join(places, "upload_id"))
    return body.select(*[F.get("cells", F.try_element_at("places", F.lit(n))).alias(n) for n in names])
