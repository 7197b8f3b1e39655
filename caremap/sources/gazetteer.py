"""Postcode gazetteer: tab-separated lines of postcode places.

Fields of a line, 0-based: country, postcode, place, state, state code,
district, district code, taluka, taluka code, latitude, longitude, accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.functions.numbers import parse_decimal

GAZETTEER_COLUMNS = ["pincode", "place_name", "state", "district", "taluka", "latitude", "longitude", "accuracy"]


def read_gazetteer_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a plain-text gazetteer export (file or folder) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_gazetteer_zip(spark: SparkSession, path: str, member: str | None = None) -> DataFrame:
    """Lines of zipped gazetteer exports (one or many archives), unzipped on executors.

    Each archive's first ``.txt`` member (or ``member``) is decoded as UTF-8
    and split into lines, in Arrow batches; archives are spread over tasks.
    """
    import io
    import zipfile
    from collections.abc import Iterator

    import pandas as pd

    def unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    name = member or next(n for n in z.namelist() if n.lower().endswith(".txt"))
                    text = z.read(name).decode("utf-8")
                lines = [x for x in text.splitlines() if x != ""]
                yield pd.DataFrame({"line": lines})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(unzip, "line string")


def _parsed(lines: DataFrame) -> DataFrame:
    f = F.split(F.col("line"), "\t", -1)
    n = F.size(f)

    def field(i: int):
        return F.get(f, i)

    def text(i: int):
        return F.nullif(field(i), F.lit(""))

    pin = field(1)
    lat, lon = parse_decimal(field(9)), parse_decimal(field(10))
    acc = F.trim(field(11))
    return lines.select(
        ((n >= 11) & lat.isNotNull() & lon.isNotNull()).alias("_ok"),
        F.when(F.length(pin) >= 6, pin).otherwise(F.lpad(pin, 6, "0")).alias("pincode"),
        text(2).alias("place_name"), text(3).alias("state"), text(5).alias("district"), text(7).alias("taluka"),
        lat.alias("latitude"), lon.alias("longitude"),
        F.when((n >= 12) & acc.rlike("^[0-9]+$"), acc.try_cast("int")).alias("accuracy"),
    )


def parse_gazetteer(lines: DataFrame) -> DataFrame:
    """Typed postcode places from gazetteer lines.

    Lines with fewer than 11 fields or a non-numeric coordinate are skipped.
    The postcode is left-padded with zeros to six characters (longer values are
    kept); empty text fields become NULL; nothing is trimmed.
    """
    return _parsed(lines).filter("_ok").select(*GAZETTEER_COLUMNS)


def count_skipped_lines(lines: DataFrame) -> DataFrame:
    """One row with the number of lines that ``parse_gazetteer`` skips."""
    return _parsed(lines).agg(F.count_if(~F.col("_ok")).alias("skipped_lines"))
