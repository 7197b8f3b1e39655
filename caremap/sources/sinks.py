"""Table sinks.

A job's output replaces its target whole: data and schema are overwritten in
one write, and the written row count is read back from storage so the report
reflects what readers will see.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("caremap")


def report(line: str) -> None:
    """Show a line of a job's report to whoever runs it, apart from any output on standard output."""
    print(line, file=sys.stderr)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet at ``path`` and return the row count read back.

    ``overwrite`` replaces data and schema; ``append`` adds rows under the
    existing schema.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = df.sparkSession.read.parquet(path).count()
    log.info("wrote %d rows to %s", written, path)
    return written


def save_as_table(df: DataFrame, name: str, mode: str = "overwrite") -> int:
    """Write ``df`` to a catalog table ``[namespace.]table``, creating the namespace if needed.

    ``overwrite`` replaces data and schema; ``append`` keeps the table's schema.
    Returns the row count read back.
    """
    spark = df.sparkSession
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    writer = df.write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("overwriteSchema", "true")
    writer.saveAsTable(name)
    return spark.table(name).count()


def write_and_reload(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the stored table, cutting the lineage at ``path``."""
    write_table(df, path, mode)
    return df.sparkSession.read.parquet(path)


def copy_tables(spark: SparkSession, items: list[tuple[str, object, str, int | None]]) -> DataFrame:
    """Copy many tables, each independently; one failure does not stop the rest.

    ``items`` holds (name, source, target path, expected rows), where source is
    a DataFrame or a function returning one.  Returns one report row per table
    with the written count, whether it equals the expected count, and the
    error text of a failed copy.
    """
    report = []
    for name, source, target, expected in items:
        try:
            df = source() if callable(source) else source
            written = write_table(df, target)
            report.append((name, target, written, expected, None if expected is None else written == expected,
                           "ok", None))
        except Exception as exc:  # the error is reported for this table and the others go on
            report.append((name, target, None, expected, None, "error", f"{type(exc).__name__}: {exc}"))
    schema = ("table_name string, target string, rows bigint, expected bigint, matches boolean, status string, "
              "error string")
    return spark.createDataFrame(report, schema)
