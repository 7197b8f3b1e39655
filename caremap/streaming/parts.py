"""Keyed state in parts, of which a batch rewrites only those that it touches.

Rows are dealt to parts by a hash of their key.  A batch writes the new content
of its parts to a folder of its own and then publishes a manifest, a small file
that names the current folder of every part.  The manifest appears whole under
its final name or not at all, and nothing that was published is changed later:
readers see either the state before a batch or the state after it, and go on
reading theirs while a newer one is published.  A batch that is run again after
it was published does nothing.

Folders that newer manifests no longer name stay where they are, so that any
published state can be read again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hadoop_path(spark: SparkSession, path: str):
    """File system and path object for any path that Spark can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def published(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the published batches, in order."""
    fs, folder = hadoop_path(spark, f"{root}/published")
    if not fs.exists(folder):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def manifest(spark: SparkSession, root: str, batch: int | None = None) -> dict | None:
    """The manifest of a published batch, by default the last one; None if there is none."""
    batches = published(spark, root)
    if not batches:
        return None
    fs, path = hadoop_path(spark, f"{root}/published/{batches[-1] if batch is None else batch}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, content: dict) -> None:
    """Make a manifest visible under its batch number, unless that batch is published already."""
    name = f"{root}/published/{content['batch']}.json"
    fs, target = hadoop_path(spark, name)
    _, draft = hadoop_path(spark, f"{root}/published/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(json.dumps(content).encode())
    stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        if not fs.exists(target):
            raise RuntimeError(f"could not publish {name}")


def state(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """All rows of a published state, by default the last one."""
    found = manifest(spark, root, batch)
    if found is None:
        raise RuntimeError(f"nothing is published under {root}")
    schema = StructType.fromJson(found["schema"])
    folders = [f"{root}/state/{x}" for x in found["folders"].values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_into_state(root: str, batch: int, rows: DataFrame, keys: list[str],
                     merge: Callable[[DataFrame, list[str]], DataFrame], parts: int = 64) -> None:
    """Merge new rows into the state and publish the result as ``batch``.

    ``merge(rows, by)`` reduces rows with equal ``by`` columns and must give the
    same result if it is applied to parts first.  It sees the new rows alone
    and then together with the former rows of the same parts.  ``parts`` counts
    for the first batch and is kept; one part should fit in a task.
    """
    spark = rows.sparkSession
    last = manifest(spark, root)
    if last and last["batch"] >= batch:
        return
    last = last or {"parts": parts, "folders": {}}
    by = ["part", *keys]
    part = F.pmod(F.xxhash64(*keys), F.lit(last["parts"])).cast("int")
    new = merge(rows.withColumn("part", part), by).persist()
    try:
        touched = [str(r.part) for r in new.select("part").distinct().collect()]
        merged, schema = new.repartition("part"), new.drop("part").schema
        former = [f"{root}/state/{last['folders'][p]}" for p in touched if p in last["folders"]]
        if former:
            before = spark.read.schema(schema).parquet(*former).withColumn("part", part)
            merged = merge(new.unionByName(before).repartition("part"), by)
        attempt = uuid.uuid4().hex
        if touched:
            merged.write.partitionBy("part").parquet(f"{root}/state/{attempt}")
    finally:
        new.unpersist()
    folders = last["folders"] | {p: f"{attempt}/part={p}" for p in touched}
    publish(spark, root, {"batch": batch, "parts": last["parts"], "keys": keys, "schema": schema.jsonValue(), "folders": folders})
