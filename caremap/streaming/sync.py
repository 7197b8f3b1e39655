"""Structured Streaming sync of a table copy from change files.

Each micro-batch merges its events into the remembered last event per key
(deletes kept as tombstones).  The state lies in parts by a hash of the key; a
batch rewrites only the parts whose keys it has and publishes them all at once
(see ``parts``).  The copy is the published state without its tombstones, so
there is nothing else to keep in step.  The stream's checkpoint records which
files were processed: a stopped run resumes without loss, and a batch that was
published before the stop is not applied again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from caremap.streaming import changes, parts

log = logging.getLogger("caremap")


def published_copy(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The copy as of a published batch, by default the last one."""
    found = parts.manifest(spark, root, batch)
    if found is None:
        raise RuntimeError(f"no published copy under {root}")
    return changes.current_state(parts.state(spark, root, found["batch"]), found["keys"])


def tied_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys for which different rows tied in the base snapshot or for the last event, over all batches."""
    return changes.tied_keys(parts.state(spark, root), parts.manifest(spark, root)["keys"])


def _merge(on_tie: str):
    return lambda rows, by: changes.last_events(rows, by, on_tie)


def seed_state(spark: SparkSession, root: str, base_events: DataFrame, keys: list[str], on_tie: str = "fail") -> None:
    """Publish the base snapshot as batch -1."""
    parts.merge_into_state(root, -1, changes.base_snapshot(base_events, keys, on_tie), keys, _merge(on_tie))


def merge_batch(spark: SparkSession, root: str, keys: list[str], on_tie: str = "fail"):
    """The ``foreachBatch`` function: merge one micro-batch and publish the new state."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parts.merge_into_state(root, batch_id, batch, keys, _merge(on_tie))
        log.info("sync batch %d published", batch_id)
    return run


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    fs, p = parts.hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_changes(spark: SparkSession, source_path: str, schema, since_version: int = 0,
                   drop_preimages: bool = False) -> DataFrame:
    """Change events arriving under ``source_path`` as a streaming DataFrame, from a version on.

    The same filters as ``changes.read_changes``; order is a property of a
    finished result, so consumers sort each micro-batch as they need.
    """
    from pyspark.sql import functions as F

    rows = spark.readStream.schema(schema).parquet(stream_path(spark, source_path)).filter(
        F.col("_commit_version") >= since_version)
    if drop_preimages:
        rows = rows.filter(F.col("_change_type") != "update_preimage")
    return rows


def drain(stream: DataFrame, root: str, run) -> None:
    """Give all that has arrived since the last run to ``run(batch, number)``, then stop."""
    (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def sync_table(spark: SparkSession, source_path: str, schema, root: str, keys: list[str] | None = None,
               mode: str = "triggered", base_events: DataFrame | None = None,
               max_files_per_trigger: int | None = None, processing_time: str = "10 seconds",
               on_tie: str = "fail"):
    """Keep a copy current from change files arriving under ``source_path``.

    ``triggered`` drains what has arrived since the last run and stops;
    ``continuous`` keeps running on a processing-time trigger and returns the
    running query.  ``base_events`` seeds the state before the first batch.
    ``on_tie`` decides what two different events tying for a key do (see
    ``last_events``).
    """
    keys = keys or ["unique_id"]
    if base_events is not None and not parts.published(spark, root):
        seed_state(spark, root, base_events, keys, on_tie)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(spark, source_path))
    run = merge_batch(spark, root, keys, on_tie)
    if mode == "triggered":
        drain(stream, root, run)
        return published_copy(spark, root)
    if mode == "continuous":
        return (stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{root}/checkpoint")
                .trigger(processingTime=processing_time).start())
    raise ValueError("mode must be 'triggered' or 'continuous'")
