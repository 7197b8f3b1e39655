"""Bursts of changes to one key, kept as changes arrive in any order.

The state remembers when each key changed, without the changed values, so that
an event that comes late or twice is placed or dropped exactly, even if it joins
two bursts that were apart before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremap.streaming import parts


def marks(events: DataFrame, keys: list[str]) -> DataFrame:
    """When each key changed; equal events have equal digests."""
    whole = F.to_json(F.struct(*[F.col(c) for c in events.columns]), {"ignoreNullFields": "false"})
    return events.filter(F.col("_change_type") != "update_preimage").select(
        *keys, F.unix_micros("_commit_timestamp").alias("at"), (F.col("_change_type") == "delete").alias("deleted"),
        F.md5(whole).alias("digest"))


def remember(root: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that adds a batch's changes to the state under ``root``."""
    def run(batch: DataFrame, number: int) -> None:
        parts.merge_into_state(root, number, marks(batch, keys), keys, lambda rows, by: rows.distinct())
    return run


def bursts(state: DataFrame, keys: list[str], gap_days: float = 7, min_changes: int = 2) -> DataFrame:
    """Longest runs of changes that each come less than ``gap_days`` after the one before.

    Changes at the same moment are counted together first, so that a busy key
    has one row per commit in its window.
    """
    moments = state.groupBy(*keys, "at").agg(F.count("*").alias("n"), F.count_if("deleted").alias("gone"))
    order = Window.partitionBy(*keys).orderBy("at")
    fresh = F.col("at") - F.lag("at").over(order) < int(gap_days * 86_400_000_000)
    return (moments.withColumn("fresh", F.when(fresh, 0).otherwise(1)).withColumn("burst", F.sum("fresh").over(order))
            .groupBy(*keys, "burst")
            .agg(F.timestamp_micros(F.min("at")).alias("burst_start"), F.timestamp_micros(F.max("at")).alias("burst_end"),
                 F.sum("n").alias("changes"), F.sum("gone").alias("deletes"))
            .filter(F.col("changes") >= min_changes).drop("burst"))
