"""Best-fit packing of documents into training sequences, under conflicts.

A sequence (bin) holds up to ``capacity`` words.  Documents are placed largest
first into the fullest bin that still has room, unless that bin conflicts: it
must not hold two documents of one duplicate cluster, nor more than a few of
one source.  Bins are kept in the order of the room they have left, each with
a bitmap of its clusters and one of the sources it has enough of; the search
goes on from bin to bin until one fits without conflict.

Documents are dealt into groups of bounded size by a hash, and each group is
packed by one task, so neither a large source nor a large cluster meets in one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import ascii_lower, stored, word_count
from caremap.tables import read_table

PLACES = "id long, piece int, first_word long, words long, bin long, position int"


def best_fit(sizes: list[int], clusters: list[int], sources: list[int], capacity: int, per_source: int) -> list[int]:
    """The bin of each item; items come largest first."""
    room: list[tuple[int, int]] = []  # room left and number of every bin that isn't full, in order
    cluster_bits: list[int] = []
    full_source_bits: list[int] = []
    held: list[Counter] = []
    out = []
    for size, cluster, source in zip(sizes, clusters, sources, strict=True):
        cluster_bit, source_bit = 1 << cluster, 1 << source
        at = bisect_left(room, (size, -1))
        while at < len(room) and (cluster_bits[room[at][1]] & cluster_bit
                                  or full_source_bits[room[at][1]] & source_bit):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            cluster_bits.append(0)
            full_source_bits.append(0)
            held.append(Counter())
        cluster_bits[chosen] |= cluster_bit
        held[chosen][source] += 1
        if held[chosen][source] >= per_source:
            full_source_bits[chosen] |= source_bit
        if left > size:
            insort(room, (left - size, chosen))
        out.append(chosen)
    return out


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 3, group_size: int = 8192, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", cluster: Column | None = None) -> DataFrame:
    """id, piece, first_word, words, bin and position of every piece of every document.

    Documents longer than ``capacity`` words are cut: full pieces fill bins of
    their own, the rest is packed like a document.  ``cluster`` tells which
    documents are duplicates, by default those with the same text but for
    case.  NULL and empty texts get one row without a bin; NULL sources count
    as one source; repeated rows are placed each, in different bins; an empty
    table gives an empty result.
    """
    same = F.xxhash64(ascii_lower(F.col(text_col))) if cluster is None else cluster
    sized = stored(docs.select(F.col(id_col).cast("long").alias("id"), word_count(F.col(text_col)).alias("size"),
                               F.xxhash64(F.col(source_col)).alias("source"), same.cast("long").alias("cluster"))
                   .withColumn("spread", F.monotonically_increasing_id()), "document-sizes")
    groups = max(1, -(-sized.count() // group_size))
    whole = F.floor(F.col("size") / capacity)
    cut = sized.filter(F.col("size") >= capacity).withColumn("piece", F.explode(F.sequence(F.lit(1), whole)))
    # Bins of full pieces are numbered below zero, the others by group and place in it.
    full = cut.select("id", (F.col("piece") - 1).cast("int").alias("piece"),
                      ((F.col("piece") - 1) * capacity).alias("first_word"), F.lit(capacity).cast("long").alias("words"),
                      (-1 - F.monotonically_increasing_id()).alias("bin"), F.lit(0).alias("position"))
    rest = (sized.filter(F.col("size") % capacity > 0)
            .select("id", whole.cast("int").alias("piece"), (F.col("size") % capacity).alias("words"), "source", "cluster",
                    F.pmod(F.xxhash64("spread", "id"), F.lit(groups)).alias("group")))

    def place(table: pa.Table) -> pa.Table:
        t = table.sort_by([("words", "descending"), ("cluster", "ascending"), ("source", "ascending"),
                           ("id", "ascending")])
        number = lambda c: np.unique(t[c].to_numpy(), return_inverse=True)[1].tolist()
        bins = np.array(best_fit(t["words"].to_pylist(), number("cluster"), number("source"), capacity, per_source), "i8")
        order = np.argsort(bins, kind="stable")
        first = np.searchsorted(bins[order], bins[order])
        position = np.empty(len(bins), "i4")
        position[order] = np.arange(len(bins)) - first
        piece = t["piece"].to_numpy()
        return pa.table({"id": t["id"], "piece": t["piece"], "first_word": piece.astype("i8") * capacity,
                         "words": t["words"], "bin": (t["group"].to_numpy() << 32) + bins, "position": position})

    packed = rest.groupBy("group").applyInArrow(place, PLACES)
    empty = sized.filter("size = 0").select(
        "id", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("long").alias("bin"), F.lit(None).cast("int").alias("position"))
    return packed.unionByName(full).unionByName(empty)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
