"""Exact top-k search by inner product as a Voronoi join.

Pivots divide the vectors into groups.  From a group's pivot, radius and size
follow bounds for the inner products with a query.  A group whose upper bound
lies below what other groups are sure to offer is skipped, so queries are sent
only to groups that can hold one of their best.  Groups are cut into blocks of
bounded size, each solved by one matrix product; the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.tables import read_table

BLOCK = 4096


def matrix(column: pa.Array | pd.Series) -> np.ndarray:
    """Rows of a list column as a matrix of doubles."""
    rows = column.to_pylist() if isinstance(column, pa.Array) else list(column)
    return np.array(rows, "f8").reshape(len(rows), -1)


def usable(vector: str):
    """Whether a vector is there and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers, exact; beyond 64 bits they stay at the limit."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2**53:
        return (a @ b.T).astype("i8")
    whole = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -2**63, 2**63 - 1).astype("i8")


def best_of_block(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each row of scores the places of its k best, ties to smaller ids, without the query itself."""
    out = []
    for row, query in zip(scores, own, strict=True):
        places = np.flatnonzero(ids != query)
        if len(places) > k:
            least = np.partition(row[places], len(places) - k)[len(places) - k]
            places = places[row[places] >= least]
        out.append(places[np.lexsort((ids[places], -row[places]))][:k])
    return out


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, pivots: int = 64,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank, vec_id and score of the k best vectors for each query.

    Components are first turned into ``floor(scale * x)``; scores are exact
    whole numbers, ties go to the smaller id, and a row is no answer to a query
    with its id.  Vectors that are NULL or hold NULL or non-finite components
    take no part.  All vectors need the same length; fewer than k candidates
    give fewer rows; empty tables give an empty result.
    """
    def whole(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        # floor() would return a long and stop at its range: rounding down a double keeps every size
        down = F.transform("v", lambda x: x * scale - F.pmod(x * scale, F.lit(1.0)))
        return rows.filter(usable("v")).withColumn("v", down)

    rows, asked = whole(vectors), whole(queries)
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").collect()
    if not drawn:
        return asked.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                            F.lit(0).cast("long").alias("score")).filter("false")
    centres = np.array([r.v for r in drawn], "f8")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                v = matrix(batch["v"])
                apart = ((v**2).sum(1)[:, None] - 2 * v @ centres.T + (centres**2).sum(1)).clip(0)
                near = apart.argmin(1)
                far = np.linalg.norm(v - centres[near], axis=1)
                yield pa.record_batch([batch["id"], batch["v"], pa.array(near.astype("i4")), pa.array(far)],
                                      names=["id", "v", "cell", "far"])

    placed = stored(rows.mapInArrow(place, "id long, v array<double>, cell int, far double"), "vector-cells")
    cells = placed.groupBy("cell").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    number, radius, size = (np.array(x) for x in zip(*[(c.cell, c.radius, c.n) for c in cells], strict=True))
    blocks = -(-size // BLOCK)
    sections = max(1, -(-asked.count() // BLOCK))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            q = matrix(batch["v"])
            middle = q @ centres[number].T
            reach = np.linalg.norm(q, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
            sure = np.argsort(-(middle - reach), axis=1)
            enough = (np.cumsum(size[sure], axis=1) <= k).sum(1).clip(max=len(size) - 1)
            least = np.take_along_axis(middle - reach, sure, 1)[np.arange(len(q)), enough]
            if size.sum() <= k:
                least[:] = -np.inf
            who, where = np.nonzero(middle + reach >= least[:, None])
            again = np.repeat(np.arange(len(who)), blocks[where])
            block = np.arange(len(again)) - np.repeat(np.cumsum(blocks[where]) - blocks[where], blocks[where])
            rows = pa.array(who[again])
            yield pa.record_batch([batch["id"].take(rows), batch["v"].take(rows),
                                   pa.array(number[where][again].astype("i4")), pa.array(block.astype("i4"))],
                                  names=["id", "v", "cell", "block"])

    def spread(n):
        return F.pmod(F.xxhash64("id"), n).cast("int")

    count = F.create_map(*[F.lit(int(x)) for pair in zip(number, blocks, strict=True) for x in pair])
    data = (placed.withColumn("block", spread(count[F.col("cell")]))
            .withColumn("section", F.explode(F.sequence(F.lit(0), F.lit(sections - 1))))
            .select("cell", "block", "section", "id", "v"))
    sent = (asked.mapInArrow(visit, "id long, v array<double>, cell int, block int")
            .withColumn("section", spread(F.lit(sections))).select("cell", "block", "section", "id", "v"))

    def solve(q: pa.Table, x: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not q.num_rows or not x.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        own, ids = q["id"].to_numpy(), x["id"].to_numpy()
        scores = exact_products(matrix(q["v"].combine_chunks()), matrix(x["v"].combine_chunks()))
        best = best_of_block(scores, ids, own, k)
        who = np.repeat(np.arange(len(own)), [len(b) for b in best])
        where = np.concatenate(best).astype("i8")
        return pa.table([own[who], ids[where], scores[who, where]], names=names)

    key = ["cell", "block", "section"]
    found = (sent.groupBy(*key).cogroup(data.groupBy(*key))
             .applyInArrow(solve, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
