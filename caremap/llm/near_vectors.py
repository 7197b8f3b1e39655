"""Near-duplicate embeddings through an inverted multi-index.

Each half of a unit vector has a codebook of its own; the pairs of their
entries form a grid of cells, and every vector is filed in the cell of its
nearest entries.  To find what is close to a vector, its cells are visited in
the order of their distance (the multi-sequence order) as long as they may
hold a neighbour.  How far to go is calibrated: vectors are moved to exactly
the similarity wanted, and the margin is chosen so that the target recall of
them is found.  What lies in a visited cell is verified with exact cosines.

Cells are cut into blocks of bounded size, compared by matrix products.  Only
counts and the components within two blocks leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.llm.components import components
from caremap.llm.top_vectors import matrix, usable
from caremap.tables import read_table

BLOCK = 1024


def codebook(points: np.ndarray, entries: int, rounds: int = 12) -> np.ndarray:
    """k-means centres, started from points drawn with a fixed seed."""
    centres = points[np.random.default_rng(3).permutation(len(points))[:entries]].copy()
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = points[nearest == i].mean(0)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).clip(0)


class MultiIndex:
    """Codebooks of both halves, and the margin within which cells are visited."""

    def __init__(self, sample: np.ndarray, entries: int, similarity: float, recall: float):
        self.cut = max(1, sample.shape[1] // 2)
        self.books = [codebook(h, min(entries, len(h))) for h in self.halves(sample)]
        draw = np.random.default_rng(4)
        moved = draw.normal(size=sample.shape)
        moved -= (moved * sample).sum(1, keepdims=True) * sample
        moved /= np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)
        moved = similarity * sample + np.sqrt(1 - similarity**2) * moved
        home = self.home(moved)
        self.margin = float(np.quantile(self.excess(sample, home), recall)) + 1e-9

    def halves(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return v[:, :self.cut], v[:, self.cut:]

    def apart(self, v: np.ndarray) -> list[np.ndarray]:
        """For each half how much farther than the nearest entry each entry is."""
        found = [distances(h, b) for h, b in zip(self.halves(v), self.books, strict=True)]
        return [d - d.min(1, keepdims=True) for d in found]

    def home(self, v: np.ndarray) -> np.ndarray:
        first, second = (d.argmin(1) for d in self.apart(v))
        return first * len(self.books[1]) + second

    def excess(self, v: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """How much farther than its own cell the given cell of each vector is."""
        first, second = self.apart(v)
        row = np.arange(len(v))
        return first[row, cell // len(self.books[1])] + second[row, cell % len(self.books[1])]

    def visited(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of every visit: all cells up to the margin, which is where their ordered traversal stops."""
        first, second = self.apart(v)
        rows, cells = [], []
        for i, (a, b) in enumerate(zip(first, second, strict=True)):
            x, y = np.argsort(a, kind="stable"), np.sort(b)
            order = np.argsort(b, kind="stable")
            for j in x:
                if a[j] > self.margin:
                    break
                near = order[:np.searchsorted(y, self.margin - a[j], side="right")]
                cells.append(j * len(self.books[1]) + near)
                rows.append(np.full(len(near), i))
        return np.concatenate(rows), np.concatenate(cells)


def tied(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie every vector of two blocks to the smallest id it reaches within them."""
    row, column = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    inner, a, b = linked[np.ix_(row, column)], left[row].copy(), right[column].copy()
    top = np.iinfo("i8").max
    while len(row):
        new_a = np.minimum(a, np.where(inner, b, top).min(1))
        new_b = np.minimum(b, np.where(inner, new_a[:, None], top).min(0))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    return np.concatenate([left[row], right[column]]), np.concatenate([a, b])


def near_vectors(vectors: DataFrame, similarity: float = 0.95, recall: float = 0.99, sample_size: int = 10_000,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id, n_links, component_id and kept of every row.

    Vectors are linked if their cosine is at least ``similarity``.  The index
    is fitted on at most ``sample_size`` vectors, drawn by a hash of their id,
    and holds all.  Vectors that are NULL, zero or hold NULL or non-finite
    components link with nothing.  Ids must be unique, vectors equally long;
    an empty table gives an empty result.
    """
    every = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    good = every.filter(usable("v")).filter(F.exists("v", lambda x: x != 0))
    alone = every.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                         F.lit(True).alias("kept"))
    drawn = good.orderBy(F.xxhash64("id"), "id").limit(sample_size).select("v").collect()
    if not drawn:
        return alone
    total = good.count()
    index = MultiIndex(unit(np.array([r.v for r in drawn], "f8")), int(np.clip(total**0.25, 2, 1024)), similarity,
                       recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([batch["id"], batch["v"], pa.array(index.home(unit(matrix(batch["v"]))))],
                                      names=["id", "v", "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                rows, cells = index.visited(unit(matrix(part["v"])))
                yield pa.record_batch([part["id"].take(pa.array(rows)), part["v"].take(pa.array(rows)),
                                       pa.array(cells.astype("i8"))], names=["id", "v", "cell"])

    filed = stored(good.mapInArrow(file, "id long, v array<double>, cell long"), "filed-vectors")
    visits = filed.select("id", "v").mapInArrow(visit, "id long, v array<double>, cell long")
    blocks = (filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    # Every visitor's block meets every block of the cell's own vectors.
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    homes = (filed.join(blocks, "cell").withColumn("block", mine).withColumn("section", other))
    guests = (visits.join(blocks, "cell").withColumn("section", mine).withColumn("block", other))
    columns = ["cell", "block", "section", "id", "v"]

    def compare(x: pa.Table, y: pa.Table) -> pa.Table:
        names = ["id", "other", "links"]
        nothing = pa.table([pa.array([], pa.int64())] * 3, names=names)
        if not x.num_rows or not y.num_rows:
            return nothing
        ids, homes_ids = x["id"].to_numpy(), y["id"].to_numpy()
        homes_v = unit(matrix(y["v"].combine_chunks()))
        out = []
        for at in range(0, len(ids), BLOCK):
            own, v = ids[at:at + BLOCK], unit(matrix(x["v"].slice(at, BLOCK).combine_chunks()))
            linked = (v @ homes_v.T >= similarity) & (own[:, None] != homes_ids)
            if not linked.any():
                continue
            out.append((own, own, linked.sum(1)))
            # A pair is met again where the other vector is the visitor, unless that one stops earlier.
            rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            back = index.apart(homes_v[columns])
            cells = index.home(v[rows])
            width = len(index.books[1])
            returned = back[0][:, cells // width] + back[1][:, cells % width] <= index.margin
            out.append((homes_ids[columns], homes_ids[columns],
                        (linked[np.ix_(rows, columns)] & ~returned.T).sum(0)))
            a, b = tied(linked, own, homes_ids)
            out.append((a, b, np.zeros(len(a), "i8")))
        if not out:
            return nothing
        return pa.table([np.concatenate(c).astype("i8") for c in zip(*out, strict=True)], names=names)

    key = ["cell", "block", "section"]
    met = stored(guests.select(columns).groupBy(*key).cogroup(homes.select(columns).groupBy(*key))
                 .applyInArrow(compare, "id long, other long, links long").filter("links > 0 or id != other"),
                 "vector-links")
    counts = met.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "_id")
    labels = components(met.select(F.col("id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "id")
    return (every.select("id").join(counts, F.col("id") == F.col("_id"), "left")
            .join(labels, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; first by their largest component, so that no size overflows."""
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate components of all embeddings."""
    return near_vectors(read_table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")
