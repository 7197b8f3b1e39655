"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles.  Minima of many hash
functions estimate how alike two sets are.  Runs of minima (bands) propose
candidates; of each minimum only the lowest ``BITS`` bits are kept and packed
into a signature, whose equal positions, corrected for chance agreement, give
a cheap estimate that sorts out poor candidates.  What is left is confirmed on
the full sets.

Documents with equal sets are one node, so copies cost nothing further.  A
band's group may still be large.  Its members are first compared with one
pivot of the group only, then with several; members that end up in one component need no further
comparison with each other.  After these rounds, the pairs
that lie in different components are all compared, so no link between
components is lost, and no group is ever expanded into all its pairs.  This
comparison also counts the bits in which the parities of two sets differ: each
takes a shingle that only one set has, so too many of them rule a pair out.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.llm.components import components
from caremap.tables import read_table

#: Minima in a band, and the chance to miss a pair right at the threshold that sets how many bands there are.
ROWS, MISS = 5, 1e-5
#: Bits kept of each minimum; 16 minima share a word of the signature.
BITS = 4
#: Bits of a set's parities, a multiple of 64.
PARITIES = 1024


def bands_for(similarity: float) -> int:
    """Bands needed so that a pair of this similarity shares none with a chance below ``MISS``."""
    return math.ceil(math.log(MISS) / math.log(1 - similarity ** ROWS))


class ShingleHasher:
    """64-bit hashes of the distinct word shingles of a text, in ascending order."""

    def __init__(self, words: int, remembered: int = 300_000):
        self.words, self.remembered = words, remembered
        self.known: dict[bytes, int] = {}
        odd = np.random.default_rng(words).integers(0, 2**63, words, dtype="u8")
        self.factors = odd * np.uint64(2) + np.uint64(1)

    @staticmethod
    def mixed(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))

    def __call__(self, text: str | None) -> np.ndarray:
        # bytes.lower() and bytes.split() know ASCII letters and the six ASCII spaces only, as wanted
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            return np.empty(0, "u8")
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
        k = min(self.words, len(words))
        n = len(words) - k + 1
        found = hashes[:n] * self.factors[0]
        for i in range(1, k):
            found = self.mixed(found) + hashes[i:i + n] * self.factors[i]
        return np.unique(self.mixed(found))


@functools.lru_cache(maxsize=2)
def shingle_hasher(words: int) -> ShingleHasher:
    """One hasher per Python worker, which serves many tasks."""
    return ShingleHasher(words)


class MinHasher:
    """Minima of ``count`` hash functions over a set of 64-bit hashes."""

    def __init__(self, count: int):
        draw = np.random.default_rng(count)
        self.factors = (draw.integers(0, 2**31, count, dtype="u4") * np.uint32(2) + np.uint32(1))[:, None]
        self.shifts = draw.integers(0, 2**32, count, dtype="u4")[:, None]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        values = (hashes >> np.uint64(32)).astype("u4")
        lowest = np.full(len(self.factors), 2**32 - 1, "u4")
        for i in range(0, len(values), 256):
            np.minimum(lowest, (self.factors * values[i:i + 256] + self.shifts).min(axis=1), out=lowest)
        return lowest


def packed_bits(minima: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, 16 to a signed 64-bit word."""
    low = np.zeros(-(-len(minima) // 16) * 16, "u8")
    low[:len(minima)] = minima & np.uint32(2**BITS - 1)
    return (low.reshape(-1, 16) << (np.arange(16, dtype="u8") * np.uint64(BITS))).sum(axis=1, dtype="u8").view("i8")


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` classes of hashes one bit: whether the set has an odd number of them."""
    odd = np.bincount((hashes & np.uint64(PARITIES - 1)).astype("i8"), minlength=PARITIES) & 1
    return np.packbits(odd.astype("u1")).view("i8")


def document_sets(docs: DataFrame, words: int, similarity: float, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, n_shingles, set_id (fingerprint of the set), bands and signature."""
    count = bands_for(similarity)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, minima = shingle_hasher(words), MinHasher(count * ROWS)
        for batch in batches:
            ids, sizes, sets, bands, signatures = [], [], [], [], []
            for doc, text in zip(batch["id"], batch["text"], strict=True):
                found = shingles(text.as_py())
                ids.append(doc.as_py())
                sizes.append(len(found))
                if len(found):
                    lowest = minima(found)
                    sets.append(xxhash.xxh3_128_digest(found))
                    runs = lowest.reshape(count, ROWS)
                    bands.append(np.array([xxhash.xxh3_64_intdigest(r, seed=i) for i, r in enumerate(runs)],
                                          "u8").view("i8"))
                    signatures.append(packed_bits(lowest))
                else:
                    sets.append(None), bands.append(None), signatures.append(None)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.list_(pa.int64()))],
                                  names=["id", "n_shingles", "set_id", "bands", "signature"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(sketch, "id long, n_shingles long, set_id binary, bands array<long>, signature array<long>"))


def estimated_similarity(words: int, minima: int) -> str:
    """SQL for the similarity that signatures ``s`` and ``t`` suggest, corrected for chance agreement.

    A position differs if any of its bits does: fold the bits of each
    position's difference onto its lowest bit and count those.
    """
    ones = int("1" * 16, 16)
    counts = []
    for i in range(words):
        x = f"(s[{i}] ^ t[{i}])"
        folded = " | ".join(f"shiftrightunsigned({x}, {b})" if b else x for b in range(BITS))
        counts.append(f"bit_count(({folded}) & {ones}L)")
    equal = f"(1 - ({' + '.join(counts)}) / {minima}D)"
    chance = 2.0 ** -BITS
    return f"(({equal} - {chance}) / {1 - chance})"


def full_sets(docs: DataFrame, wanted: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """node, shingles and parities of the documents whose id is a ``node`` of ``wanted``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = shingle_hasher(words)
        for batch in batches:
            found = [shingles(x.as_py()) for x in batch["text"]]
            lists = [pa.array(x, pa.list_(pa.int64()))
                     for x in ([x.view("i8") for x in found], [parities(x) for x in found])]
            yield pa.record_batch([batch["id"], *lists], names=["node", "shingles", "parities"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (texts.join(wanted.hint("merge"), F.col("id") == F.col("node"), "left_semi")
            .mapInArrow(sets, "node long, shingles array<long>, parities array<long>"))


def parities_allow(similarity: float) -> str:
    """SQL: sets of ``n`` and ``m`` shingles with parities ``u`` and ``v`` may be similar enough; never wrongly false."""
    unlike = " + ".join(f"bit_count(u[{i}] ^ v[{i}])" for i in range(PARITIES // 64))
    percent = round(similarity * 100)
    return f"({unlike}) * {100 + percent} <= (n + m) * {100 - percent}"


def similar_sets(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose full shingle sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    union = F.size("x") + F.size("y") - common
    return (pairs.join(one, "a").join(two, "b")
            .filter(common * 100 >= union * round(similarity * 100)).select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text", pivot_rounds: int = 2) -> DataFrame:
    """Component of every document under links of at least ``similarity`` (given to two decimals).

    Returns id, n_shingles, component_id (smallest id reachable) and kept
    (whether it is the component's smallest).  A text shorter than ``words``
    words is one shingle; NULL, empty and blank texts have no shingles and link
    with nothing; repeated texts share a component; ids must be unique; an
    empty table gives an empty result.
    """
    minima = bands_for(similarity) * ROWS
    sketches = stored(document_sets(docs, words, similarity, id_col, text_col), "document-sketches")
    classes = sketches.filter("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("node"))
    nodes = (sketches.join(classes, (F.col("id") == F.col("node")) & (sketches["set_id"] == classes["set_id"]))
             .select("node", "n_shingles", "bands", "signature"))
    placed = nodes.select("node", "n_shingles", "signature", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").select("band")
    groups = stored(placed.join(shared, "band"), "band-groups")

    sets = stored(full_sets(docs, groups.select("node").distinct(), words, id_col, text_col), "shingle-sets")

    # The estimate may fall short by four standard errors of a pair right at the threshold.
    slack = 4 * math.sqrt(similarity * (1 - similarity) / minima)
    close = F.expr(f"{estimated_similarity(-(-minima // 16), minima)} >= {similarity - slack}")
    sizes = F.least("n", "m") * 100 >= F.greatest("n", "m") * round(similarity * 100)
    member = groups.select("band", F.col("node").alias("p"), F.col("n_shingles").alias("n"),
                           F.col("signature").alias("s"))
    labels, links = None, None
    for turn in range(pivot_rounds + 1):
        if labels is None:
            here = member.withColumn("c", F.col("p"))
        else:
            here = (member.join(labels.select(F.col("node").alias("_n"), F.col("component").alias("_c")),
                                F.col("p") == F.col("_n"), "left")
                    .withColumn("c", F.coalesce("_c", "p")).drop("_n", "_c"))
            split = here.groupBy("band").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo < hi")
            here = here.join(split.select("band"), "band")
        if turn < pivot_rounds:
            # One pivot at first; the groups that this leaves split get several.
            pivots = [F.min_by(F.struct("p", "n", "s", "c"), F.xxhash64(F.lit(turn), F.lit(i), "band", "p"))
                      for i in range(1 + 7 * turn)]
            other = here.groupBy("band").agg(F.array(*pivots).alias("o")).select("band", F.explode("o").alias("o"))
            candidates = here.join(other, "band").select("*", F.col("o.p").alias("q"), F.col("o.n").alias("m"),
                                                         F.col("o.s").alias("t"), F.col("o.c").alias("d"))
            candidates = candidates.filter((F.col("c") != F.col("d")) & sizes & close)
        else:
            # The largest component of a group needs no comparison within itself: it is only met by the others.
            here = stored(here.join(sets.select(F.col("node").alias("p"), F.col("parities").alias("u")), "p"),
                          "split-groups")
            count = here.groupBy("band", "c").agg(F.count(F.lit(1)).alias("k"))
            main = count.groupBy("band").agg(F.max_by("c", F.struct("k", "c")).alias("main"))
            few = here.join(main, "band").filter("c != main").drop("main")
            theirs = here.select("band", F.col("p").alias("q"), F.col("n").alias("m"), F.col("s").alias("t"),
                                 F.col("c").alias("d"), F.col("u").alias("v"))
            candidates = few.join(theirs, (few["band"] == theirs["band"]) & (F.col("c") != F.col("d")) & sizes
                                  & F.expr(parities_allow(similarity)) & close)
        pairs = stored(candidates.select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct(),
                       "candidate-pairs")
        found = stored(similar_sets(pairs, sets, similarity), "document-links")
        links = found if links is None else links.unionByName(found)
        labels = components(links)
    reached = classes.join(labels.withColumnRenamed("node", "_n"), F.col("node") == F.col("_n"), "left").select(
        F.col("set_id").alias("_set"), F.coalesce("component", "node").alias("_component"))
    component = F.coalesce("_component", "id")
    return (sketches.select("id", "n_shingles", "set_id").join(reached, F.col("set_id") == F.col("_set"), "left")
            .select("id", "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, similarity of 0.85 or more."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=3, similarity=0.85)
    return found.withColumnRenamed("id", "doc_id")
