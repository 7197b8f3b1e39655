"""How far the word frequencies of sources differ, from exact matrix products.

Every source of a language has a count of each of the language's terms.  Two
sources are compared through their joint table: how many terms occur c times in
the one and d times in the other, for all c and d.  With an indicator column
for each (source, count), all joint tables are the product of the transposed
indicator matrix with itself.  It is computed in blocks of terms, and each
block's tables are priced at once with the differences of the smoothed shares
that their counts stand for.

Terms with similar totals share few counts, so a block of them has few columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.llm.common import stored
from caremap.tables import read_table

#: Shares are whole numbers of this many parts; every count is raised by SMOOTHING.
PARTS, SMOOTHING = 10**9, 5
#: Lower-cases A-Z, keeps a-z and all bytes of other characters, and blanks the rest.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
COUNTS = "lang string, source string, term string, count long, docs long"


def term_counts(docs: DataFrame, held: int = 400_000) -> DataFrame:
    """Occurrences and documents of each term in each source: lang, source, term, count, docs.

    A term is a run of letters A-Z, lower-cased, and non-ASCII characters.  Every
    (lang, source) also has a row with a NULL term.  A task keeps at most about
    ``held`` terms, besides those of one batch, before it passes on what it has.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def flushed() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, docs_with) in groups.items():
                terms = [None, *n]
                size = len(terms)
                yield pa.record_batch(
                    [pa.array([lang] * size), pa.array([source] * size), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array([0, *n.values()], pa.int64()), pa.array([0, *map(docs_with.__getitem__, n)], pa.int64())],
                    names=["lang", "source", "term", "count", "docs"])
            groups.clear()

        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
                n, docs_with = groups.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_py().translate(LETTERS).split()
                n.update(terms)
                docs_with.update(set(terms))
            if sum(len(n) for n, _ in groups.values()) > held:
                yield from flushed()
        yield from flushed()

    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (rows.mapInArrow(count, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def share(count: str, total: str, terms: str) -> Column:
    """Smoothed share of a count in whole parts, from 1; exact for counts below 10^18."""
    raised, whole = (f"cast({x} as decimal(18,0))" for x in (f"{count} + {SMOOTHING}", f"{total} + {SMOOTHING} * {terms}"))
    return F.expr(f"1 + (cast({PARTS} as decimal(10,0)) * {raised}) div {whole}")


def indicators(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For terms by sources, the indicator matrix of each source's distinct counts, and each column's source and count."""
    found = [np.unique(column, return_inverse=True) for column in counts.T]
    hot = np.hstack([place[:, None] == np.arange(len(levels)) for levels, place in found]).astype("f4")
    return hot, np.repeat(np.arange(len(found)), [len(levels) for levels, _ in found]), np.concatenate([x for x, _ in found])


def add_differences(sums: np.ndarray, counts: np.ndarray, wholes: np.ndarray, columns: int = 512) -> None:
    """Add to ``sums`` how far each pair of sources differs over some terms.

    ``counts`` has a row per term and a column per source, ``wholes`` each
    source's smoothed total.  Terms are halved until their indicator matrix has
    at most about ``columns`` columns; many sources are taken some at a time.
    """
    if len(counts) > 16 and sum(len(np.unique(c)) for c in counts.T) > max(columns, 2 * counts.shape[1]):
        half = len(counts) // 2
        add_differences(sums, counts[:half], wholes, columns)
        add_differences(sums, counts[half:], wholes, columns)
        return
    tiles = []
    for at in range(0, counts.shape[1], columns):
        hot, source, level = indicators(counts[:, at:at + columns])
        price = [1 + PARTS * (int(c) + SMOOTHING) // int(wholes[at + g]) for g, c in zip(source, level, strict=True)]
        tiles.append((at, hot, np.flatnonzero(np.diff(source, prepend=-1)), np.array(price, "i8")))
    for i, (row, hot, starts, price) in enumerate(tiles):
        for column, other, other_starts, other_price in tiles[i:]:
            joint = (hot.T @ other).astype("i8")  # exact, since a block has far fewer than 2^24 terms
            cost = joint * np.abs(price[:, None] - other_price)
            cost = np.add.reduceat(np.add.reduceat(cost, starts, 0), other_starts, 1)
            sums[row:row + len(starts), column:column + len(other_starts)] += cost
            if column > row:
                sums[column:column + len(other_starts), row:row + len(starts)] += cost.T


def source_differences(terms: DataFrame) -> DataFrame:
    """Summed differences of all pairs of sources of a language: lang, source, item (the other source), value.

    ``terms`` has lang, term, total, counts (source and count, where it occurs),
    sources (source and its total, all of the language, in order) and kept (the
    language's number of terms).  A row with a NULL term only names the
    language.  A task holds one number per pair of a language's sources.
    """
    rows = terms.sortWithinPartitions("lang", "total")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, names, wholes, sums = None, None, None, None

        def finished() -> Iterator[pa.RecordBatch]:
            for g, name in enumerate(names.to_pylist() if names is not None else []):
                others = np.arange(len(names)) != g
                n = int(others.sum())
                yield pa.record_batch([pa.array([lang] * n, pa.string()), pa.array([name] * n, pa.string()),
                                       names.filter(pa.array(others)), pa.array(sums[g][others])],
                                      names=["lang", "source", "item", "value"])

        for batch in batches:
            langs = batch["lang"].to_pylist()
            bounds = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for start, end in zip(bounds, bounds[1:], strict=False):
                if langs[start] != lang:
                    yield from finished()
                    lang, known = langs[start], batch["sources"][start].values
                    names = known.field("source")
                    wholes = known.field("total").to_numpy() + SMOOTHING * batch["kept"][start].as_py()
                    sums = np.zeros((len(names), len(names)), "i8")
                step = max(1, (1 << 22) // len(names))
                for at in range(start, end, step):
                    part = batch.slice(at, min(step, end - at))
                    part = part.filter(part["term"].is_valid())
                    entries, lengths = part["counts"].flatten(), pc.list_value_length(part["counts"]).to_numpy()
                    counts = np.zeros((len(part), len(names)), "i8")
                    place = pc.index_in(entries.field("source"), value_set=names).to_numpy()
                    counts[np.repeat(np.arange(len(part)), lengths), place] = entries.field("count").to_numpy()
                    if len(part):
                        add_differences(sums, counts, wholes)
        yield from finished()

    return (rows.select("lang", "term", "counts", "sources", "kept")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    ``docs`` has text, lang and source, where NULL counts as ''.  A language
    keeps the terms that at least ``least_docs`` of its documents have.  Returns
    lang, source, part, item, value and rank:

    - part ``pair``: every other source of the language and the summed difference of both sources' shares
    - part ``term``: the ``top_terms`` terms that the source uses more than its language does, by the difference of shares

    Shares are smoothed and count in parts of 10^9.  Ties go to the item that is
    first in byte order.  Documents that occur repeatedly count each time; an
    empty table gives an empty result.
    """
    terms = stored(term_counts(docs).groupBy("lang", "term")
                   .agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"),
                        F.collect_list(F.struct("source", "count")).alias("counts"))
                   .filter((F.col("docs") >= least_docs) | F.col("term").isNull()), "divergence-terms")
    of_source = (terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source")
                 .agg(F.sum("c.count").alias("total")))
    of_lang = terms.groupBy("lang").agg(F.count("term").alias("kept"), F.sum("total").alias("lang_total"))
    # Written, so that Spark knows how small it is when it chooses the joins.
    sources = stored(of_source.join(of_lang, "lang"), "divergence-sources")
    langs = sources.groupBy("lang", "kept").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    pairs = source_differences(terms.join(stored(langs, "divergence-languages"), "lang"))
    used = (terms.filter("term is not null").select("lang", "term", F.col("total").alias("term_total"), F.inline("counts"))
            .join(sources, ["lang", "source"])
            .select("lang", "source", F.col("term").alias("item"),
                    (share("count", "total", "kept") - share("term_total", "lang_total", "kept")).alias("value")).filter("value > 0"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .unionByName(used.withColumns({"part": F.lit("term"), "rank": rank}).filter(F.col("rank") <= top_terms).select(columns)))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of all documents, by terms that 30 documents of the language have."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
