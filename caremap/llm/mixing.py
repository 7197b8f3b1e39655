"""Mixing sources to target weights by capped water-filling.

Every source asks for a share of the mix in proportion to its weight, but no
document may be repeated more than ``max_epochs`` times.  Sources that would
need more are clamped there and what they leave is shared among the others,
again by weight, until no source is above its clamp.

A source's target is then met by whole repetitions of all its documents plus
one fractional repetition: the documents in a seeded random order, up to the
words that are still missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap.llm.common import stored, word_count
from caremap.tables import read_table

#: Seeded slices of a source, so that no task has to order a whole source.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: source, source_size.  Sources take the
    ``weights`` in turn, in code-point order with NULL last.  The mix holds
    ``share`` times all sizes.  The windows run over one row per source, never
    over documents.

    The water level is the greatest of the levels found when the sources that
    reach their clamp first are taken out one after another; a source gets its
    weight times the level, or its clamp if that is less.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    asked = (sizes.withColumn("weight", F.get(cycle, turn % len(weights)))
             .withColumn("clamp", F.col("source_size") * F.lit(float(max_epochs))))
    everything = Window.partitionBy(F.lit(1))
    first_full = Window.orderBy(F.col("clamp") / F.col("weight"), F.col("source").asc_nulls_last())
    clamped = F.coalesce(F.sum("clamp").over(first_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    return (asked.withColumns({"wanted": wanted, "clamped": clamped, "weight_left": weight_left})
            .withColumn("level", F.max((F.col("wanted") - F.col("clamped")) / F.col("weight_left")).over(everything))
            .select("source", "source_size", F.least("clamp", F.col("level") * F.col("weight")).alias("target")))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             seed: int = 7, cut_documents: bool = True, carried: tuple[str, ...] = (), **shares) -> DataFrame:
    """How many words the mix takes of each row of ``docs``.

    Returns id, size, source_size, target (its source's) and taken, and the
    ``carried`` columns of ``docs`` in a struct ``row`` if there are any.  With
    ``cut_documents`` one document per source may be taken in part, so that
    every source meets its target to the word; without it that document is
    taken whole if at least half of it fits.  The same rows and seed give the
    same plan.

    NULL or empty texts have size 0 and take nothing; NULL sources form a
    source of their own; rows that occur repeatedly count each time; an empty
    table gives an empty plan.
    """
    row = [F.struct(*[docs[c] for c in carried]).alias("row")] if carried else []
    sized = stored(docs.select(*row, F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"))
                   .withColumn("draw", F.xxhash64(F.lit(seed), "id", "size"))
                   .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")), "mix-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(F.col("source").alias("s"), F.col("slice").alias("l"),
                            F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), **shares)
    small = offsets.join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    within = Window.partitionBy("source", "slice").orderBy("draw", "id", "size")
    ranked = sized.withColumn("run", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    rows = ranked.join(small, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    start = F.col("slice_start") + F.coalesce(F.col("run"), F.lit(0))
    missing = F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long") - start
    part: Column = F.greatest(F.lit(0), F.least(missing, F.col("size")))
    if not cut_documents:
        part = F.when(part * 2 >= F.col("size"), F.col("size")).otherwise(F.lit(0))
    return (rows.withColumn("whole", whole)
            .select(*["row"][:len(row)], "id", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    seed: int = 7, **shares) -> DataFrame:
    """The mix itself: ``docs`` with each row repeated as often as the plan takes it.

    Documents are taken whole, and those without words once.  Rows without an
    id and rows that occur repeatedly are taken like any other.
    """
    plan = mix_plan(docs, id_col, source_col, text_col, seed, cut_documents=False, carried=tuple(docs.columns), **shares)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("taken") / F.col("size")).cast("int")
    return (plan.withColumn("copies", copies).filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, with sources weighing 3, 1, 2 in turn."""
    plan = mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.withColumnRenamed("id", "doc_id")
