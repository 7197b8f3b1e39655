"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables folder) and returns a table, which is
written and read again as the next stage's documents.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.llm import lines, mixing, near_documents, packing, toxicity
from caremap.llm.common import stored
from caremap.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7; the scorer learns from the labelled documents of the folder."""
    model = toxicity.fit_on_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.score_column(model, F.col("text")) < 0.7)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones have."""
    cut = lines.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of each set of equal rows."""
    # Documents without an id get one from their content, above all usual ids, so that those with an id are kept first.
    own = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    keyed = docs.withColumn("_key", F.coalesce("doc_id", own))
    gone = near_documents.near_duplicates(keyed, id_col="_key").filter("not kept").select(F.col("id").alias("_id"))
    return keyed.join(gone, F.col("_key") == F.col("_id"), "left_anti").dropDuplicates().drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
