"""Linking uploaded lists to the registry: source tags and official coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.states import canonical_state, state_key
from caremap.functions.text import lower_trim


def _name_state_key(name, state):
    return F.struct(lower_trim(name).alias("n"), state_key(canonical_state(state)).alias("s"))


def tag_from_upload(silver: DataFrame, upload: DataFrame, tag: str, name_col: str, state_col: str) -> DataFrame:
    """Cleaned rows with ``tag`` added to ``source_types`` when an uploaded row has the same name and state.

    Names match lower-cased and trimmed, states after canonical spelling.  The
    uploaded keys are reduced to distinct values before a left join, so a
    repeated list entry does not multiply rows; ``matched_upload`` says
    whether the tag applied.  A tag already listed is not repeated,
    and the items that were there stay as they are.
    """
    keys = (upload.select(_name_state_key(F.col(name_col), F.col(state_col)).alias("_k"))
            .filter(F.col("_k.n").isNotNull() & F.col("_k.s").isNotNull()).distinct()
            .withColumn("_hit", F.lit(True)))
    joined = silver.withColumn("_k", _name_state_key(F.col("name"), F.col("address_stateOrRegion"))).join(
        keys, "_k", "left")
    stored = F.col("source_types")
    listed = F.exists(F.split(stored, ","), lambda x: F.trim(x) == tag)
    tagged = (F.when(stored.isNull() | (F.trim(stored) == ""), F.lit(tag)).when(listed, stored)
              .otherwise(F.concat(stored, F.lit("," + tag))))
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[F.when(hit, tagged).otherwise(F.col(c)).alias(c) if c == "source_types" else F.col(c)
                           for c in silver.columns], hit.alias("matched_upload"))


def coverage_gap(silver: DataFrame, coverage: DataFrame, state_col: str, district_col: str,
                 count_col: str) -> DataFrame:
    """Registry facilities per district against an official count, both sides kept.

    Districts match on lower-cased, trimmed district names and canonical
    state keys.  ``gap`` is official minus registry; ``coverage_pct`` is the
    registry count as a percentage of the official one (1 place).
    """
    reg = (silver.filter(F.col("address_district").isNotNull() & F.col("state_canonical").isNotNull())
           .groupBy(state_key("state_canonical").alias("_s"), lower_trim("address_district").alias("_d"))
           .agg(F.count(F.lit(1)).alias("registry_count"), F.min("state_canonical").alias("_rs"),
                F.min("address_district").alias("_rd")))
    off = (coverage.select(state_key(canonical_state(F.col(state_col))).alias("_s"),
                           lower_trim(F.col(district_col)).alias("_d"), F.col(state_col).alias("_os"),
                           F.col(district_col).alias("_od"),
                           F.regexp_replace(F.col(count_col).cast("string"), ",", "").try_cast("bigint").alias("n"))
           .filter(F.col("_s").isNotNull() & F.col("_d").isNotNull())
           .groupBy("_s", "_d").agg(F.sum("n").alias("official_count"), F.min("_os").alias("_os"),
                                    F.min("_od").alias("_od")))
    j = reg.join(off, ["_s", "_d"], "full_outer")
    registry = F.coalesce(F.col("registry_count"), F.lit(0).cast("bigint"))
    return j.select(F.coalesce("_os", "_rs").alias("state"), F.coalesce("_od", "_rd").alias("district"),
                    registry.alias("registry_count"), "official_count",
                    (F.col("official_count") - registry).alias("gap"),
                    F.when(F.col("official_count") > 0, F.round(registry * 100.0 / F.col("official_count"), 1))
                    .alias("coverage_pct"))
