"""Evidence about facilities by area, from the country down to the postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremap.functions.trust import trust_weight_decimal
from caremap.operators.checks import six_digit_postcode
from caremap.operators.cleaning import city_key
from caremap.operators.gaps import confidence_label

LEVELS = ["state", "district", "city", "pincode"]
#: 2 to this power registers per sketch: a standard error of 0.8 %.
SKETCH_SIZE = 14


def area_evidence(silver: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Facilities, trust weight and variety of sources per state, district, city and postcode.

    A facility counts at a level if it has all areas down to it.  Facilities are
    first counted by area and list of sources, so all levels, and their distinct
    lists, come from one reduced table.
    """
    areas = {"state": F.col("state_canonical"), "city": city_key("address_city"), "pincode": six_digit_postcode()}
    rows = (silver.select(*[F.nullif(c, F.lit("")).alias(n) for n, c in areas.items()], "source_types",
                          trust_weight_decimal("source_types").alias("weight"))
            .join(postcodes.select("pincode", F.nullif("gp_district", F.lit("")).alias("district")), "pincode", "left"))
    counts = rows.groupBy(*LEVELS, "source_types").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    options = [F.when(F.concat(*LEVELS[:i + 1]).isNotNull(), F.struct(
        F.lit(level).alias("level"), *[(F.col(a) if a in LEVELS[:i + 1] else F.lit(None).cast("string")).alias(a) for a in LEVELS]))
        for i, level in enumerate(LEVELS)]
    by = ["level", *LEVELS]
    return (counts.select("source_types", "n", "w", F.explode(F.array_compact(F.array(*options))).alias("a"))
            .select("a.*", "source_types", "n", "w")
            .groupBy(*by, "source_types").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))
            .groupBy(*by).agg(F.sum("n").alias("facilities"), F.sum("w").cast("double").alias("trust_weight"),
                              F.count("source_types").alias("source_type_variants"))
            .withColumn("confidence", confidence_label(F.col("source_type_variants"))))


def source_summaries(registry: DataFrame, postcodes: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct source ids per district: state, district, sketch.

    Records whose postcode has no known place are summed up under NULLs.
    """
    places = postcodes.select("pincode", F.col("gp_state").alias("state"), F.col("gp_district").alias("district"))
    tag = F.explode_outer(F.split("source_ids", ",")).alias("tag")
    return (registry.select(six_digit_postcode().alias("pincode"), tag).join(places, "pincode", "left")
            .groupBy("state", "district").agg(F.hll_sketch_agg(F.nullif(F.trim("tag"), F.lit("")), F.lit(SKETCH_SIZE)).alias("sketch")))


def merged_summaries(summaries: DataFrame, by: list[str]) -> DataFrame:
    return summaries.groupBy(*by).agg(F.hll_union_agg("sketch").alias("sketch"))


def source_reach(summaries: DataFrame) -> DataFrame:
    """About how many distinct sources the country, each state and each district have."""
    none = F.lit(None).cast("string")
    levels = [("country", summaries.select(none.alias("state"), none.alias("district"), "sketch")),
              ("state", summaries.filter("state is not null").select("state", none.alias("district"), "sketch")),
              ("district", summaries.filter("state is not null and district is not null").select("state", "district", "sketch"))]
    rows = None
    for level, part in levels:
        part = part.withColumn("level", F.lit(level))
        rows = part if rows is None else rows.unionByName(part)
    return merged_summaries(rows, ["level", "state", "district"]).select(
        "level", "state", "district", F.hll_sketch_estimate("sketch").alias("sources"))
