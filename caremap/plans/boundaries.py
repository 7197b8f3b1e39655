"""Jobs over the state boundaries of the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.functions.states import canonical_state
from caremap.functions.text import clean_text
from caremap.operators import gaps
from caremap.operators.boundaries import boundaries_of_points
from caremap.operators.cleaning import valid_point
from caremap.plans.gaps import state_gaps_from_context
from caremap.tables import BOUNDARIES, REGISTRY, read_table


def boundary_state_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which states each facility's point lies in, and whether its record names one of them.

    ``result`` is 'outside' (of all boundaries), 'unstated', 'agrees' or
    'differs'.  State names are compared by canonical spelling, ignoring case
    and punctuation.
    """
    latitude, longitude = valid_point("latitude", "longitude")
    records = (read_table(spark, tables_dir, REGISTRY)
               .select("facility_id", "unique_id", latitude.alias("latitude"), longitude.alias("longitude"),
                       canonical_state(clean_text("address_stateOrRegion")).alias("state_canonical"))
               .filter("latitude is not null"))
    found = boundaries_of_points(records, read_table(spark, tables_dir, BOUNDARIES))
    own = gaps.boundary_key("state_canonical")
    same = F.exists("names", lambda n: gaps.boundary_key(canonical_state(n)) == own) & (own != "")
    result = (F.when(F.size("names") == 0, "outside").when(F.col("state_canonical").isNull(), "unstated")
              .when(same, "agrees").otherwise("differs"))
    return found.withColumn("result", result).withColumnRenamed("names", "boundary_states")


def state_boundary_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state boundary with the row of its state in the gap view; 'no data' where there is none."""
    return gaps.join_boundaries(read_table(spark, tables_dir, BOUNDARIES), state_gaps_from_context(spark, tables_dir))
