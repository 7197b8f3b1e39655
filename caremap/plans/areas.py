"""Jobs on how well each area's facilities are evidenced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap.operators import areas as ops
from caremap.plans import cleaning
from caremap.session import new_workspace
from caremap.streaming import parts
from caremap.tables import REGISTRY, read_table


def area_evidence_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust-weighted facility evidence by state, district, city and postcode, to tell care gaps from poor data."""
    return ops.area_evidence(cleaning.cleaned_registry(spark, tables_dir), cleaning.postcode_attributes(spark, tables_dir))


def add_sources(registry: DataFrame, postcodes: DataFrame, root: str) -> None:
    """Take a delivery of registry records into the stored summaries under ``root``; earlier records aren't read."""
    published = parts.published(registry.sparkSession, root)
    parts.merge_into_state(root, published[-1] + 1 if published else 0, ops.source_summaries(registry, postcodes),
                           ["state", "district"], ops.merged_summaries)


def source_reach(spark: SparkSession, tables_dir: str, summaries_dir: str | None = None) -> DataFrame:
    """Roughly how many different sources stand behind each area's facilities.

    Adds the registry to the summaries in ``summaries_dir``, one per district,
    and reads the numbers from them.
    """
    root = summaries_dir or new_workspace(spark, "source-reach")
    add_sources(read_table(spark, tables_dir, REGISTRY), cleaning.postcode_attributes(spark, tables_dir), root)
    return ops.source_reach(parts.state(spark, root))
