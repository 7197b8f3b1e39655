"""The cleaning job: clean registry text, backfill points and addresses, canonicalise states.

Join plan.  Every lookup is first reduced to one row per key, so each left
join keeps the registry's row count.  The registry is wide (descriptions run
to tens of kilobytes), so shuffling it once per lookup would dominate the job.
Instead the distinct join keys of the registry (postcode, city, name and state
keys) are joined to the lookups, and the enriched keys are joined back to the
registry once with NULL-safe equality, so the wide rows move through a single
shuffle.  Adaptive execution splits a skewed key (such as one postcode holding
a large share of the registry) across several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.numbers import parse_decimal
from caremap.functions.states import canonical_state
from caremap.operators.cleaning import clean_registry_text, valid_point, with_match_keys
from caremap.operators.lookups import (
    city_centroids,
    entity_name_points,
    map_name_points,
    place_name_points,
    postcode_attributes,
)

KEY_COLUMNS = ["pin", "city_key", "name_key", "state_key"]
COORD_SOURCES = ["original", "wikidata", "osm", "overture", "geonames_pin", "geonames_city"]


@dataclass
class EnrichmentLookups:
    """The five lookups the cleaning job backfills from."""

    gazetteer: DataFrame
    postal: DataFrame
    entities: DataFrame
    map_elements: DataFrame
    places: DataFrame


def _reduced_lookups(lookups: EnrichmentLookups) -> list[tuple[DataFrame, list[str]]]:
    pc = postcode_attributes(lookups.gazetteer, lookups.postal).withColumnRenamed("pincode", "pin")
    cc = city_centroids(lookups.gazetteer).select(
        "city_key", F.col("latitude").alias("cc_lat"), F.col("longitude").alias("cc_lon"))
    wk = entity_name_points(lookups.entities).select(
        "name_key", F.col("latitude").alias("wk_lat"), F.col("longitude").alias("wk_lon"))
    om = map_name_points(lookups.map_elements).select(
        "name_key", "state_key", F.col("latitude").alias("om_lat"), F.col("longitude").alias("om_lon"),
        F.col("city").alias("om_city"))
    ov = place_name_points(lookups.places).select(
        "name_key", "state_key", F.col("latitude").alias("ov_lat"), F.col("longitude").alias("ov_lon"),
        F.col("city").alias("ov_city"))
    return [(wk, ["name_key"]), (om, ["name_key", "state_key"]), (ov, ["name_key", "state_key"]),
            (pc, ["pin"]), (cc, ["city_key"])]


def _resolve(joined: DataFrame, original_columns: list[str]) -> DataFrame:
    lat_sources = [F.col("own_lat"), F.col("wk_lat"), F.col("om_lat"), F.col("ov_lat"), F.col("gp_lat"), F.col("cc_lat")]
    lon_sources = [F.col("own_lon"), F.col("wk_lon"), F.col("om_lon"), F.col("ov_lon"), F.col("gp_lon"), F.col("cc_lon")]
    source: Column = F.lit("none")
    for name, c in reversed(list(zip(COORD_SOURCES, lat_sources))):
        source = F.when(c.isNotNull(), F.lit(name)).otherwise(source)
    derived = {
        "address_city": F.coalesce(F.col("address_city"), F.col("om_city"), F.col("ov_city"), F.col("gp_place")),
        "address_stateOrRegion": F.coalesce(F.col("address_stateOrRegion"), F.col("gp_state"), F.col("pl_state")),
    }
    out = [derived.get(c, F.col(c)).alias(c) for c in original_columns if c not in ("latitude", "longitude")]
    out += [F.coalesce(*lat_sources).alias("latitude"), F.coalesce(*lon_sources).alias("longitude"),
            F.coalesce(F.col("pl_district"), F.col("gp_district")).alias("address_district"),
            F.col("state_canonical"), source.alias("coord_source")]
    return joined.select(*out)


def prepare_registry(raw: DataFrame) -> DataFrame:
    """Cleaned registry with its own validated point, canonical state and join keys."""
    cleaned = clean_registry_text(raw)
    lat, lon = valid_point("latitude", "longitude")
    return with_match_keys(cleaned).withColumns({
        "own_lat": lat, "own_lon": lon,
        "state_canonical": canonical_state("address_stateOrRegion"),
    })


def enrich_facilities(raw: DataFrame, lookups: EnrichmentLookups) -> DataFrame:
    """Cleaned registry with backfilled points, city, state and district.

    Output: the registry's columns without its coordinates, then double
    ``latitude`` and ``longitude``, ``address_district``, ``state_canonical``
    (from the state before backfill) and ``coord_source``, the source of the
    latitude.  Latitude and longitude fall back independently; looked-up
    points are not re-checked against the box.

    The distinct join keys are looked up and joined back once, so the wide
    registry rows cross the network at most once, however large the lookups.
    """
    prepared = prepare_registry(raw)
    keys = prepared.select(*KEY_COLUMNS).distinct()
    for df, on in _reduced_lookups(lookups):
        keys = keys.join(df, on, "left")
    looked = keys.select(*[F.col(k).alias(f"_k_{k}") for k in KEY_COLUMNS],
                         *[c for c in keys.columns if c not in KEY_COLUMNS])
    cond = [prepared[k].eqNullSafe(looked[f"_k_{k}"]) for k in KEY_COLUMNS]
    return _resolve(prepared.join(looked, cond, "left"), raw.columns)


def coord_source_counts(silver: DataFrame) -> DataFrame:
    """Cleaned rows per latitude source, largest first."""
    return (silver.groupBy("coord_source").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("coord_source")))


def enrichment_by_state(silver: DataFrame) -> DataFrame:
    """Per canonical state: cleaned rows, and how many got their latitude from each source.

    One aggregate with a conditional count per source; rows without a
    canonical state form their own group.  Shows where backfilling carries
    the map and where points are still missing.
    """
    counts = [F.count_if(F.col("coord_source") == s).alias(f"from_{s}") for s in COORD_SOURCES]
    return (silver.groupBy("state_canonical").agg(F.count(F.lit(1)).alias("rows"), *counts,
                                                  F.count_if(F.col("coord_source") == "none").alias("without_point"))
            .orderBy(F.col("rows").desc(), F.col("state_canonical").asc_nulls_first()))


def enrichment_gaps(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Missing values after enrichment and invalid points before it, in one row.

    One aggregate per input: the raw side counts invalid and out-of-range
    points, the cleaned side counts NULLs; the two one-row results are joined.
    """
    lat, _ = valid_point("latitude", "longitude")
    plat = parse_decimal("latitude")
    before = raw.agg(F.count(F.lit(1)).alias("total"), F.count_if(lat.isNull()).alias("invalid_point_rows"),
                     F.count_if(plat.isNotNull() & ~plat.between(6.0, 37.5)).alias("lat_out_of_range_rows"))
    after = silver.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{n}") for c, n in
                         [("latitude", "latitude"), ("state_canonical", "state_canonical"),
                          ("address_city", "city"), ("address_district", "district")]])
    out = [F.col("total"), F.col("invalid_point_rows"), F.col("lat_out_of_range_rows")]
    for n in ("latitude", "state_canonical", "city", "district"):
        out += [F.col(f"null_{n}"),
                F.when(F.col("total") > 0, F.round(F.col(f"null_{n}") * 100.0 / F.col("total"), 2)).alias(f"pct_{n}")]
    return before.crossJoin(after).select(*out)


def registry_without_lookups(raw: DataFrame) -> DataFrame:
    """The cleaning job's columns that do not depend on any lookup.

    The cleaning job keeps one row per input row and derives
    ``state_canonical``, ``source_types``, ids and names from the row alone, so
    reports that read only these columns can skip the five lookup joins.
    """
    return clean_registry_text(raw).withColumn("state_canonical", canonical_state("address_stateOrRegion"))


def is_valid_name(name: str | Column = "name") -> Column:
    """A searchable name: non-NULL and, trimmed of spaces, starting with an ASCII letter or digit."""
    n = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.trim(n).rlike("^[A-Za-z0-9]"), F.lit(False))

