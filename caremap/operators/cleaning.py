"""Cleaning and per-row derivations of the raw registry.

All operators here are narrow: one output row per input row (or a filter of
them), no shuffle, so they pipeline into the scan inside one codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremap.functions.geo import INDIA_BOX, BoundingBox, in_box
from caremap.functions.numbers import parse_decimal
from caremap.functions.patterns import (
    ADDRESS_PATTERN,
    FACILITY_PATTERN,
    LIST_COLUMNS,
    PHONE_PATTERN,
    TEXT_COLUMNS,
)
from caremap.functions.states import canonical_state
from caremap.functions.text import clean_text, lower_trim, strip_nul


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` ignoring case, or None."""
    lowered = name.lower()
    for c in df.columns:
        if c.lower() == lowered:
            return c
    return None


def clean_registry_text(df: DataFrame, text_columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip NUL, trim spaces and turn ``''`` into NULL in the text columns.

    ``source_types`` is cleaned the same way but ends as ``''`` instead of
    NULL, because its item count treats both alike.  Other columns pass
    through.  Idempotent.
    """
    changes: dict[str, Column] = {}
    for name in text_columns:
        actual = resolve_column(df, name)
        if actual is not None:
            changes[actual] = clean_text(actual)
    st = resolve_column(df, "source_types")
    if st is not None:
        changes[st] = F.coalesce(clean_text(st), F.lit(""))
    return df.withColumns(changes)


def valid_point(lat: str | Column, lon: str | Column, box: BoundingBox = INDIA_BOX) -> tuple[Column, Column]:
    """Parsed latitude and longitude, both NULL unless both parse and lie in the box."""
    plat, plon = parse_decimal(lat), parse_decimal(lon)
    ok = in_box(plat, plon, box)
    return F.when(ok, plat), F.when(ok, plon)


def validate_coordinates(df: DataFrame, box: BoundingBox = INDIA_BOX) -> DataFrame:
    """Registry ids, the stored coordinate text and the validated point."""
    lat, lon = valid_point("latitude", "longitude", box)
    return df.select("facility_id", "unique_id",
                     F.col("latitude").cast("string").alias("lat_text"),
                     F.col("longitude").cast("string").alias("lon_text"),
                     lat.alias("latitude"), lon.alias("longitude"))


def misaligned_predicate() -> Column:
    """True for a row whose values look shifted into the wrong columns.

    Any of: a phone number in the name; a name starting with a digit that
    contains an address word; a facility word in the city; an address word in
    the capability; an organisation type longer than 60 characters.
    """
    name, city, cap, org = F.col("name"), F.col("address_city"), F.col("capability"), F.col("organization_type")
    hit = (name.rlike(PHONE_PATTERN)
           | (name.rlike(r"^[0-9]") & name.rlike(ADDRESS_PATTERN))
           | city.rlike(FACILITY_PATTERN)
           | cap.rlike(ADDRESS_PATTERN)
           | (F.length(org) > 60))
    return F.coalesce(hit, F.lit(False))


def misaligned_suspects(cleaned: DataFrame) -> DataFrame:
    """All suspect rows of a cleaned registry, with the correctable columns."""
    return cleaned.filter(misaligned_predicate()).select(
        "facility_id", "unique_id", "name", "organization_type", "capability",
        "address_city", "address_stateOrRegion", "description")


def pin_from_city(city: str | Column) -> Column:
    """First run of six ASCII digits in the city text, else NULL."""
    c = F.col(city) if isinstance(city, str) else city
    return F.nullif(F.regexp_extract(c, r"([0-9]{6})", 1), F.lit(""))


def city_key(city: str | Column) -> Column:
    """City text with six-digit runs removed, lower-cased and trimmed."""
    c = F.col(city) if isinstance(city, str) else city
    return lower_trim(F.regexp_replace(c, r"[0-9]{6}", ""))


def with_match_keys(cleaned: DataFrame) -> DataFrame:
    """Add ``pin``, ``name_key``, ``state_key`` and ``city_key`` to a cleaned registry."""
    return cleaned.withColumns({
        "pin": pin_from_city("address_city"),
        "name_key": lower_trim("name"),
        "state_key": lower_trim("address_stateOrRegion"),
        "city_key": city_key("address_city"),
    })


def match_keys(cleaned: DataFrame) -> DataFrame:
    return with_match_keys(cleaned).select("facility_id", "unique_id", "address_city", "pin",
                                           "name_key", "state_key", "city_key")


def with_canonical_state(cleaned: DataFrame) -> DataFrame:
    """Add ``state_canonical`` from the cleaned state."""
    return cleaned.withColumn("state_canonical", canonical_state("address_stateOrRegion"))


def canonical_states(cleaned: DataFrame) -> DataFrame:
    return with_canonical_state(cleaned).select("facility_id", "unique_id", "address_stateOrRegion",
                                                "state_canonical")


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Surrogate key from the whole row; identical rows share a key."""
    return df.withColumn(name, F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256))


def facility_tags(df: DataFrame, list_columns: list[str] = LIST_COLUMNS) -> DataFrame:
    """One row per non-empty item of each list column, numbered from 1.

    Pieces are split on commas, trimmed of spaces and dropped when empty; the
    position is counted before dropping.  One pass over the table: the list
    columns are turned into (kind, text) pairs and exploded together.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).cast("string").alias("text"))
                      for c in list_columns])
    exploded = (df.select("facility_id", "unique_id", F.explode(pairs).alias("p"))
                .filter(F.col("p.text").isNotNull())
                .select("facility_id", "unique_id", F.col("p.kind").alias("tag_kind"),
                        F.posexplode(F.split(F.col("p.text"), ",", -1)).alias("pos", "piece")))
    return (exploded.select("facility_id", "unique_id", "tag_kind",
                            (F.col("pos") + 1).cast("int").alias("position"),
                            F.trim("piece").alias("tag"))
            .filter(F.col("tag") != ""))


def seed_copy(df: DataFrame, strip_columns: tuple[str, ...] = ("name", "description")) -> DataFrame:
    """Registry rows with NUL removed from the given columns, nothing trimmed."""
    changes = {}
    for c in strip_columns:
        actual = resolve_column(df, c)
        if actual is not None:
            changes[actual] = strip_nul(actual)
    return df.withColumns(changes)
