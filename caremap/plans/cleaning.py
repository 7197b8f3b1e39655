"""The cleaning job and its per-row views and reports.

``enrich_facilities`` is the batch job: it ingests the five lookups into a
workspace, checks they exist, builds the cleaned registry, writes it and reads
the row count back.  ``cleaned_registry`` gives the same rows as a lazy
DataFrame for reports that run in the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.functions.trust import source_count, trust_weight
from caremap.plans import sqltext as q
from caremap.operators import cleaning as ops
from caremap.operators import enrich
from caremap.operators.lookups import city_centroids as _city_centroids
from caremap.operators.lookups import name_points as _name_points
from caremap.operators.lookups import postcode_attributes as _postcode_attributes
from caremap.session import new_workspace
from caremap.sources import entities, gazetteer, map_elements, places, postal
from caremap.sources.sinks import report, write_and_reload, write_table
from caremap.tables import ENTITY_POINTS, MAP_ELEMENTS, PLACE_RECORDS, POSTCODE_LINES, REGISTRY, read_table



# ----------------------------------------------------------------------------- lookups

def gazetteer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed gazetteer places parsed from the postcode lines (not written)."""
    return gazetteer.parse_gazetteer(read_table(spark, tables_dir, POSTCODE_LINES))


def places_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health places inside the box, flattened (not written)."""
    return places.read_places(read_table(spark, tables_dir, PLACE_RECORDS))


def map_element_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health map elements inside the box with their tags (not written)."""
    return map_elements.read_map_elements(read_table(spark, tables_dir, MAP_ELEMENTS))


def entity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entity ids, labels and numeric points (not written)."""
    return entities.read_entities(read_table(spark, tables_dir, ENTITY_POINTS))


def postal_rows(spark: SparkSession, tables_dir: str, primary: DataFrame | None = None) -> DataFrame:
    """Postal lookup: the service-built table when it has rows, else the gazetteer reshaped.

    Without a service-built table (none is built offline) the fallback
    applies directly, with no emptiness check to run.
    """
    fallback_source = gazetteer_rows(spark, tables_dir)
    if primary is None:
        return postal.gazetteer_as_postal(fallback_source)
    return postal.postcodes_or_fallback(primary, fallback_source)


def map_rows_with_fallback(spark: SparkSession, tables_dir: str, primary_available: bool = True) -> DataFrame:
    """Map elements, or the places reshaped when the map download is unavailable (not written)."""
    primary = map_element_rows(spark, tables_dir) if primary_available else None
    return map_elements.map_elements_or_fallback(primary, places_rows(spark, tables_dir), primary_available)


def lookups(spark: SparkSession, tables_dir: str) -> enrich.EnrichmentLookups:
    """The five lookups as lazy DataFrames over the tables folder (each source read once)."""
    gaz = gazetteer_rows(spark, tables_dir)
    places_df = places_rows(spark, tables_dir)
    return enrich.EnrichmentLookups(
        gazetteer=gaz, postal=postal.gazetteer_as_postal(gaz), entities=entity_rows(spark, tables_dir),
        map_elements=map_elements.map_elements_or_fallback(map_element_rows(spark, tables_dir), places_df),
        places=places_df)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir if out_dir else new_workspace(spark, label)


def ingest_gazetteer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the gazetteer lines, write the gazetteer table and count the skipped lines.

    Skipped lines are the input's row count (from file footers) minus the
    written row count (read back anyway), so counting costs no extra scan.
    """
    lines = read_table(spark, tables_dir, POSTCODE_LINES)
    path = f"{_out(spark, out_dir, 'lookups')}/gazetteer"
    written = write_table(gazetteer.parse_gazetteer(lines), path)
    report(f"gazetteer: skipped {lines.count() - written} malformed lines")
    return spark.read.parquet(path)


def ingest_places(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep health places inside the box, flatten them and write the places table."""
    return write_and_reload(places_rows(spark, tables_dir), f"{_out(spark, out_dir, 'lookups')}/places")


def ingest_map_elements(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select health map elements in the box and write the map-elements table."""
    return write_and_reload(map_element_rows(spark, tables_dir), f"{_out(spark, out_dir, 'lookups')}/map_elements")


def ingest_entities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten entity bindings, write the entity table and count the dropped rows."""
    points = read_table(spark, tables_dir, ENTITY_POINTS)
    path = f"{_out(spark, out_dir, 'lookups')}/entities"
    written = write_table(entities.read_entities(points), path)
    report(f"entities: dropped {points.count() - written} rows without a numeric point")
    return spark.read.parquet(path)


def postal_with_fallback(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         primary: DataFrame | None = None) -> DataFrame:
    """Write the postal lookup: the service table if it has rows, else the gazetteer fallback."""
    return write_and_reload(postal_rows(spark, tables_dir, primary), f"{_out(spark, out_dir, 'lookups')}/postal")


def map_elements_with_fallback(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               primary_available: bool = True) -> DataFrame:
    """Write the map-elements lookup, from places when the map download is unavailable."""
    return write_and_reload(map_rows_with_fallback(spark, tables_dir, primary_available),
                            f"{_out(spark, out_dir, 'lookups')}/map_elements")


def postcode_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer and postal attributes per postcode."""
    return _postcode_attributes(gazetteer_rows(spark, tables_dir), postal_rows(spark, tables_dir))


def city_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean gazetteer point per normalised place name."""
    return _city_centroids(gazetteer_rows(spark, tables_dir))


def name_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-keyed points from entities, map elements and places."""
    return _name_points(entity_rows(spark, tables_dir), map_rows_with_fallback(spark, tables_dir),
                        places_rows(spark, tables_dir))


# ----------------------------------------------------------------------------- the job

LOOKUP_NAMES = ["gazetteer", "postal", "entities", "map_elements", "places"]


def run_enrichment(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, int]:
    """Ingest the lookups, build the cleaned registry and write it.

    Returns the stored cleaned registry and the row count read back.  Fails if
    a lookup is missing or if the row count differs from the input's.
    """
    from concurrent.futures import ThreadPoolExecutor

    out = _out(spark, out_dir, "enrichment")
    # The five ingests are independent jobs; submitting them together lets the
    # scheduler run their small stages side by side.
    ingests = [ingest_gazetteer, postal_with_fallback, ingest_entities, map_elements_with_fallback, ingest_places]
    with ThreadPoolExecutor(max_workers=len(ingests)) as pool:
        for done in [pool.submit(fn, spark, tables_dir, out) for fn in ingests]:
            done.result()
    stored = {}
    for name in LOOKUP_NAMES:
        try:
            stored[name] = spark.read.parquet(f"{out}/{name}")
        except Exception as exc:
            raise RuntimeError(f"lookup {name} is missing under {out}") from exc
    raw = read_table(spark, tables_dir, REGISTRY)
    silver = enrich.enrich_facilities(raw, enrich.EnrichmentLookups(**stored))
    written = write_table(silver, f"{out}/facilities_silver")
    expected = raw.count()
    if written != expected:
        raise RuntimeError(f"cleaned registry has {written} rows, input has {expected}")
    return spark.read.parquet(f"{out}/facilities_silver"), written


def enrich_facilities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning job; returns the written cleaned registry."""
    return run_enrichment(spark, tables_dir, out_dir)[0]


def model_repair(spark: SparkSession, tables_dir: str, complete, out_dir: str | None = None) -> DataFrame:
    """Clean the registry and repair column-shifted rows with the completion function ``complete``.

    Replies are stored once under the workspace before they are applied.
    Returns the repaired cleaned registry (same rows and columns as the
    text cleaning).
    """
    from caremap.operators.repair import repair_rows

    out = _out(spark, out_dir, "repair")
    return repair_rows(ops.clean_registry_text(read_table(spark, tables_dir, REGISTRY)), complete,
                       f"{out}/model_replies")


def cleaned_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job's rows as a lazy DataFrame, for reports in the same plan."""
    return enrich.enrich_facilities(read_table(spark, tables_dir, REGISTRY), lookups(spark, tables_dir))


def coord_source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per latitude source."""
    return enrich.coord_source_counts(cleaned_registry(spark, tables_dir))


def enrichment_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows per canonical state by latitude source."""
    return enrich.enrichment_by_state(cleaned_registry(spark, tables_dir))


def enrichment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values after enrichment and invalid points before it."""
    return enrich.enrichment_gaps(read_table(spark, tables_dir, REGISTRY), cleaned_registry(spark, tables_dir))


# ----------------------------------------------------------------------------- per-row views

def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REGISTRY)


def clean_registry_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with text cleaned."""
    return ops.clean_registry_text(_raw(spark, tables_dir))


def validate_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's own point, kept only when both coordinates parse and lie in the box."""
    return ops.validate_coordinates(_raw(spark, tables_dir))


def misaligned_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose values look shifted into the wrong columns."""
    return ops.misaligned_suspects(ops.clean_registry_text(_raw(spark, tables_dir)))


def match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised postcode, name, state and city keys per row."""
    return ops.match_keys(ops.clean_registry_text(_raw(spark, tables_dir)))


def canonical_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical state spelling per row."""
    return ops.canonical_states(ops.clean_registry_text(_raw(spark, tables_dir)))


def trust_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source count and trust weight per row."""
    return _raw(spark, tables_dir).select("facility_id", "unique_id", "source_types",
                                          source_count("source_types").alias("source_count"),
                                          trust_weight("source_types").alias("trust_weight"))


def facility_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per non-empty list item."""
    return ops.facility_tags(_raw(spark, tables_dir))


def trust_weight_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source count and trust weight."""
    return (trust_weights(spark, tables_dir).groupBy("source_count", "trust_weight")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("trust_weight", "source_count"))


# ----------------------------------------------------------------------------- SQL statements
# The same results written as plain SQL over the tables as views; they are
# independent statements of each job, used to check it.

_TEXT_COLS = q.TEXT_COLS
_REGISTRY_COLS = ["facility_id", "unique_id", "name", "organization_type", "capability", "description", "cluster_id",
                  "source_urls", "specialties", "equipment", "procedure", "source_types", "source_ids",
                  "address_line1", "address_line2", "address_line3", "address_city", "address_stateOrRegion",
                  "address_zipOrPostcode", "address_country", "address_countryCode", "latitude", "longitude",
                  "capacity", "numberDoctors", "number_of_facts_about_the_organization", "affiliated_staff_presence",
                  "custom_logo_presence", "distinct_social_media_presence_count", "engagement_metrics_n_followers",
                  "engagement_metrics_n_likes", "engagement_metrics_n_engagements", "phone_numbers", "email",
                  "websites"]


def _cleaned_select() -> str:
    cols = []
    for c in _REGISTRY_COLS:
        if c in _TEXT_COLS:
            cols.append(f"{q.clean(c)} AS {c}")
        elif c == "source_types":
            cols.append(f"coalesce({q.clean(c)}, '') AS source_types")
        else:
            cols.append(c)
    return ", ".join(cols)


CLEAN_REGISTRY_TEXT_SQL = f"SELECT {_cleaned_select()} FROM facility_records"

VALIDATE_COORDINATES_SQL = f"""
SELECT facility_id, unique_id, CAST(latitude AS VARCHAR) AS lat_text, CAST(longitude AS VARCHAR) AS lon_text,
  CASE WHEN ok THEN lat END AS latitude, CASE WHEN ok THEN lon END AS longitude
FROM (SELECT *, coalesce(lat BETWEEN 6.0 AND 37.5 AND lon BETWEEN 68.0 AND 97.5, false) AS ok
      FROM (SELECT *, {q.num('latitude')} AS lat, {q.num('longitude')} AS lon FROM facility_records))"""

_PHONE = r"(\+91|\b0\d{9,10}\b|\b\d{3}[-.\s]\d{3}[-.\s]\d{4}\b)"
_ADDR = r"(?i)\b(sector|road|street|nagar|colony|near|ward|block|gate|marg|chowk|bazar|plot|flat|floor)\b"
_FAC = r"(?i)\b(hospital|clinic|medical|health\s*cent(re|er)|nursing\s*home|dispensary|PHC|CHC|diagnostic)\b"

MISALIGNED_SUSPECTS_SQL = f"""
SELECT facility_id, unique_id, name, organization_type, capability, address_city, address_stateOrRegion, description
FROM ({CLEAN_REGISTRY_TEXT_SQL})
WHERE coalesce(regexp_matches(name, '{_PHONE}'), false)
   OR coalesce(regexp_matches(name, '^[0-9]') AND regexp_matches(name, '{_ADDR}'), false)
   OR coalesce(regexp_matches(address_city, '{_FAC}'), false)
   OR coalesce(regexp_matches(capability, '{_ADDR}'), false)
   OR coalesce(length(organization_type) > 60, false)"""

_KEYS = ("nullif(regexp_extract(address_city, '([0-9]{6})', 1), '') AS pin, lower(trim(name, ' ')) AS name_key, "
         "lower(trim(address_stateOrRegion, ' ')) AS state_key, "
         "lower(trim(regexp_replace(address_city, '[0-9]{6}', '', 'g'), ' ')) AS city_key")

MATCH_KEYS_SQL = f"SELECT facility_id, unique_id, address_city, {_KEYS} FROM ({CLEAN_REGISTRY_TEXT_SQL})"

CANONICAL_STATES_SQL = f"""
SELECT facility_id, unique_id, address_stateOrRegion, {q.canonical('address_stateOrRegion')} AS state_canonical
FROM ({CLEAN_REGISTRY_TEXT_SQL})"""

_SOURCE_COUNT = ("CASE WHEN source_types IS NULL OR trim(source_types, ' ') = '' THEN 1 "
                 "ELSE length(source_types) - length(replace(source_types, ',', '')) + 1 END")
_TRUST_WEIGHT = f"least(round(CAST({_SOURCE_COUNT} AS DECIMAL(12,6)) / 3, 6), 1.0)"

TRUST_WEIGHTS_SQL = f"""
SELECT facility_id, unique_id, source_types, CAST({_SOURCE_COUNT} AS INTEGER) AS source_count,
  CAST({_TRUST_WEIGHT} AS DOUBLE) AS trust_weight FROM facility_records"""

TRUST_WEIGHT_HISTOGRAM_SQL = f"""
SELECT source_count, trust_weight, count(*) AS rows FROM ({TRUST_WEIGHTS_SQL})
GROUP BY source_count, trust_weight ORDER BY trust_weight, source_count"""

_TAG_KINDS = " UNION ALL ".join(
    f"SELECT facility_id, unique_id, '{c}' AS kind, {c} AS text FROM facility_records WHERE {c} IS NOT NULL"
    for c in ["specialties", "equipment", "procedure", "source_types", "source_ids"])

FACILITY_TAGS_SQL = f"""
SELECT facility_id, unique_id, tag_kind, position, tag FROM (
  SELECT facility_id, unique_id, kind AS tag_kind, CAST(position AS INTEGER) AS position, trim(piece, ' ') AS tag
  FROM (SELECT facility_id, unique_id, kind, unnest(generate_series(1, len(string_split(text, ',')))) AS position,
               unnest(string_split(text, ',')) AS piece FROM ({_TAG_KINDS})))
WHERE tag <> ''"""

GAZETTEER_SQL = f"""
SELECT CASE WHEN length(f[2]) >= 6 THEN f[2] ELSE lpad(f[2], 6, '0') END AS pincode,
  nullif(f[3], '') AS place_name, nullif(f[4], '') AS state, nullif(f[6], '') AS district, nullif(f[8], '') AS taluka,
  {q.num('f[10]')} AS latitude, {q.num('f[11]')} AS longitude,
  CASE WHEN len(f) >= 12 AND regexp_matches(trim(f[12], ' '), '^[0-9]+$') THEN TRY_CAST(trim(f[12], ' ') AS INTEGER) END AS accuracy
FROM (SELECT string_split(line, chr(9)) AS f FROM postcode_lines)
WHERE len(f) >= 11 AND ({q.num('f[10]')}) IS NOT NULL AND ({q.num('f[11]')}) IS NOT NULL"""

PLACES_SQL = """
SELECT id, names."primary" AS name, categories."primary" AS category_primary, bbox.xmin AS longitude,
  bbox.ymin AS latitude, confidence, addresses[1].country AS country, addresses[1].region AS state,
  addresses[1].locality AS city, sources[1].dataset AS source_dataset
FROM place_records
WHERE bbox.ymin >= 6.0 AND bbox.ymax <= 37.5 AND bbox.xmin >= 68.0 AND bbox.xmax <= 97.5
  AND (""" + " OR ".join(f"strpos(lower(categories.\"primary\"), '{k}') > 0" for k in
                         ["health", "hospital", "clinic", "medical", "pharmacy", "dentist", "doctor", "nursing",
                          "diagnostic"]) + ")"

_TAG_COLS = [("name", "name"), ("name:en", "name_en"), ("amenity", "amenity"), ("healthcare", "healthcare"),
             ("operator", "operator"), ("beds", "beds"), ("emergency", "emergency"), ("addr:city", "addr_city"),
             ("addr:state", "addr_state")]

MAP_ELEMENTS_SQL = f"""
SELECT DISTINCT CAST(element_id AS VARCHAR) AS osm_id, element_type AS osm_type, latitude, longitude,
  {", ".join(f"map_extract_value(tags, '{k}') AS {n}" for k, n in _TAG_COLS)}, 'overpass' AS source_label
FROM (SELECT *, CASE WHEN lat IS NULL OR lat = 0 THEN center.lat ELSE lat END AS latitude,
             CASE WHEN lon IS NULL OR lon = 0 THEN center.lon ELSE lon END AS longitude FROM map_elements)
WHERE element_type IN ('node', 'way')
  AND (coalesce(map_extract_value(tags, 'amenity') IN ('hospital', 'clinic', 'doctors', 'pharmacy', 'dentist', 'health_centre'), false)
       OR map_contains(tags, 'healthcare'))
  AND coalesce(latitude BETWEEN 6.0 AND 37.5 AND longitude BETWEEN 68.0 AND 97.5, false)"""

ENTITIES_SQL = f"""
SELECT regexp_extract(item, '[^/]*$') AS wikidata_id, item_label AS name, {q.num('lat')} AS latitude,
  {q.num('lon')} AS longitude
FROM entity_points WHERE ({q.num('lat')}) IS NOT NULL AND ({q.num('lon')}) IS NOT NULL"""

POSTAL_SQL = f"""
SELECT pincode, state, district, taluka AS block, CAST(NULL AS VARCHAR) AS circle, CAST(1 AS INTEGER) AS office_count,
  'geonames_fallback' AS source_label FROM ({GAZETTEER_SQL}) WHERE pincode IS NOT NULL"""

POSTCODE_ATTRIBUTES_SQL = f"""
WITH g AS (
  SELECT pincode,
    first(state ORDER BY state NULLS FIRST, district NULLS FIRST, place_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS gp_state,
    first(district ORDER BY state NULLS FIRST, district NULLS FIRST, place_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS gp_district,
    first(place_name ORDER BY state NULLS FIRST, district NULLS FIRST, place_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS gp_place,
    first(latitude ORDER BY state NULLS FIRST, district NULLS FIRST, place_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS gp_lat,
    first(longitude ORDER BY state NULLS FIRST, district NULLS FIRST, place_name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST) AS gp_lon
  FROM ({GAZETTEER_SQL}) WHERE pincode IS NOT NULL GROUP BY pincode),
p AS (
  SELECT pincode, first(state ORDER BY state NULLS FIRST, district NULLS FIRST) AS pl_state,
    first(district ORDER BY state NULLS FIRST, district NULLS FIRST) AS pl_district
  FROM ({POSTAL_SQL}) WHERE pincode IS NOT NULL GROUP BY pincode)
SELECT coalesce(g.pincode, p.pincode) AS pincode, gp_state, gp_district, gp_place, gp_lat, gp_lon, pl_state, pl_district
FROM g FULL OUTER JOIN p ON g.pincode = p.pincode"""

CITY_CENTROIDS_SQL = f"""
SELECT city_key, avg(latitude) AS latitude, avg(longitude) AS longitude FROM (
  SELECT lower(trim(regexp_replace(place_name, '[0-9]{{6}}', '', 'g'), ' ')) AS city_key, latitude, longitude
  FROM ({GAZETTEER_SQL}))
WHERE city_key IS NOT NULL AND city_key <> '' GROUP BY city_key"""


def _name_state_sql(source: str, rows: str, id_col: str, state_col: str, city_col: str) -> str:
    def pick(v: str) -> str:
        return f"first({v} ORDER BY _id, {v}) FILTER (WHERE {v} IS NOT NULL)"
    return f"""
SELECT '{source}' AS source, name_key, state_key, {pick('latitude')} AS latitude, {pick('longitude')} AS longitude,
  {pick('city')} AS city
FROM (SELECT lower(trim(name, ' ')) AS name_key, lower(trim({state_col}, ' ')) AS state_key,
             CAST({id_col} AS VARCHAR) AS _id, latitude, longitude, {city_col} AS city
      FROM ({rows}) WHERE name IS NOT NULL AND latitude IS NOT NULL)
GROUP BY name_key, state_key"""


WIKI_POINTS_SQL = f"""
SELECT 'wikidata' AS source, lower(trim(name, ' ')) AS name_key, CAST(NULL AS VARCHAR) AS state_key,
  first(latitude ORDER BY wikidata_id, latitude, longitude) AS latitude,
  first(longitude ORDER BY wikidata_id, latitude, longitude) AS longitude, CAST(NULL AS VARCHAR) AS city
FROM ({ENTITIES_SQL}) WHERE name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY lower(trim(name, ' '))"""

MAP_POINTS_SQL = _name_state_sql("osm", MAP_ELEMENTS_SQL, "osm_id", "addr_state", "addr_city")
PLACE_POINTS_SQL = _name_state_sql("overture", PLACES_SQL, "id", "state", "city")

NAME_POINTS_SQL = f"{WIKI_POINTS_SQL} UNION ALL {MAP_POINTS_SQL} UNION ALL {PLACE_POINTS_SQL}"

_OUT_COLS = [c for c in _REGISTRY_COLS if c not in ("latitude", "longitude")]

ENRICHED_REGISTRY_SQL = f"""
WITH reg AS (
  SELECT *, {_KEYS}, CASE WHEN ok THEN lat END AS own_lat, CASE WHEN ok THEN lon END AS own_lon,
    {q.canonical('address_stateOrRegion')} AS state_canonical
  FROM (SELECT *, coalesce(lat BETWEEN 6.0 AND 37.5 AND lon BETWEEN 68.0 AND 97.5, false) AS ok
        FROM (SELECT {_cleaned_select()}, {q.num('latitude')} AS lat, {q.num('longitude')} AS lon
              FROM facility_records))),
wk AS ({WIKI_POINTS_SQL}), om AS ({MAP_POINTS_SQL}), ov AS ({PLACE_POINTS_SQL}),
pc AS ({POSTCODE_ATTRIBUTES_SQL}), cc AS ({CITY_CENTROIDS_SQL}),
j AS (
  SELECT reg.*, wk.latitude AS wk_lat, wk.longitude AS wk_lon, om.latitude AS om_lat, om.longitude AS om_lon,
    om.city AS om_city, ov.latitude AS ov_lat, ov.longitude AS ov_lon, ov.city AS ov_city, pc.gp_state,
    pc.gp_district, pc.gp_place, pc.gp_lat, pc.gp_lon, pc.pl_state, pc.pl_district, cc.latitude AS cc_lat,
    cc.longitude AS cc_lon
  FROM reg
  LEFT JOIN wk ON reg.name_key = wk.name_key
  LEFT JOIN om ON reg.name_key = om.name_key AND reg.state_key = om.state_key
  LEFT JOIN ov ON reg.name_key = ov.name_key AND reg.state_key = ov.state_key
  LEFT JOIN pc ON reg.pin = pc.pincode
  LEFT JOIN cc ON reg.city_key = cc.city_key)
SELECT {", ".join(
    "coalesce(address_city, om_city, ov_city, gp_place) AS address_city" if c == "address_city" else
    "coalesce(address_stateOrRegion, gp_state, pl_state) AS address_stateOrRegion" if c == "address_stateOrRegion"
    else c for c in _OUT_COLS)},
  coalesce(own_lat, wk_lat, om_lat, ov_lat, gp_lat, cc_lat) AS latitude,
  coalesce(own_lon, wk_lon, om_lon, ov_lon, gp_lon, cc_lon) AS longitude,
  coalesce(pl_district, gp_district) AS address_district, state_canonical,
  CASE WHEN own_lat IS NOT NULL THEN 'original' WHEN wk_lat IS NOT NULL THEN 'wikidata'
       WHEN om_lat IS NOT NULL THEN 'osm' WHEN ov_lat IS NOT NULL THEN 'overture'
       WHEN gp_lat IS NOT NULL THEN 'geonames_pin' WHEN cc_lat IS NOT NULL THEN 'geonames_city' ELSE 'none' END AS coord_source
FROM j"""

ENRICH_FACILITIES_SQL = ENRICHED_REGISTRY_SQL

COORD_SOURCE_COUNTS_SQL = f"""
SELECT coord_source, count(*) AS rows FROM ({ENRICHED_REGISTRY_SQL}) GROUP BY coord_source
ORDER BY rows DESC, coord_source"""

ENRICHMENT_GAPS_SQL = f"""
WITH b AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE NOT coalesce(lat BETWEEN 6.0 AND 37.5 AND lon BETWEEN 68.0 AND 97.5, false)) AS invalid_point_rows,
    count(*) FILTER (WHERE lat IS NOT NULL AND NOT lat BETWEEN 6.0 AND 37.5) AS lat_out_of_range_rows
  FROM (SELECT {q.num('latitude')} AS lat, {q.num('longitude')} AS lon FROM facility_records)),
a AS (
  SELECT count(*) FILTER (WHERE latitude IS NULL) AS null_latitude,
    count(*) FILTER (WHERE state_canonical IS NULL) AS null_state_canonical,
    count(*) FILTER (WHERE address_city IS NULL) AS null_city,
    count(*) FILTER (WHERE address_district IS NULL) AS null_district
  FROM ({ENRICHED_REGISTRY_SQL}))
SELECT total, invalid_point_rows, lat_out_of_range_rows,
  null_latitude, CASE WHEN total > 0 THEN round(null_latitude * 100.0 / total, 2) END AS pct_latitude,
  null_state_canonical, CASE WHEN total > 0 THEN round(null_state_canonical * 100.0 / total, 2) END AS pct_state_canonical,
  null_city, CASE WHEN total > 0 THEN round(null_city * 100.0 / total, 2) END AS pct_city,
  null_district, CASE WHEN total > 0 THEN round(null_district * 100.0 / total, 2) END AS pct_district
FROM b, a"""

ENRICHMENT_BY_STATE_SQL = f"""
SELECT state_canonical, count(*) AS rows,
  {", ".join(f"count(*) FILTER (WHERE coord_source = '{c}') AS from_{c}" for c in
             ["original", "wikidata", "osm", "overture", "geonames_pin", "geonames_city"])},
  count(*) FILTER (WHERE coord_source = 'none') AS without_point
FROM ({ENRICHED_REGISTRY_SQL}) GROUP BY state_canonical ORDER BY rows DESC, state_canonical NULLS FIRST"""
