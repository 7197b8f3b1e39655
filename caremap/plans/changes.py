"""Registry copy jobs: seeding, key checks, change reading, merging and streaming sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap.operators.cleaning import seed_copy
from caremap.operators.positions import keyed_records
from caremap.session import new_workspace
from caremap.sources.sinks import report, write_and_reload, write_table
from caremap.streaming import bursts, parts, sync
from caremap.streaming import changes as ops
from caremap.tables import ALERTS, REGISTRY, REGISTRY_CHANGES, read_table, table_path

KEY = ["unique_id"]


def seed_registry_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry copy with NUL stripped from name and description, as the base snapshot."""
    path = f"{out_dir or new_workspace(spark, 'registry-copy')}/base_snapshot"
    return write_and_reload(seed_copy(read_table(spark, tables_dir, REGISTRY)), path)


def keyed_registry_copy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the registry copy with a key that is truly unique, so that it can be synced.

    Reports how many values of ``unique_id`` were shared, and fails before the
    copy is written if two records still have the same key.
    """
    out = out_dir or new_workspace(spark, "keyed-copy")
    records = seed_copy(read_table(spark, tables_dir, REGISTRY))
    keyed = keyed_records(records, "unique_id", new_workspace(spark, "keyed-records"))
    same = keyed.groupBy("sync_key").agg(F.count("*").alias("n"), F.first("unique_id").alias("unique_id"))
    facts = same.agg(F.count_if(F.col("n") > 1).alias("clashes"),
                     F.count_if(F.col("sync_key") == F.concat("unique_id", F.lit("#1"))).alias("shared")).first()
    if facts.clashes:
        raise ValueError(f"{facts.clashes} keys of the registry copy would still be shared")
    report(f"registry copy: {facts.shared} values of unique_id were shared")
    return write_and_reload(keyed, f"{out}/keyed_copy")


def duplicate_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """unique_id values on more than one registry row."""
    return ops.duplicate_keys(read_table(spark, tables_dir, REGISTRY), "unique_id")


def registry_changes_since(spark: SparkSession, tables_dir: str, since_version: int = 0,
                           drop_preimages: bool = False) -> DataFrame:
    """Change events from a version onward, in commit order."""
    return ops.read_changes(read_table(spark, tables_dir, REGISTRY_CHANGES), since_version, drop_preimages)


def _report_ties(tied: DataFrame, path: str) -> None:
    """Write every tied key to a table of its own and say how many there are."""
    n = write_table(tied, path)
    if n:
        report(f"change feed: different rows tie for {n} keys; they are listed in {path}")


def apply_registry_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           on_tie: str = "greatest") -> DataFrame:
    """Merge the change feed into the copy by key; write and return the merged copy.

    The registry's ``unique_id`` is not unique, so its feed can hold two
    different rows for one key at the same commit.  By default the greatest of
    them is kept; ``on_tie="fail"`` makes such a feed an error instead.  The
    table ``tied_keys`` beside the copy lists every such key.
    """
    out = out_dir or new_workspace(spark, "registry-copy")
    changes = read_table(spark, tables_dir, REGISTRY_CHANGES)
    last = write_and_reload(ops.merged_events(changes, KEY, on_tie=on_tie), f"{out}/last_events")
    _report_ties(ops.tied_keys(last, KEY), f"{out}/tied_keys")
    return write_and_reload(ops.current_state(last, KEY), f"{out}/merged")


def registry_copy_at_version(spark: SparkSession, tables_dir: str, version: int = 100) -> DataFrame:
    """The copy as of a commit version, whatever was committed later."""
    changes = read_table(spark, tables_dir, REGISTRY_CHANGES).filter(F.col("_commit_version") <= version)
    return ops.apply_changes(changes, KEY, on_tie="greatest")


def registry_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return every state each record has had, with the versions and times between which it was valid."""
    path = f"{out_dir or new_workspace(spark, 'registry-copy')}/history"
    return write_and_reload(ops.history(read_table(spark, tables_dir, REGISTRY_CHANGES), KEY), path)


def alert_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of the record behind each alert since the day it was raised."""
    alerts, registry, changes = (read_table(spark, tables_dir, t) for t in (ALERTS, REGISTRY, REGISTRY_CHANGES))
    concerned = (alerts.select("facility_id", "alert_type", "detected_date").distinct()
                 .join(registry.select("facility_id", "unique_id").distinct(), "facility_id"))
    return ops.followed_up(concerned, changes, KEY, "detected_date")


def sync_registry_stream(spark: SparkSession, tables_dir: str, sync_dir: str | None = None,
                         on_tie: str = "greatest") -> DataFrame:
    """Drain the change files as a stream into the copy (one triggered run) and return it.

    Ties between different rows for one key are handled and reported as in
    ``apply_registry_changes``.
    """
    source = table_path(tables_dir, REGISTRY_CHANGES)
    changes = read_table(spark, tables_dir, REGISTRY_CHANGES)
    root = sync_dir or new_workspace(spark, "registry-sync")
    copy = sync.sync_table(spark, source, changes.schema, root, KEY, "triggered", on_tie=on_tie,
                           base_events=changes.filter(F.col("_commit_version") == 0))
    _report_ties(sync.tied_keys(spark, root), f"{root}/tied_keys")
    return copy


def change_bursts(spark: SparkSession, tables_dir: str, sync_dir: str | None = None, gap_days: float = 7,
                  min_changes: int = 2) -> DataFrame:
    """Periods in which one record keeps changing, found as changes arrive.

    Drains the change files that arrived since the last run with the same
    ``sync_dir`` and returns the bursts of all changes so far.
    """
    root = sync_dir or new_workspace(spark, "change-bursts")
    schema = read_table(spark, tables_dir, REGISTRY_CHANGES).schema
    sync.drain(sync.stream_changes(spark, table_path(tables_dir, REGISTRY_CHANGES), schema), root, bursts.remember(root, KEY))
    return bursts.bursts(parts.state(spark, root), KEY, gap_days, min_changes)


def change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted keys and events per commit version."""
    return ops.change_activity(read_table(spark, tables_dir, REGISTRY_CHANGES))


# ----------------------------------------------------------------------------- SQL statements

_PAYLOAD = ["name", "address_city", "address_stateOrRegion", "capability", "source_types", "latitude", "longitude"]
_RANK = ("CASE _change_type WHEN 'insert' THEN 0 WHEN 'update_preimage' THEN 1 WHEN 'update_postimage' THEN 2 "
         "WHEN 'delete' THEN 3 ELSE 4 END")
_REG_COLS = ["facility_id", "unique_id", "name", "organization_type", "capability", "description", "cluster_id",
             "source_urls", "specialties", "equipment", "procedure", "source_types", "source_ids", "address_line1",
             "address_line2", "address_line3", "address_city", "address_stateOrRegion", "address_zipOrPostcode",
             "address_country", "address_countryCode", "latitude", "longitude", "capacity", "numberDoctors",
             "number_of_facts_about_the_organization", "affiliated_staff_presence", "custom_logo_presence",
             "distinct_social_media_presence_count", "engagement_metrics_n_followers", "engagement_metrics_n_likes",
             "engagement_metrics_n_engagements", "phone_numbers", "email", "websites"]

SEED_REGISTRY_COPY_SQL = "SELECT " + ", ".join(
    f"replace({c}, chr(0), '') AS {c}" if c in ("name", "description") else c for c in _REG_COLS) + " FROM facility_records"

DUPLICATE_UNIQUE_IDS_SQL = f"""
WITH k AS (SELECT unique_id, count(*) AS rows FROM facility_records GROUP BY unique_id HAVING count(*) > 1),
d AS (SELECT unique_id, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM facility_records) GROUP BY unique_id),
i AS (SELECT unique_id, list_sort(list(DISTINCT facility_id)) AS facility_ids FROM facility_records
      WHERE facility_id IS NOT NULL GROUP BY unique_id)
SELECT k.unique_id, k.rows, d.distinct_records, coalesce(i.facility_ids, CAST([] AS BIGINT[])) AS facility_ids
FROM k JOIN d ON k.unique_id = d.unique_id LEFT JOIN i ON k.unique_id = i.unique_id"""

REGISTRY_CHANGES_SINCE_SQL = f"""
SELECT * FROM registry_changes WHERE _commit_version >= 0
ORDER BY _commit_version, _commit_timestamp, unique_id, {_RANK}, {", ".join(f"{c} NULLS FIRST" for c in _PAYLOAD)}"""

APPLY_REGISTRY_CHANGES_SQL = f"""
SELECT {", ".join(_PAYLOAD[:0] + ["unique_id"] + _PAYLOAD)}, _commit_version AS version FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY _commit_version DESC, _commit_timestamp DESC,
    {_RANK} DESC, {", ".join(f"{c} DESC NULLS LAST" for c in _PAYLOAD)}) AS rn
  FROM registry_changes WHERE _change_type <> 'update_preimage')
WHERE rn = 1 AND _change_type <> 'delete'"""

SYNC_REGISTRY_STREAM_SQL = APPLY_REGISTRY_CHANGES_SQL

CHANGE_ACTIVITY_SQL = """
SELECT _commit_version, min(_commit_timestamp) AS commit_time,
  count(DISTINCT unique_id) FILTER (WHERE _change_type = 'insert') AS inserts,
  count(DISTINCT unique_id) FILTER (WHERE _change_type = 'update_postimage') AS updates,
  count(DISTINCT unique_id) FILTER (WHERE _change_type = 'delete') AS deletes,
  count(*) AS events
FROM (SELECT DISTINCT * FROM registry_changes) GROUP BY _commit_version ORDER BY _commit_version"""

REGISTRY_COPY_AT_VERSION_SQL = APPLY_REGISTRY_CHANGES_SQL.replace("WHERE _change_type", "WHERE _commit_version <= 100 AND _change_type")

_NEWEST = f"""_commit_version DESC, _commit_timestamp DESC, {_RANK} DESC, {", ".join(f"{c} DESC NULLS LAST" for c in _PAYLOAD)}"""

REGISTRY_HISTORY_SQL = f"""
WITH last AS (SELECT * FROM registry_changes WHERE _change_type <> 'update_preimage'
              QUALIFY row_number() OVER (PARTITION BY unique_id, _commit_version ORDER BY {_NEWEST}) = 1),
spans AS (SELECT *, lead(_commit_version) OVER w AS valid_to, lead(_commit_timestamp) OVER w AS to_time
          FROM last WINDOW w AS (PARTITION BY unique_id ORDER BY _commit_version))
SELECT unique_id, _commit_version AS valid_from, valid_to, _commit_timestamp AS from_time, to_time, {", ".join(_PAYLOAD)}
FROM spans WHERE _change_type <> 'delete'"""

ALERT_FOLLOWUP_SQL = f"""
WITH concerned AS (SELECT DISTINCT a.facility_id, a.alert_type, a.detected_date, f.unique_id
                   FROM anomaly_alerts a JOIN facility_records f ON a.facility_id = f.facility_id),
events AS (SELECT * FROM registry_changes WHERE _change_type <> 'update_preimage'),
before AS (SELECT c.*, e.* EXCLUDE (unique_id) FROM concerned c JOIN events e ON c.unique_id = e.unique_id
             AND e._commit_timestamp < CAST(c.detected_date + INTERVAL 1 DAY AS TIMESTAMPTZ)
           QUALIFY row_number() OVER (PARTITION BY c.facility_id, alert_type, detected_date, c.unique_id ORDER BY {_NEWEST}) = 1),
now AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY {_NEWEST}) = 1),
pairs AS (SELECT b.facility_id, b.alert_type, b.detected_date, b.unique_id, b._commit_version AS version_then,
                 n._change_type = 'delete' AS gone,
                 list_sort(list_filter([{", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _PAYLOAD)}],
                                       lambda x: x IS NOT NULL)) AS changed
          FROM before b JOIN now n ON b.unique_id = n.unique_id WHERE b._change_type <> 'delete')
SELECT facility_id, alert_type, detected_date, unique_id, version_then,
  CASE WHEN gone THEN 'removed' WHEN len(changed) > 0 THEN 'changed' ELSE 'unchanged' END AS outcome,
  CASE WHEN gone THEN [] ELSE changed END AS changed_columns
FROM pairs"""

CHANGE_BURSTS_SQL = """
WITH events AS (SELECT DISTINCT * FROM registry_changes WHERE _change_type <> 'update_preimage'),
starts AS (SELECT *, coalesce(_commit_timestamp - lag(_commit_timestamp) OVER w >= INTERVAL 7 DAY, true) AS fresh
           FROM events WINDOW w AS (PARTITION BY unique_id ORDER BY _commit_timestamp)),
numbered AS (SELECT *, sum(CAST(fresh AS INT)) OVER (PARTITION BY unique_id ORDER BY _commit_timestamp
                                                      RANGE UNBOUNDED PRECEDING) AS burst FROM starts)
SELECT unique_id, min(_commit_timestamp) AS burst_start, max(_commit_timestamp) AS burst_end, count(*) AS changes,
  count(*) FILTER (WHERE _change_type = 'delete') AS deletes
FROM numbered GROUP BY unique_id, burst HAVING count(*) >= 2"""
