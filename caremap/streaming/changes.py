"""Change events of a mutable table copy and how they merge into its current state.

An event carries the row's values as of a commit, ``_change_type`` (insert,
update_preimage, update_postimage, delete), ``_commit_version`` and
``_commit_timestamp``.  The state of a key is its last event by version, then
commit time, then type (insert < update_postimage < delete).  Merging takes
a maximum over that order, which is associative, commutative and idempotent:
batches can arrive in any order, late or twice, and still give the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TYPE_ORDER = ["insert", "update_preimage", "update_postimage", "delete"]
META = ["_change_type", "_commit_version", "_commit_timestamp"]
#: Whether different rows tied for a key's last event, and for its row in the base snapshot.
TIED, BASE_TIED = "_tied", "_base_tied"


def type_rank(c: str | Column = "_change_type") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(len(TYPE_ORDER))
    for i, t in reversed(list(enumerate(TYPE_ORDER))):
        expr = F.when(col == t, F.lit(i)).otherwise(expr)
    return expr


def read_changes(changes: DataFrame, since_version: int = 0, drop_preimages: bool = False) -> DataFrame:
    """Events from ``since_version`` on (inclusive), in commit order.

    Order: version, commit time, key, then type order, then the remaining
    columns, so storage order and late arrival do not matter.
    """
    rows = changes.filter(F.col("_commit_version") >= since_version)
    if drop_preimages:
        rows = rows.filter(F.col("_change_type") != "update_preimage")
    rest = [c for c in changes.columns if c not in META + ["unique_id"]]
    return rows.orderBy(F.col("_commit_version"), F.col("_commit_timestamp"), F.col("unique_id"),
                        type_rank(), *[F.col(c).asc_nulls_first() for c in rest])


def duplicate_keys(rows: DataFrame, key: str = "unique_id") -> DataFrame:
    """Keys on two or more rows: row count, distinct full rows and the sorted distinct facility ids.

    Distinct rows are counted by a SHA-256 digest of the whole row rather than
    the row itself, so the distinct aggregation shuffles 32 bytes per row
    instead of its long text columns.
    """
    whole = F.sha2(F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"}), 256)
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_records"))
    ids = (rows.filter(F.col("facility_id").isNotNull()).select(key, "facility_id").distinct()
           .groupBy(key).agg(F.sort_array(F.collect_list("facility_id")).alias("facility_ids")))
    return (per_key.filter(F.col("rows") > 1).join(ids, key, "left")
            .select(key, "rows", "distinct_records",
                    F.coalesce("facility_ids", F.array().cast("array<bigint>")).alias("facility_ids")))


def last_events(events: DataFrame, keys: list[str], on_tie: str = "fail") -> DataFrame:
    """The last event per key, deletes included (as tombstones), with the flags ``_tied`` and ``_base_tied``.

    Pre-images are ignored.  Exact repeats collapse.  When two different rows
    tie on (version, commit time, type), ``on_tie="fail"`` makes the job fail
    when evaluated, and ``on_tie="greatest"`` keeps the greatest of them by
    value order, a deterministic pick.  The reduction is two aggregates over
    ordered structs (the greatest row, and the least row among those with the
    greatest order), both combined map-side, so a hot key never gathers its
    events in one task.

    Results can be merged again with other events or results; the flags then
    still tell of ties between rows that never met in one call.
    """
    if on_tie not in ("fail", "greatest"):
        raise ValueError("on_tie must be 'fail' or 'greatest'")
    fail_on_tie = on_tie == "fail"
    payload_cols = _payload(events, keys)
    rows = events.filter(F.col("_change_type") != "update_preimage")
    was_tied, base_tied = (F.col(c) if c in events.columns else F.lit(False) for c in (TIED, BASE_TIED))
    order = [F.col("_commit_version").alias("v"), F.col("_commit_timestamp").alias("t"), type_rank().alias("r")]
    neg = [(-F.col("_commit_version")).alias("v"), (-F.unix_micros("_commit_timestamp")).alias("t"),
           (-type_rank()).alias("r")]
    payload = F.struct(*[F.col(c) for c in payload_cols], F.col("_change_type")).alias("p")
    agg = rows.groupBy(*keys).agg(F.max(F.struct(*order, payload, was_tied.alias("tied"))).alias("hi"),
                                  F.min(F.struct(*neg, payload)).alias("lo"), F.max(base_tied).alias(BASE_TIED))
    tie = F.col("hi.tied") | ~F.col("hi.p").eqNullSafe(F.col("lo.p"))
    version = F.col("hi.v")
    if fail_on_tie:
        version = F.when(tie, F.raise_error(F.lit("two different change rows tie for one key"))
                         .cast("bigint")).otherwise(version)
    return agg.select(*keys, *[F.col(f"hi.p.{c}").alias(c) for c in payload_cols],
                      F.col("hi.p._change_type").alias("_change_type"), version.alias("_commit_version"),
                      F.col("hi.t").alias("_commit_timestamp"), tie.alias(TIED), BASE_TIED)


def _payload(events: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in events.columns if c not in [*keys, *META, TIED, BASE_TIED]]


def base_snapshot(events: DataFrame, keys: list[str], on_tie: str = "fail") -> DataFrame:
    """Last events of the base snapshot, whose ties stay marked in ``_base_tied`` whatever comes later."""
    return last_events(events, keys, on_tie).withColumn(BASE_TIED, F.col(TIED))


def current_state(tombstoned: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the copy: last events that are not deletes, with their version."""
    return (tombstoned.filter(F.col("_change_type") != "delete")
            .select(*keys, *_payload(tombstoned, keys), F.col("_commit_version").alias("version")))


def tied_keys(tombstoned: DataFrame, keys: list[str]) -> DataFrame:
    """Keys for which different rows tied: in_base for the base snapshot, in_last for the last event."""
    return (tombstoned.filter(F.col(TIED) | F.col(BASE_TIED))
            .select(*keys, F.col(BASE_TIED).alias("in_base"), F.col(TIED).alias("in_last")))


def check_unique_keys(snapshot: DataFrame, keys: list[str]) -> DataFrame:
    """The snapshot, failing when evaluated if a key occurs on two rows."""
    counts = snapshot.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    bad = counts.filter(F.col("_n") > 1)
    return snapshot.join(bad.select(*keys, F.raise_error(F.lit("repeated key in the base snapshot")).alias("_e")),
                         keys, "left").drop("_e")


def merged_events(changes: DataFrame, keys: list[str] | None = None, snapshot: DataFrame | None = None,
                  on_tie: str = "fail") -> DataFrame:
    """The last event of every key over a base snapshot and the changes after it.

    With no ``snapshot`` the base is the state after version 0 of the feed.
    A given snapshot (columns of the copy plus ``version``) is folded in as
    events at its versions; it must not repeat a key.
    """
    keys = keys or ["unique_id"]
    events = changes
    if snapshot is not None:
        checked = check_unique_keys(snapshot, keys)
        ts = F.lit(None).cast("timestamp")
        as_events = checked.select(*[F.col(c) for c in changes.columns if c not in META],
                                   F.lit("insert").alias("_change_type"),
                                   F.col("version").alias("_commit_version"), ts.alias("_commit_timestamp"))
        events = changes.unionByName(as_events)
    # A repeated key in the base snapshot is two different version-0 rows for it.
    base = base_snapshot(events.filter(F.col("_commit_version") == 0), keys, on_tie)
    later = events.filter(F.col("_commit_version") > 0).withColumns({TIED: F.lit(False), BASE_TIED: F.lit(False)})
    return last_events(base.unionByName(later), keys, on_tie)


def apply_changes(changes: DataFrame, keys: list[str] | None = None, snapshot: DataFrame | None = None,
                  on_tie: str = "fail") -> DataFrame:
    """Merge change events into a copy by key: upsert inserts and updates, remove deletes (see ``merged_events``)."""
    keys = keys or ["unique_id"]
    return current_state(merged_events(changes, keys, snapshot, on_tie), keys)


def history(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every state that each key has had, with the versions and times between which it was valid.

    A key's events are first reduced to the last one of each version, before
    they are shuffled, so a window holds one row per version of a key.
    """
    keys = keys or ["unique_id"]
    rows = last_events(changes.withColumn("valid_from", F.col("_commit_version")), [*keys, "valid_from"], "greatest")
    following = Window.partitionBy(*keys).orderBy("valid_from")
    return (rows.withColumns({"valid_to": F.lead("valid_from").over(following),
                              "to_time": F.lead("_commit_timestamp").over(following)})
            .filter(F.col("_change_type") != "delete")
            .select(*keys, "valid_from", "valid_to", F.col("_commit_timestamp").alias("from_time"), "to_time",
                    *_payload(changes, keys)))


def states_by_day(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The last event of each key at the end of every day (UTC) on which it changed, in the column ``day``.

    Only events committed by then count, even if a later commit has an older
    version.  A key's events are reduced to one per day before they are shuffled.
    """
    keys = keys or ["unique_id"]
    day = F.date_from_unix_date(F.floor(F.unix_micros("_commit_timestamp") / 86_400_000_000).cast("int"))
    daily = last_events(changes.withColumn("day", day), [*keys, "day"], "greatest")
    so_far = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    payload = F.struct(*[F.col(c) for c in _payload(changes, keys)], "_change_type")
    best = F.max(F.struct("_commit_version", "_commit_timestamp", type_rank().alias("r"), payload.alias("p"))).over(so_far)
    return (daily.withColumn("best", best)
            .select(*keys, "day", "best.p.*", "best._commit_version", "best._commit_timestamp"))


def as_of_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
               name: str = "found") -> DataFrame:
    """``left`` with the last row of ``right`` at or before its time, as a struct that is NULL if there is none.

    Both sides are put in one order per key and the last right row is carried
    forward, so that no pairs of rows are formed.  ``right`` has one row per key
    and time.
    """
    rest = [c for c in left.columns if c not in keys]
    as_left = left.select(*keys, F.col(left_time).alias("_time"), F.lit(1).alias("_side"), F.struct(*rest).alias("_left"))
    as_right = right.select(*keys, F.col(right_time).alias("_time"), F.lit(0).alias("_side"),
                            F.struct(*[c for c in right.columns if c not in keys]).alias(name))
    order = Window.partitionBy(*keys).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, 0)
    return (as_left.unionByName(as_right, allowMissingColumns=True)
            .withColumn(name, F.last(name, ignorenulls=True).over(order)).filter("_side = 1")
            .select(*keys, "_left.*", name))


def followed_up(rows: DataFrame, changes: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Compare each row's record at the end of its ``day`` (UTC) with the record now.

    Rows whose record did not exist then are left out.  Adds version_then,
    outcome (removed, changed or unchanged) and changed_columns.
    """
    values = sorted(_payload(changes, keys))
    then = as_of_join(rows, states_by_day(changes, keys), keys, day, "day", "then").filter("then._change_type != 'delete'")
    now = last_events(changes, keys, "greatest").select(*keys, F.struct(*values, "_change_type").alias("now"))
    gone = F.col("now._change_type") == "delete"
    differing = F.array_compact(F.array(*[F.when(~F.col(f"then.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in values]))
    changed = F.when(gone, F.array().cast("array<string>")).otherwise(differing)
    outcome = F.when(gone, "removed").when(F.size("changed_columns") > 0, "changed").otherwise("unchanged")
    return (then.join(now, keys).withColumn("changed_columns", changed)
            .select(*[c for c in rows.columns if c not in keys], *keys, F.col("then._commit_version").alias("version_then"),
                    outcome.alias("outcome"), "changed_columns"))


def change_activity(changes: DataFrame) -> DataFrame:
    """Per commit version: keys inserted, updated and deleted, and distinct events."""
    rows = changes.distinct()
    uid = F.col("unique_id")
    ct = F.col("_change_type")
    return (rows.groupBy("_commit_version").agg(
        F.min("_commit_timestamp").alias("commit_time"),
        F.count_distinct(F.when(ct == "insert", uid)).alias("inserts"),
        F.count_distinct(F.when(ct == "update_postimage", uid)).alias("updates"),
        F.count_distinct(F.when(ct == "delete", uid)).alias("deletes"),
        F.count(F.lit(1)).alias("events"))
        .orderBy("_commit_version"))
