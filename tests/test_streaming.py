"""Change merge and streaming sync: hand case, batch-split invariance, restart and late events."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caremap.plans import changes as plans
from caremap.streaming import changes as ops
from caremap.streaming.sync import sync_table
from caremap.tables import REGISTRY_CHANGES, read_table

SCHEMA = ("unique_id string, name string, _change_type string, _commit_version bigint, "
          "_commit_timestamp timestamp")


def _ts(v):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=v)


def test_hand_case(spark):
    events = spark.createDataFrame([
        ("1", "a", "insert", 0, _ts(0)), ("2", "b", "insert", 0, _ts(0)),
        ("1", "a", "update_preimage", 1, _ts(1)), ("1", "c", "update_postimage", 1, _ts(1)),
        ("2", "b", "delete", 2, _ts(2)), ("3", "d", "insert", 3, _ts(3)),
        ("1", "a", "update_postimage", 0, _ts(0)),  # late and older: must not win
        ("2", "b", "insert", 0, _ts(0)),            # repeated delivery
    ], SCHEMA)
    got = sorted((r.unique_id, r.name, r.version) for r in ops.apply_changes(events, ["unique_id"]).collect())
    assert got == [("1", "c", 1), ("3", "d", 3)]


def test_reinsert_after_delete(spark):
    events = spark.createDataFrame([("1", "a", "insert", 0, _ts(0)), ("1", "a", "delete", 1, _ts(1)),
                                    ("1", "z", "insert", 2, _ts(2))], SCHEMA)
    assert [(r.name, r.version) for r in ops.apply_changes(events).collect()] == [("z", 2)]


def test_tie_fails_in_strict_mode(spark):
    events = spark.createDataFrame([("1", "a", "insert", 0, _ts(0)), ("1", "b", "insert", 0, _ts(0))], SCHEMA)
    with pytest.raises(Exception):
        ops.apply_changes(events, on_tie="fail").collect()
    assert [r.name for r in ops.apply_changes(events, on_tie="greatest").collect()] == ["b"]


def _split_files(spark, df, folder, parts):
    """Land the events as flat Parquet files, newest versions first, so late files arrive after newer ones."""
    os.makedirs(folder, exist_ok=True)
    staging = tempfile.mkdtemp(prefix="caremap-staging-")
    bounds = sorted({int(x) for x in [i * 400 / parts for i in range(parts + 1)]})
    for i, (lo, hi) in enumerate(reversed(list(zip(bounds, bounds[1:])))):
        piece = df.filter((F.col("_commit_version") >= lo) & (F.col("_commit_version") < hi))
        out = os.path.join(staging, f"batch-{i:03d}")
        piece.coalesce(1).write.mode("overwrite").parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(os.path.join(out, part), os.path.join(folder, f"batch-{i:03d}.parquet"))


def test_stream_equals_merge_however_split_and_restarted(spark, mid_dir):
    changes = read_table(spark, mid_dir, REGISTRY_CHANGES)
    expected = sorted(tuple(r) for r in plans.apply_registry_changes(spark, mid_dir).collect())
    base = changes.filter(F.col("_commit_version") == 0)
    for parts, per_trigger in ((2, None), (5, 1), (9, 2)):
        work = tempfile.mkdtemp(prefix="caremap-sync-test-")
        landing, root = os.path.join(work, "landing"), os.path.join(work, "sync")
        _split_files(spark, changes, landing, parts)
        # First run sees only some files, then stops; the second run resumes from the checkpoint.
        files = sorted(os.listdir(landing))
        hidden = os.path.join(work, "later")
        os.makedirs(hidden)
        for f in files[len(files) // 2:]:
            os.rename(os.path.join(landing, f), os.path.join(hidden, f))
        sync_table(spark, landing, changes.schema, root, ["unique_id"], "triggered", base_events=base,
                   max_files_per_trigger=per_trigger, on_tie="greatest")
        for f in files[len(files) // 2:]:
            os.rename(os.path.join(hidden, f), os.path.join(landing, f))
        copy = sync_table(spark, landing, changes.schema, root, ["unique_id"], "triggered", base_events=base,
                          max_files_per_trigger=per_trigger, on_tie="greatest")
        assert sorted(tuple(r) for r in copy.collect()) == expected


def test_replaying_a_batch_changes_nothing(spark, small_dir):
    from caremap.streaming.sync import merge_batch, published_copy
    changes = read_table(spark, small_dir, REGISTRY_CHANGES)
    root = tempfile.mkdtemp(prefix="caremap-replay-test-")
    run = merge_batch(spark, root, ["unique_id"], on_tie="greatest")
    run(changes, 0)
    first = sorted(tuple(r) for r in published_copy(spark, root).collect())
    run(changes, 0)
    run(changes.filter(F.col("_commit_version") > 200), 1)
    assert sorted(tuple(r) for r in published_copy(spark, root).collect()) == first


def test_continuous_mode_keeps_running_and_catches_up(spark, small_dir):
    from caremap.streaming.sync import published_copy
    changes = read_table(spark, small_dir, REGISTRY_CHANGES)
    expected = sorted(tuple(r) for r in ops.apply_changes(changes, on_tie="greatest").collect())
    work = tempfile.mkdtemp(prefix="caremap-continuous-test-")
    landing, root = os.path.join(work, "landing"), os.path.join(work, "sync")
    os.makedirs(landing)
    query = sync_table(spark, landing, changes.schema, root, ["unique_id"], "continuous",
                       base_events=changes.filter(F.col("_commit_version") == 0), processing_time="1 second",
                       on_tie="greatest")
    try:
        _split_files(spark, changes, landing, 3)
        query.processAllAvailable()
        assert query.isActive
        assert sorted(tuple(r) for r in published_copy(spark, root).collect()) == expected
    finally:
        query.stop()


def test_streamed_changes_equal_batch_read(spark, small_dir):
    from caremap.streaming.sync import stream_changes
    from caremap.tables import table_path
    changes = read_table(spark, small_dir, REGISTRY_CHANGES)
    stream = stream_changes(spark, table_path(small_dir, REGISTRY_CHANGES), changes.schema, since_version=150,
                            drop_preimages=True)
    query = (stream.writeStream.format("memory").queryName("caremap_streamed_changes")
             .option("checkpointLocation", tempfile.mkdtemp(prefix="caremap-stream-read-")).start())
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted(tuple(r) for r in spark.table("caremap_streamed_changes").collect())
    want = sorted(tuple(r) for r in ops.read_changes(changes, 150, True).collect())
    assert got == want and got


def test_readers_keep_their_state_and_replays_change_nothing(spark, small_dir):
    from caremap.streaming import parts, sync
    changes = read_table(spark, small_dir, REGISTRY_CHANGES)
    root = tempfile.mkdtemp(prefix="caremap-parts-test-")
    run = sync.merge_batch(spark, root, ["unique_id"], on_tie="greatest")
    run(changes.filter("_commit_version < 100"), 0)
    reader = sync.published_copy(spark, root)
    first = sorted(map(tuple, reader.collect()))
    before = parts.manifest(spark, root)
    one = changes.filter("_commit_version >= 100").select("unique_id").first()[0]
    run(changes.filter((F.col("_commit_version") >= 100) & (F.col("unique_id") == one)), 1)
    after = parts.manifest(spark, root)
    assert sum(before["folders"].get(p) != f for p, f in after["folders"].items()) == 1  # only the touched part is new
    run(changes.filter("_commit_version < 100"), 0)
    run(changes, 1)  # batch 1 is published already: whatever a replay brings, it stays as it is
    assert parts.manifest(spark, root) == after
    assert sorted(map(tuple, reader.collect())) == first == sorted(map(tuple, sync.published_copy(spark, root, 0).collect()))
    run(changes, 2)
    assert sorted(map(tuple, sync.published_copy(spark, root).collect())) == sorted(
        map(tuple, ops.apply_changes(changes, on_tie="greatest").collect()))


def test_every_tied_key_is_told_however_it_arrives(spark):
    from caremap.streaming import sync
    rows = [("base", "a", "insert", 0, _ts(0)), ("base", "b", "insert", 0, _ts(0)), ("base", "c", "update_postimage", 2, _ts(2)),
            ("last", "a", "insert", 0, _ts(0)), ("last", "x", "update_postimage", 3, _ts(3)),
            ("last", "y", "update_postimage", 3, _ts(3)), ("last", "x", "update_postimage", 3, _ts(3)),
            ("over", "p", "update_postimage", 3, _ts(3)), ("over", "q", "update_postimage", 3, _ts(3)),
            ("over", "r", "update_postimage", 4, _ts(4)), ("fine", "a", "insert", 0, _ts(0)), ("fine", "a", "insert", 0, _ts(0))]
    events = spark.createDataFrame(rows, SCHEMA)
    want = {("base", True, False), ("last", False, True)}
    assert set(map(tuple, ops.tied_keys(ops.merged_events(events, on_tie="greatest"), ["unique_id"]).collect())) == want
    root = tempfile.mkdtemp(prefix="caremap-ties-test-")
    sync.seed_state(spark, root, events.filter("_commit_version = 0"), ["unique_id"], "greatest")
    run = sync.merge_batch(spark, root, ["unique_id"], on_tie="greatest")
    for i, row in enumerate(rows[::-1]):
        run(spark.createDataFrame([row], SCHEMA), i)
    assert set(map(tuple, sync.tied_keys(spark, root).collect())) == want


def test_history_gives_the_copy_at_any_version(spark, mid_dir):
    changes = read_table(spark, mid_dir, REGISTRY_CHANGES)
    history = plans.registry_history(spark, mid_dir)
    for version in (-1, 0, 57, 100, 399):
        valid = history.filter((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
        columns = [c for c in changes.columns if not c.startswith("_")]
        copy = plans.registry_copy_at_version(spark, mid_dir, version)
        assert sorted(map(str, valid.select(*columns, F.col("valid_from").alias("version")).collect())) == sorted(map(str, copy.collect()))
    assert sorted(map(str, copy.collect())) == sorted(map(str, plans.apply_registry_changes(spark, mid_dir).collect()))


def test_bursts_do_not_depend_on_arrival(spark, mid_dir):
    from caremap.streaming import bursts, parts
    changes = read_table(spark, mid_dir, REGISTRY_CHANGES)
    want = sorted(map(tuple, plans.change_bursts(spark, mid_dir).collect()))
    root = tempfile.mkdtemp(prefix="caremap-bursts-test-")
    run = bursts.remember(root, ["unique_id"])
    for i, piece in enumerate(changes.randomSplit([1.0] * 4, seed=3)):
        run(piece.unionByName(changes.limit(50)), i)  # late, and some of it repeatedly
    assert sorted(map(tuple, bursts.bursts(parts.state(spark, root), ["unique_id"]).collect())) == want and want


def test_days_as_of_a_commit_that_is_older_by_version(spark):
    events = spark.createDataFrame([("1", "new", "insert", 5, _ts(0)), ("1", "old", "update_postimage", 4, _ts(30)),
                                    ("1", "end", "delete", 6, _ts(80))], SCHEMA)
    alerts = spark.createDataFrame([("1", dt.date(2023, 12, 31)), ("1", dt.date(2024, 1, 1)), ("1", dt.date(2024, 1, 3)),
                                    ("1", dt.date(2024, 1, 4)), ("2", dt.date(2024, 1, 4))], "unique_id string, day date")
    got = {(r.day.day, r.version_then, r.outcome) for r in ops.followed_up(alerts, events, ["unique_id"], "day").collect()}
    assert got == {(1, 5, "removed"), (3, 5, "removed")}
