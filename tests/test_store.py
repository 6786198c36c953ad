"""Tests for stored tables, snapshots and the shared folder: idempotency, interrupted writes and partition layout."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from medialytics import workspace
from medialytics.functions.times import EPOCH
from medialytics.sources import snapshots, store
from medialytics.sources.snapshots import SnapshotStore
from medialytics.sources.store import AppendTable, UpsertTable, publish, read_published
from medialytics.sources.tables import read_table
from tests.support import at, get_executed_plan, frame, count_stored_rows, values

SCHEMA = "id int, ts timestamp, text string"


def rows(spark, **texts: str):
    """Build a DataFrame where ``k3="x"`` becomes a row with id 3, text "x" and timestamp 2025-03-03 23:59:59."""
    data = [
        {"id": int(key[1:]), "ts": at(f"2025-03-0{key[1:]} 23:59:59"), "text": text}
        for key, text in texts.items()
    ]
    return frame(spark, SCHEMA, data)


def test_append_inserts_only_new_keys_and_partitions_by_utc_day(spark, out):
    table = AppendTable(spark, out, SCHEMA, ["id"], day_of="ts")
    assert table.read().isEmpty()
    table.append_new(rows(spark, k1="a", k2="b"))
    table.append_new(rows(spark, k2="other", k3="c"))
    assert values(spark.read.parquet(out), "id", "text") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert sorted(path.name for path in Path(out).glob("day=*")) == [
        f"day=2025-03-0{day}" for day in (1, 2, 3)
    ]
    pruned_df = table.read(table.touched_by(rows(spark, k2="")))
    assert values(pruned_df, "id") == [2]
    assert "PartitionFilters: []" not in get_executed_plan(pruned_df)


def test_append_ignores_stale_task_output_from_killed_job(spark, out):
    rows(spark, k1="a").write.parquet(
        f"{out}/_temporary/0/task_202501010000_0001_m_000000"
    )
    table = AppendTable(spark, out, SCHEMA, ["id"])
    table.append_new(rows(spark, k1="a"))
    assert values(table.read(), "id") == [1]


@pytest.mark.parametrize("day_of", [None, "ts"])
def test_upserts_and_deletes_apply_in_order(spark, out, day_of):
    table = UpsertTable(spark, out, SCHEMA, ["id"], day_of)
    table.upsert(rows(spark))
    table.upsert(rows(spark, k1="a", k2="b", k3="c"))
    table.upsert(
        rows(spark, k2=None, k3="kept", k4="d"), deletes=rows(spark, k1="a", k3="c")
    )
    assert values(table.read(), "id", "text") == [(2, None), (3, "kept"), (4, "d")]
    table.upsert(rows(spark, k1="back"))
    assert values(table.read(F.col("id") < 3), "id", "text") == [(1, "back"), (2, None)]


def test_unchanged_rows_are_not_rewritten(spark, out):
    table = UpsertTable(spark, out, SCHEMA, ["id"])
    table.upsert_changed(rows(spark, k1="a", k2=None))
    table.upsert_changed(rows(spark, k1="new", k2=None))
    assert count_stored_rows(out) == 3


def test_interrupted_write_is_invisible_and_does_not_block_next_write(spark, out):
    table = UpsertTable(spark, out, SCHEMA, ["id"])
    table.replace(rows(spark, k1="a"))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    with pytest.raises(InterruptedError), table.revisions.new() as revision_dir:
        rows(spark, k1="half written").write.options(**no_success_marker).parquet(
            revision_dir
        )
        raise InterruptedError
    assert values(table.read(), "text") == ["a"]
    table.upsert(rows(spark, k2="b"))
    assert values(table.read(), "text") == ["a", "b"]


def test_compaction_merges_revisions_and_preserves_labels(spark, out, monkeypatch):
    monkeypatch.setattr(store, "_MAX_REVISIONS", 2)
    table = UpsertTable(spark, out, SCHEMA, ["id"])
    table.upsert(rows(spark, k1="a", k2="b"), label="batch-0")
    table.upsert(rows(spark, k2="c"), label="batch-1")
    table.upsert(rows(spark, k3="d"), deletes=rows(spark, k1="a"), label="batch-2")
    assert len(table.revisions.current()) == 1
    assert values(table.read(), "id", "text") == [(2, "c"), (3, "d")]
    assert table.revisions.holds("batch-2") and not table.revisions.holds("batch-3")
    all_revisions = sorted(table.revisions.current() + table.revisions.superseded())
    assert all_revisions == sorted(map(str, Path(out).iterdir()))


@pytest.mark.parametrize(
    "layout, near",
    [({}, [4, 5]), ({"days_per_folder": 4, "bucket_by": ["id"]}, [*range(1, 9)])],
)
def test_date_range_read_prunes_partitions(spark, out, layout, near):
    table = UpsertTable(spark, out, SCHEMA, ["id"], day_of="ts", **layout)
    epoch_day = (at("2025-03-05") - EPOCH).days
    table.upsert(rows(spark, **{f"k{day}": "old" for day in range(1, 10)}))
    table.upsert(rows(spark, k4="new", k9="new"))
    assert values(table.around([epoch_day], before=1).read(), "id", "text") == [
        (n, ("old", "new")[n == 4]) for n in near
    ]
    assert table.around([epoch_day + 50], after=math.inf).read().isEmpty()


def test_publish_overwrites_previous_result(spark, out):
    with pytest.raises(FileNotFoundError):
        read_published(spark, out)
    publish(rows(spark, k1="a"), out)
    publish(rows(spark, k2="b"), out)
    assert values(read_published(spark, out), "text") == ["b"]


def test_snapshot_round_trip_preserves_schema_and_data(spark, out, datasets):
    assets = read_table(spark, datasets["odd"], "photo_assets")
    name = SnapshotStore(spark, out).take(assets, at("2026-01-01 03:00:00"))
    restored = SnapshotStore(spark, out).restore(name)
    assert name == "20260101_030000"
    assert restored.schema == assets.schema
    assert restored.exceptAll(assets).isEmpty() and restored.count() == assets.count()
    assert all(path.endswith(".zstd.parquet") for path in restored.inputFiles())


def test_overwriting_snapshot_does_not_affect_other_snapshots(spark, out):
    snapshot_store = SnapshotStore(spark, out)
    first = snapshot_store.take(rows(spark, k1="a"), at("2026-01-01"))
    files = snapshot_store.restore(first).inputFiles()
    for text in ("b", "c"):
        second = snapshot_store.take(rows(spark, k1=text), at("2026-01-02"))
    assert snapshot_store.names() == [first, second]
    assert snapshot_store.restore(first).inputFiles() == files
    assert values(snapshot_store.restore(second), "text") == ["c"]


def test_snapshot_that_fails_verification_cannot_be_restored(spark, out, monkeypatch):
    fingerprints = iter(range(2))
    monkeypatch.setattr(
        snapshots,
        "_fingerprint",
        lambda _: F.max(F.lit(next(fingerprints))).alias("fingerprint"),
    )
    snapshot_store = SnapshotStore(spark, out)
    with pytest.raises(RuntimeError, match="differs"):
        snapshot_store.take(rows(spark, k1="a"), at("2026-01-01"))
    assert snapshot_store.names() == []
    with pytest.raises(FileNotFoundError):
        snapshot_store.restore("20260101_000000")


def test_restore_rejects_modified_snapshot(spark, out):
    snapshot_store = SnapshotStore(spark, out)
    name = snapshot_store.take(rows(spark, k1="a"), at("2026-01-01"))
    (rows_dir,) = Path(out, name).glob("*/rows")
    rows(spark, k2="stray").write.mode("append").parquet(str(rows_dir))
    with pytest.raises(RuntimeError, match="differs"):
        snapshot_store.restore(name)


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df, metrics = workspace.materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert metrics == {"total": 10}
    assert all(shared_folder in path for path in materialized_df.inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(1))
    with workspace.scratch_scope():
        inner_df = workspace.materialize(spark.range(1))
    assert all(workspace.exists(spark, path) for path in outer_df.inputFiles())
    assert not any(workspace.exists(spark, path) for path in inner_df.inputFiles())


def test_materialize_steps_keeps_only_final_result(spark):
    input_files = []

    def increment_id(df):
        input_files.extend(df.inputFiles())
        return workspace.materialize(df.selectExpr("id + 1 AS id"))

    assert values(
        workspace.materialize_steps(spark.range(1), [increment_id] * 3), "id"
    ) == [3]
    assert input_files and not any(
        workspace.exists(spark, path) for path in input_files
    )


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        workspace.get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://store/x/"})
        )
        == "hdfs://store/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_cluster_session({}))
