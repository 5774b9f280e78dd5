"""Test table storage: atomic updates, appends, upserts and the shared scratch directory."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from griya.operators.datasets import DatasetPair, find_mismatches, compare_datasets
from griya.plans import maintain
from griya.schema import DataError
from griya.sources import scratch
from griya.sources.snapshots import ROW_KEYS, SnapshotStore
from griya.sources.tables import read_with_inferred_schema, read_table
from griya.sources.workspace import Workspace, read_datasets
from tests.support import assert_same_rows, column, create_table_df


def test_publish_is_atomic_and_retry_replaces_both_tables(spark, tmp_path):
    store = Workspace(spark, str(tmp_path)).datasets
    store.publish({"baseline": spark.range(1), "engineered": spark.range(1)})
    failing_df = spark.range(2).selectExpr(
        "bigint(raise_error('stopped on purpose')) AS id"
    )
    with pytest.raises(PySparkException, match="stopped on purpose"):
        store.publish({"baseline": spark.range(2), "engineered": failing_df})
    assert [df.count() for df in read_datasets(spark, store.root)] == [1, 1]
    store.publish({"baseline": spark.range(3), "engineered": spark.range(3)})
    assert [df.count() for df in read_datasets(spark, store.root)] == [3, 3]


def test_publish_preserves_other_tables_and_existing_files(spark, tmp_path):
    results = Workspace(spark, str(tmp_path)).results
    assert results.read_if_present("Model") is None
    results.publish({"Model": spark.range(1), "Data": spark.range(2)})
    files_before = set(tmp_path.rglob("*"))
    results.publish({"Model": spark.range(0)})
    assert (results.read("Model").count(), results.read("Data").count()) == (0, 2)
    assert files_before < set(tmp_path.rglob("*"))
    with pytest.raises(ValueError, match="Notes"):
        results.publish({"Notes": spark.range(1)})
    with pytest.raises(FileNotFoundError, match="Importance"):
        results.read("Importance")


def test_append_preserves_existing_rows_and_partitions_by_date(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "store"), ROW_KEYS)
    assert store.read().count() == 0
    store.append(create_table_df(spark, "portal_listings", []))
    for row_id, day in enumerate([12, 5, 12]):
        listing = {
            "row_id": row_id,
            "snapshot_id": row_id,
            "snapshot_date": datetime.date(2026, 1, day),
        }
        store.append(create_table_df(spark, "portal_listings", [listing]))
    folders = sorted(path.name for path in Path(store.root).iterdir() if path.is_dir())
    assert folders == ["_index", "snapshot_date=2026-01-05", "snapshot_date=2026-01-12"]
    assert column(store.read(), "row_id") == [0, 1, 2]
    assert column(store.read_latest(), "row_id") == [0, 2]
    late_snapshot_df = store.read_snapshots("snapshot_id IN (1, 9)")
    assert column(late_snapshot_df, "row_id") == [1]
    assert all(
        "snapshot_date=2026-01-05" in path for path in late_snapshot_df.inputFiles()
    )


@pytest.mark.parametrize("subfolder", ["snapshot_date=2026-01-05", "other"])
def test_append_rejects_store_with_mismatched_schema(spark, tmp_path, subfolder):
    spark.range(1).write.parquet(str(tmp_path / subfolder))
    with pytest.raises(DataError):
        SnapshotStore(spark, str(tmp_path), ROW_KEYS).append(
            create_table_df(spark, "portal_listings", [])
        )


def test_incremental_upserts_match_full_load(spark, hostile_dir, tmp_path):
    archive_df = read_table(spark, hostile_dir, "portal_listings")
    full_load_df = maintain.upsert_listings(archive_df, str(tmp_path / "once"))
    for condition in ("row_id > 0", "row_id <= 0", "row_id > 0"):
        incremental_df = maintain.upsert_listings(
            archive_df.filter(condition), str(tmp_path / "loads")
        )
    assert_same_rows(incremental_df, full_load_df)


def test_small_upsert_writes_only_a_delta_until_compaction(spark, tiny_dir, tmp_path):
    archive_df = read_table(spark, tiny_dir, "portal_listings")
    current_store = Workspace(spark, str(tmp_path)).current
    maintain.upsert_listings(archive_df.orderBy("row_id").limit(100), str(tmp_path))
    maintain.upsert_listings(
        archive_df.orderBy("harga", "row_id").limit(5), str(tmp_path)
    )
    assert current_store.latest_number() == 0
    assert spark.read.parquet(f"{current_store.latest_folder()}/deltas").count() <= 5
    compacted_df = maintain.upsert_listings(archive_df, str(tmp_path))
    assert current_store.latest_number() == 1
    assert_same_rows(
        compacted_df, maintain.upsert_listings(archive_df, str(tmp_path / "at_once"))
    )


def test_strict_alignment_raises_on_mismatch(spark, tiny_dir):
    baseline_df = read_with_inferred_schema(spark, tiny_dir, "baseline_dataset")
    assert (
        find_mismatches(
            compare_datasets(DatasetPair(baseline_df, baseline_df.drop("latitude"))),
            strict=True,
        ).count()
        == 0
    )
    with pytest.raises(DataError, match="only_baseline"):
        find_mismatches(
            compare_datasets(
                DatasetPair(baseline_df, baseline_df.orderBy("row_id").limit(5))
            ),
            strict=True,
        )


def test_scratch_store_preserves_rows_and_session_config(spark):
    original_conf = spark.conf.getAll
    counts_df = spark.range(10).selectExpr("id % 3 AS key").groupBy("key").count()
    assert_same_rows(scratch.store(counts_df), counts_df)
    assert spark.conf.getAll == original_conf


def test_scratch_folder_is_created_under_configured_shared_folder(
    spark, tmp_path, configure
):
    scratch.get_shared_folder(spark)
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({scratch.SHARED_FOLDER_SETTING: str(tmp_path)})
    assert scratch.create_scratch_folder(spark, "probe").startswith(
        f"file:{tmp_path}/probe-"
    )


def test_local_mode_defaults_to_temporary_shared_folder(spark):
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    unconfigured_session = SimpleNamespace(
        conf={}, sparkContext=fake_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert [scratch.get_shared_folder(unconfigured_session)] == checkpoint_dirs
    assert Path(checkpoint_dirs[0].removeprefix("file:")).is_dir()


def test_cluster_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
