"""Test small-file compaction and version expiry: file limits, failure recovery and retention guarantees."""

import math
import shutil
from collections import Counter
from pathlib import Path

import pytest

from griya import cli
from griya.plans.maintain import maintain_store
from griya.queries import storage, storage_sql
from griya.sources import files
from griya.sources.batches import BatchStore
from griya.sources.store import Expiry, VersionedFolder
from griya.sources.workspace import Workspace
from tests.support import assert_same_rows, column, connect_duckdb

COLUMN_TYPES = {"row_id": "bigint", "day": "string"}


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "a store"))


def append(store, id_range, day_expr="'some day'"):
    df = store.spark.range(id_range.start, id_range.stop, numPartitions=1).selectExpr(
        "id AS row_id", f"string({day_expr}) AS day"
    )
    store.append({"rows": df}, {"rows": ["day"]})


def read_stored_ids(store):
    return column(store.read("rows", COLUMN_TYPES), "row_id")


def list_data_files(store):
    return set(Path(store.root).rglob("*.parquet"))


def stop(*_):
    raise RuntimeError("stopped on purpose")


def test_compaction_preserves_rows_and_limits_files_per_date(spark, hostile_dir):
    max_file_rows = 40
    compacted = storage.compact_listing_store(
        spark, hostile_dir, max_file_rows=max_file_rows
    ).toArrow()
    expected = (
        connect_duckdb(hostile_dir)
        .sql(storage_sql.SINK_APPEND_SNAPSHOT)
        .to_arrow_table()
    )
    assert_same_rows(compacted.drop_columns(["data_file", "versions_kept"]), expected)
    assert set(compacted["versions_kept"].to_pylist()) == {2}
    rows_per_file = Counter(
        zip(compacted["snapshot_date"].to_pylist(), compacted["data_file"].to_pylist())
    )
    assert max(rows_per_file.values()) == max_file_rows
    assert len({file_name for _, file_name in rows_per_file}) == len(rows_per_file)
    for date, n_rows in Counter(compacted["snapshot_date"].to_pylist()).items():
        assert sum(file_date == date for file_date, _ in rows_per_file) <= math.ceil(
            2 * n_rows / max_file_rows
        )


def test_each_compaction_task_writes_a_single_partition(spark, store, monkeypatch):
    for start_id in (0, 60):
        append(store, range(start_id, start_id + 60), "id % 12")
    task_partitions = []
    original_write = BatchStore._write

    def write_spy(batch_store, name, table, df, max_file_rows):
        task_partitions.extend(
            df.selectExpr("spark_partition_id()", "day").distinct().collect()
        )
        assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
        return original_write(batch_store, name, table, df, max_file_rows)

    monkeypatch.setattr(BatchStore, "_write", write_spy)
    assert len(store.compact(max_file_rows=100)) == 12
    assert len(task_partitions) == len({task for task, _ in task_partitions}) == 12
    assert sorted(read_stored_ids(store)) == list(range(120))


def test_compaction_rewrites_only_fragmented_partitions_with_snapshot_isolation(
    spark, store
):
    append(store, range(6), "if(id < 3, 'tidy', NULL)")
    append(store, range(6, 9), "if(id < 8, '50% a/b', NULL)")
    append(store, range(9, 10), "'50% a/b'")
    already_compact_files = {
        path for path in list_data_files(store) if "day=tidy" in str(path)
    }
    pre_compaction_df = store.read("rows", COLUMN_TYPES)
    assert len(maintain_store(spark, store.root).merged) == 2
    assert (
        column(pre_compaction_df, "row_id") == read_stored_ids(store) == list(range(10))
    )
    assert len(store.read("rows", COLUMN_TYPES).inputFiles()) == 3
    assert already_compact_files < list_data_files(store)
    assert maintain_store(spark, store.root) == ([], Expiry())
    maintain_store(spark, store.root, keep_versions=1)
    assert len(list_data_files(store)) == 3


def test_failure_recovery_preserves_rows_and_removes_orphan_files(
    spark, store, monkeypatch
):
    append(store, range(2))
    append(store, range(2, 4))
    for owner, method in ((BatchStore, "_commit"), (Expiry, "of")):
        with monkeypatch.context() as patcher, pytest.raises(
            RuntimeError, match="on purpose"
        ):
            patcher.setattr(owner, method, stop)
            maintain_store(spark, store.root, keep_versions=1)
        assert read_stored_ids(store) == list(range(4))
    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patcher.setattr(BatchStore, "_commit", stop)
        append(store, range(4, 6))
    append(store, range(4, 6))
    maintain_store(spark, store.root, keep_versions=1)
    assert read_stored_ids(store) == list(range(6))
    assert len(list_data_files(store)) == 1


def test_maintenance_keeps_file_count_stable_across_appends(spark, store):
    entry_counts = []
    for row_id in range(6):
        append(store, range(row_id, row_id + 1))
        maintain_store(spark, store.root)
        entry_counts.append(len(list(Path(store.root).rglob("*"))))
    assert len(set(entry_counts[1:])) == 1
    assert read_stored_ids(store) == list(range(6))


def test_expire_retains_only_latest_versions(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    for version in range(100):
        with versioned_folder.new_version() as folder:
            Path(folder).mkdir()
            Path(folder, "content").write_text(str(version))
        versioned_folder.expire(2)
    assert sorted(path.read_text() for path in tmp_path.glob("*/content")) == [
        "98",
        "99",
    ]
    assert len(list(tmp_path.iterdir())) == 2


def test_result_store_maintenance_retains_current_tables(spark, tmp_path):
    results = Workspace(spark, str(tmp_path)).results
    results.publish({"Data": spark.range(7), "Model": spark.range(1)})
    for n_rows in (2, 3, 4):
        results.publish({"Model": spark.range(n_rows, numPartitions=1)})
    assert (
        len(maintain_store(spark, results.root, keep_versions=1).expired.removed) == 2
    )
    assert (results.read("Data").count(), results.read("Model").count()) == (7, 4)
    assert results.read_if_present("Importance") is None


def test_files_from_other_applications_are_listed_but_not_deleted(
    spark, store, monkeypatch, capsys
):
    append(store, range(2))
    append(store, range(2, 4))
    orphan_folder = shutil.copytree(
        next(Path(store.root).glob("rows/*/batch=*")),
        Path(store.root, "rows/day=x/batch=stray"),
    )
    paths_before = set(Path(store.root).rglob("*"))
    monkeypatch.setattr(files, "_names_given", set())
    cli.main(["upkeep", "--store", store.root, "--keep-versions", "1"])
    assert paths_before < set(Path(store.root).rglob("*"))
    listed_folders = capsys.readouterr().out.splitlines()[1:]
    assert str(orphan_folder) in listed_folders
    for folder in listed_folders:
        shutil.rmtree(folder)
    assert read_stored_ids(store) == list(range(4))
    assert len(list_data_files(store)) == 1
