"""Test that streaming results are unaffected by micro-batch boundaries, restarts and replays."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from griya.ml.learners import Boosted
from griya.operators.cleaning import clean_with_fitted_fences
from griya.operators.outliers import Fences
from griya.queries import streams_sql
from griya.sources.snapshots import SnapshotStore
from griya.sources.tables import read_city, read_portal, read_table
from griya.streaming import crawl, listings
from griya.streaming.replay import replay
from griya.streaming.runner import Stream, for_each_batch, read_parquet_stream
from griya.streaming.state import (
    ROCKSDB_SETTINGS,
    STATE_STORE_SETTING,
    use_rocksdb_state_store,
)
from griya.surabaya import CITY
from tests.support import (
    assert_same_rows,
    column,
    read_crawl_tables,
    connect_duckdb,
    split_by_key_range,
)

LEARNER = Boosted(n_trees=3, max_depth=4)
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def append_batch(df, input_dir):
    df.write.mode("append").parquet(str(input_dir))


def inject_failure_after(monkeypatch, owner, method):
    """Patch the method to raise after its next call completes, simulating a crash before the checkpoint commit."""
    original = getattr(owner, method)

    def call_then_fail(*args):
        original(*args)
        monkeypatch.setattr(owner, method, original)
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(owner, method, call_then_fail)


def run_with_restart(stream, batches, input_dir, inject_failure):
    first_batch, second_batch, *remaining_batches = batches
    append_batch(first_batch, input_dir)
    stream.catch_up()
    append_batch(second_batch, input_dir)
    inject_failure()
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream.catch_up()
    for batch in remaining_batches:
        append_batch(batch, input_dir)
    stream.catch_up()
    return stream.result()


def run_with_batch_replay(stream, batches, input_dir, output_dir):
    """Run the stream, delete its last checkpoint commit and restart, simulating a crash between write and commit."""
    for index, batch in enumerate(batches):
        append_batch(batch, input_dir)
        if index < 2:
            stream.catch_up()
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdecimal()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()
    stream.catch_up()
    return stream.result()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


def test_split_by_key_range_returns_each_row_once_in_key_order(spark, hostile_dir):
    page_log_df = read_table(spark, hostile_dir, "page_log").select("fetch_id")
    ids_by_batch = [
        column(batch, "fetch_id", "fetch_id")
        for batch in split_by_key_range(page_log_df, "fetch_id", 4)
    ]
    assert len(ids_by_batch) == 4
    assert sum(ids_by_batch, []) == column(page_log_df, "fetch_id", "fetch_id")


def test_replay_splits_backlog_into_bounded_batches_in_key_order(
    spark, tiny_dir, tmp_path
):
    archive_df = read_table(spark, tiny_dir, "portal_listings")
    max_batch_bytes = 30_000
    batches = []

    def create_recording_stream(stream_df):
        file_metadata_df = stream_df.select(
            "row_id", "_metadata.file_path", "_metadata.file_size"
        )
        writer = for_each_batch(
            file_metadata_df,
            str(tmp_path),
            lambda batch, _: batches.append(sorted(batch.collect())),
        )
        return Stream(spark, writer, lambda: archive_df)

    replay(
        archive_df,
        "row_id",
        create_recording_stream,
        deliveries=1,
        batch_bytes=max_batch_bytes,
    )
    assert len(batches) > 1
    assert [row.row_id for batch in batches for row in batch] == column(
        archive_df, "row_id"
    )
    assert all(
        sum(dict(row[1:] for row in batch).values()) <= max_batch_bytes
        for batch in batches
    )


def test_ingest_in_bounded_batches_matches_reference_sql(spark, small_dir, tmp_path):
    page_log_df, settings, existing_df = read_crawl_tables(spark, small_dir)
    expected = (
        connect_duckdb(small_dir)
        .sql(streams_sql.STREAM_INCREMENTAL_INGEST)
        .to_arrow_table()
    )
    portal = read_portal(spark, small_dir)
    job = partial(
        crawl.ingest,
        settings=settings,
        output_dir=str(tmp_path),
        earlier=existing_df,
        portal=portal,
    )
    ingested_df = replay(
        page_log_df, "fetch_id", job, deliveries=1, batch_bytes=150_000
    )
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]*"))) > 1
    assert_same_rows(ingested_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    "state_store",
    [{STATE_STORE_SETTING: HDFS_STATE_STORE_PROVIDER}, {}],
    ids=["in_memory", "on_disk"],
)
def test_deduplication_handles_restart_and_duplicate_input(
    spark, hostile_dir, tmp_path, inbox, configure, state_store
):
    configure(state_store)
    archive_df = read_table(spark, hostile_dir, "portal_listings")
    expected = (
        connect_duckdb(hostile_dir)
        .sql(streams_sql.STREAM_DEDUPLICATE_LISTINGS)
        .to_arrow_table()
    )
    stream = listings.deduplicate(
        read_parquet_stream(spark, inbox, archive_df.schema),
        str(tmp_path / "out"),
        expected.column_names[1:],
    )
    batches = [*split_by_key_range(archive_df, "row_id", 3), archive_df]
    assert_same_rows(
        run_with_batch_replay(stream, batches, inbox, tmp_path / "out"), expected
    )
    if not state_store:
        state_df = spark.read.format("statestore").load(
            str(tmp_path / "out" / "checkpoint")
        )
        assert state_df.count() == expected.num_rows
        assert not set(expected.column_names) & set(
            state_df.select("key.*", "value.*").columns
        )


def test_ingest_handles_restart_and_duplicate_input(
    spark, hostile_dir, tmp_path, inbox, monkeypatch
):
    page_log_df, settings, existing_df = read_crawl_tables(spark, hostile_dir)
    expected = (
        connect_duckdb(hostile_dir)
        .sql(streams_sql.STREAM_INCREMENTAL_INGEST)
        .to_arrow_table()
    )
    pages_df = read_parquet_stream(spark, inbox, page_log_df.schema)
    stream = crawl.ingest(
        pages_df,
        settings,
        str(tmp_path / "out"),
        existing_df,
        read_portal(spark, hostile_dir),
    )
    batches = [*split_by_key_range(page_log_df, "fetch_id", 5), page_log_df]
    inject_failure = partial(inject_failure_after, monkeypatch, SnapshotStore, "append")
    assert_same_rows(
        run_with_restart(stream, batches, inbox, inject_failure).select(
            *expected.column_names
        ),
        expected,
    )


def test_late_and_duplicate_pages_are_counted_once_in_utc(
    spark, hostile_dir, tmp_path, inbox, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    page_log_df = read_table(spark, hostile_dir, "page_log")
    pages_df = read_parquet_stream(spark, inbox, page_log_df.schema, files_per_batch=1)
    stream = crawl.monitor_page_health(
        pages_df, str(tmp_path / "out"), read_portal(spark, hostile_dir)
    )
    recent_pages_df = page_log_df.filter(
        "fetched_at > timestamp '2026-01-05 03:00:00Z'"
    )
    batches = [recent_pages_df, page_log_df.filter("fetch_id > 0"), page_log_df]
    expected = (
        connect_duckdb(hostile_dir).sql(streams_sql.STREAM_PAGE_HEALTH).to_arrow_table()
    )
    assert_same_rows(
        run_with_batch_replay(stream, batches, inbox, tmp_path / "out"), expected
    )


@pytest.mark.parametrize(
    "chosen", [{}, {STATE_STORE_SETTING: HDFS_STATE_STORE_PROVIDER}]
)
def test_state_store_defaults_to_rocksdb_and_restores_session_config(
    spark, configure, chosen
):
    def get_state_store_conf():
        return {
            key: value
            for key in ROCKSDB_SETTINGS
            if (value := spark.conf.get(key, None))
        }

    configure(chosen)
    with use_rocksdb_state_store(spark):
        assert get_state_store_conf() == (chosen or ROCKSDB_SETTINGS)
    assert get_state_store_conf() == chosen


def test_stream_runs_in_background(spark, tiny_dir, tmp_path, inbox):
    page_log_df = read_table(spark, tiny_dir, "page_log")
    stream = crawl.monitor_page_health(
        read_parquet_stream(spark, inbox, page_log_df.schema), str(tmp_path / "out")
    )
    query = stream.start(every="100 milliseconds")
    try:
        append_batch(page_log_df, inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sum(row.fetched for row in stream.result().collect())
        == page_log_df.distinct().count()
    )


def test_replay_of_empty_table_returns_empty_result(spark, tiny_dir, tmp_path):
    empty_df = read_table(spark, tiny_dir, "portal_listings").filter("false")
    job = partial(listings.deduplicate, output_dir=str(tmp_path), columns=["harga"])
    assert replay(empty_df, "row_id", job).count() == 0
