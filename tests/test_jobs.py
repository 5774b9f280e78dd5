"""End-to-end tests for job entry points: outputs, failure handling and resumption."""

import json

import pytest

from griya import cli
from griya.plans.collect import collect
from griya.queries import crawl_sql
from griya.schema import DataError
from griya.sources.tables import read_portal, read_table
from griya.sources.workspace import RESULT_TABLES, Workspace
from tests.support import assert_same_rows, column, read_crawl_tables, connect_duckdb


@pytest.fixture(scope="module")
def run_collection(spark, hostile_dir):
    page_log, settings, stored_listings = read_crawl_tables(spark, hostile_dir)

    def run(workspace, existing_listings=stored_listings):
        return collect(
            page_log,
            settings,
            workspace.root,
            existing_listings,
            read_portal(spark, hostile_dir),
        )

    return run


@pytest.fixture(scope="module")
def collected(spark, run_collection, tmp_path_factory):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("collected")))
    run_collection(workspace)
    return workspace


def test_collection_is_idempotent(collected, run_collection):
    initial_count = collected.snapshots.read().count()
    assert run_collection(collected).count() == 0
    assert collected.snapshots.read().count() == initial_count > 0


def test_interrupted_collection_completes_on_rerun(
    spark, collected, run_collection, tmp_path
):
    interrupted = Workspace(spark, str(tmp_path))
    interrupted.snapshots.append(
        collected.snapshots.read().filter("hash(url_listing) > 0")
    )
    run_collection(interrupted)
    assert_same_rows(interrupted.snapshots.read(), collected.snapshots.read())


def test_collection_reports_rejected_snapshots_and_quota_shortfalls(
    collected, hostile_dir
):
    connection = connect_duckdb(hostile_dir)
    resume_states = connection.sql(crawl_sql.CHECK_RESUME_STATE)
    rejected_df = collected.reports.read("refused_snapshots").select(
        *resume_states.columns
    )
    assert_same_rows(
        rejected_df, resume_states.filter("verdict <> 'ok'").to_arrow_table()
    )
    quotas = collected.reports.read("quotas").collect()
    [(initial_count,)] = (
        resume_states.filter("verdict = 'ok'").sum("stored_rows").fetchall()
    )
    assert (
        sum(row.stored_rows for row in quotas)
        == initial_count + collected.snapshots.read().count()
    )
    assert all(row.stored_rows + row.shortfall == row.quota for row in quotas)


def test_resume_fails_on_stored_listings_schema_mismatch(
    spark, hostile_dir, run_collection, tmp_path
):
    with pytest.raises(DataError, match="wilayah_scraping"):
        run_collection(
            Workspace(spark, str(tmp_path)),
            read_table(spark, hostile_dir, "portal_listings").drop("taman"),
        )


def test_cli_runs_pipeline_end_to_end(spark, small_dir, tmp_path, capsys):
    # Synthetic broker CSV with one valid record and one record with an extra field.
    broker_csv = tmp_path / "broker.csv"
    broker_csv.write_text(
        "judul_listing,harga,luas_tanah,luas_bangunan\nRumah,2000000000,120,150\nRumah,1,2,3,4\n"
    )
    workspace = Workspace(spark, str(tmp_path / "output"))
    common_args = ["--output", workspace.root, "--market", small_dir]
    cli.main(
        [
            "collect",
            *common_args,
            "--pages",
            f"{small_dir}/page_log.parquet",
            "--target",
            "60",
            "--max-pages",
            "3",
        ]
    )
    assert "refused 0 snapshots" in capsys.readouterr().out
    snapshot_counts = workspace.snapshots.read().groupBy("snapshot_id").count()
    assert max(column(snapshot_counts, "count", "snapshot_id")) == 60

    cli.main(["semua", *common_args, "--broker", str(broker_csv), "--budget", "trial"])
    assert workspace.datasets.read("engineered").filter("feed = 'broker'").count() == 1
    assert workspace.quarantine.read("overlong_records").first().record_no == 2

    cli.main(
        [
            "predict",
            *common_args,
            "--listings",
            str(broker_csv),
            "--to",
            str(tmp_path / "prices"),
        ]
    )
    assert (
        5e8 < spark.read.parquet(str(tmp_path / "prices")).first().predicted_harga < 8e9
    )
    cli.main(["export", *common_args, "--to", str(tmp_path / "csv")])
    exported = {path.name for path in (tmp_path / "csv").iterdir()}
    assert exported == {"snapshots", "baseline", "engineered", *RESULT_TABLES}
