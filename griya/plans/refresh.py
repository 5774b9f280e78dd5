"""Refresh job: collect listings from stored search pages, then prepare datasets for the latest resumed date."""

import datetime

from pyspark.sql import DataFrame

from griya import surabaya
from griya.market import City, Portal
from griya.ml.budget import FULL, Budget
from griya.operators import pages, quotas
from griya.operators.frames import with_columns, project, union_by_name
from griya.operators.ranking import number_rows
from griya.plans.collect import collect, read_stored_listings
from griya.plans.prepare import location_of, prepare
from griya.schema import DATASET_COLUMNS, LISTING_COLUMNS, DataError
from griya.sources.scratch import store
from griya.sources.snapshots import SnapshotStore
from griya.sources.workspace import Workspace

_ORIGIN_COLUMNS = ("origin", "source_id", "position", "snapshot_id")


def refresh(
    page_log: DataFrame,
    settings: DataFrame,
    archive: SnapshotStore,
    broker: DataFrame,
    output_dir: str,
    portal: Portal = surabaya.PORTAL,
    city: City = surabaya.CITY,
    budget: Budget = FULL,
) -> DataFrame:
    """Resume collection from ``archive`` and prepare datasets for the latest date of a valid snapshot with pages.

    Returns the final rows, each with its ``origin``: 'stored', 'collected' or 'broker'. In the datasets,
    a portal row's ``row_id`` is its position in arrival order; the ``arrivals`` report records its lineage.
    """
    workspace = Workspace(page_log.sparkSession, output_dir)
    collect(page_log, settings, output_dir, archive.read(), portal)
    states = quotas.build_snapshot_states(
        settings, read_stored_listings(workspace, archive.read()), portal, page_log
    )
    resumed = states.filter("verdict = 'ok'").join(
        page_log.select("snapshot_id").distinct(), "snapshot_id"
    )
    (date,) = resumed.selectExpr("max(snapshot_date)").first()
    if date is None:
        raise DataError(
            "No snapshot with pages can be continued, so there is no date to prepare."
        )

    arrivals = _reindex_by_arrival(
        date, archive, workspace.snapshots, pages.describe(page_log, portal)
    )
    lineage = arrivals.select("row_id", *_ORIGIN_COLUMNS)
    workspace.reports.publish({"arrivals": lineage})
    locations = [
        ", ".join(source.folder_of(date) for source in (archive, workspace.snapshots)),
        location_of(broker),
    ]
    final = prepare(
        arrivals.select("row_id", *LISTING_COLUMNS),
        broker,
        output_dir,
        city,
        budget,
        locations,
    )
    return project(
        final.join(with_columns(lineage, feed="'portal'"), ["feed", "row_id"], "left"),
        origin="coalesce(origin, feed)",
        source_id="coalesce(source_id, row_id)",
        position="coalesce(position, 0)",
        snapshot_id="snapshot_id",
        prepared_date=f"date '{date}'",
        **{name: name for name in DATASET_COLUMNS},
    )


def _reindex_by_arrival(
    date: datetime.date,
    archive: SnapshotStore,
    workspace_store: SnapshotStore,
    tagged_pages: DataFrame,
) -> DataFrame:
    """Reassign ``row_id`` for one date: archived rows first, then each snapshot's rows in admission order."""
    archived = with_columns(
        archive.read_dates([date]), origin="'stored'", source_id="row_id", position="0"
    ).drop("row_id")
    collected = workspace_store.read_dates([date]).join(
        tagged_pages.select(*pages.CRAWL_ORDER).distinct(), "fetch_id"
    )
    combined = store(
        union_by_name(
            [
                archived,
                with_columns(collected, origin="'collected'", source_id="fetch_id"),
            ]
        )
    )
    admission_order = [
        f"if(origin = 'stored', 0, coalesce({column}, 0))"
        for column in ("snapshot_id", *pages.CRAWL_ORDER)
    ]
    return store(
        number_rows(
            combined,
            "row_id",
            ["origin = 'collected'", *admission_order, "source_id", "position"],
        )
    )
