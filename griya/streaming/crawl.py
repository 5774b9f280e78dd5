"""Streaming jobs for search pages: quota-limited ingestion and crawl health monitoring."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from griya import surabaya
from griya.market import CrawlDefaults, Portal
from griya.operators import admission, pages, quotas
from griya.operators.frames import with_columns, project, summarize
from griya.plans.collect import read_stored_listings
from griya.sources.scratch import materialize
from griya.sources.workspace import Workspace
from griya.streaming.runner import Stream, append_to_files, for_each_batch

_PAGE_STATUSES = ("usable", "mismatched", "blocked")
_MAX_IN_LIST_SIZE = 10_000


def ingest_batch(
    batch: DataFrame,
    settings: DataFrame,
    workspace: Workspace,
    earlier: DataFrame | None = None,
    portal: Portal = surabaya.PORTAL,
    defaults: CrawlDefaults = CrawlDefaults(),
) -> None:
    """Append new listings from a micro-batch's usable pages to their snapshots, in ``fetch_id`` order.

    The store is the only state. A listing is rejected when its URL is a duplicate or its region's quota
    is full. Both conditions are permanent, so replaying a batch or repeating a page is idempotent.
    Reads are limited to the batch's own snapshots and pruned to their date partitions.
    """
    snapshot_predicate = _build_snapshot_predicate(batch)
    stored = read_stored_listings(workspace, earlier, only=snapshot_predicate)
    states = quotas.build_snapshot_states(
        settings.filter(snapshot_predicate), stored, portal, batch, defaults
    )
    listings = pages.explode_listings(pages.parse_listings(batch, portal))
    workspace.snapshots.append(
        materialize(
            admission.admit_new(listings, stored, states, ["fetch_id", "position"])
        )
    )


def _build_snapshot_predicate(batch: DataFrame) -> str:
    """Build a pushdown predicate on the batch's snapshot ids: an IN list, or a range if there are too many."""
    ids = batch.selectExpr("string(snapshot_id)").distinct().take(_MAX_IN_LIST_SIZE + 1)
    if len(ids) <= _MAX_IN_LIST_SIZE:
        return f"snapshot_id IN ({', '.join(snapshot_id for (snapshot_id,) in ids if snapshot_id) or 'NULL'})"
    min_id, max_id = batch.selectExpr("min(snapshot_id)", "max(snapshot_id)").first()
    return f"snapshot_id BETWEEN {min_id} AND {max_id}"


def ingest(
    page_log: DataFrame,
    settings: DataFrame,
    output_dir: str,
    earlier: DataFrame | None = None,
    portal: Portal = surabaya.PORTAL,
    defaults: CrawlDefaults = CrawlDefaults(),
) -> Stream:
    """Ingest listings as pages arrive, deduplicating by URL and enforcing quotas within each snapshot."""
    workspace = Workspace(page_log.sparkSession, output_dir)
    workspace.snapshots.check_columns()
    writer = for_each_batch(
        page_log,
        output_dir,
        lambda batch, _: ingest_batch(
            batch, settings, workspace, earlier, portal, defaults
        ),
    )
    return Stream(workspace.spark, writer, workspace.snapshots.read)


def _partial_counts(fetches: DataFrame) -> DataFrame:
    """Pre-aggregate hourly counts in each task. A streaming aggregate would wait for a watermark and drop late pages."""
    flagged = project(
        fetches,
        hour="unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600)",
        **{status: f"bigint(verdict = '{status}')" for status in _PAGE_STATUSES},
        blocked_at="if(verdict = 'blocked', unix_micros(fetched_at), NULL)",
    )
    aggregates = [
        *((status, "sum") for status in _PAGE_STATUSES),
        ("blocked_at", "min"),
    ]
    columns = flagged.columns

    def count_by_hour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by("hour").aggregate(
                aggregates
            ).rename_columns(columns).to_batches()

    return flagged.mapInArrow(count_by_hour, flagged.schema)


def monitor_page_health(
    page_log: DataFrame, output_dir: str, portal: Portal = surabaya.PORTAL
) -> Stream:
    """Count pages by ``verdict`` for each UTC hour, and record the time of the hour's first blocked fetch.

    Each micro-batch commits partial counts of its previously unseen pages, and the result sums them.
    Each page is therefore counted once, in its event-time hour, however late it arrives.
    """
    classified = pages.describe(page_log, portal).select(
        "fetch_id", "fetched_at", "verdict"
    )
    counts = append_to_files(
        _partial_counts(classified.dropDuplicates(["fetch_id"])), output_dir
    )

    def read_hourly_totals() -> DataFrame:
        return summarize(
            with_columns(counts.result(), hour_start="timestamp_seconds(hour)"),
            ["hour_start"],
            fetched=f"sum({' + '.join(_PAGE_STATUSES)})",
            **{status: f"sum({status})" for status in _PAGE_STATUSES},
            first_block_at="timestamp_micros(min(blocked_at))",
        )

    return Stream(counts.spark, counts.writer, read_hourly_totals)
