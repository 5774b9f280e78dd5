"""Collection job: extract new listings from stored search pages, subject to each snapshot's regional quotas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from griya import surabaya
from griya.market import CrawlDefaults, Portal
from griya.operators import admission, pages, quotas
from griya.operators.frames import broadcast_if_small, project, union_by_name, summarize
from griya.schema import LISTING_COLUMNS, DataError
from griya.sources.scratch import materialize
from griya.sources.workspace import Workspace

_STATE_COLUMNS = ("snapshot_id", "url_listing", "wilayah_scraping")


@dataclass(frozen=True)
class Collection:
    """The result of a crawl: its deduplicated, tagged pages and the listings to append."""

    pages: DataFrame
    admitted: DataFrame

    def yield_report(self) -> DataFrame:
        """Count pages and adverts by outcome, per snapshot and search region."""
        region_keys = ["snapshot_id", "search_region"]
        page_metrics = {
            "fetched_pages": "1",
            "blocked_pages": "int(verdict = 'blocked')",
            "mismatched_pages": "int(verdict = 'mismatched')",
            "kept_pages": "int(kept)",
            "raw_listings": "if(kept, raw_listings, 0)",
            "rejected": "if(kept, size(filter(listings, listing -> listing IS NULL)), 0)",
        }
        admissions = project(
            self.admitted, "snapshot_id", search_region="wilayah_scraping", admitted="1"
        )
        totals = {
            name: f"coalesce(sum({name}), 0)" for name in (*page_metrics, "admitted")
        }
        report = summarize(
            union_by_name(
                [project(self.pages, *region_keys, **page_metrics), admissions]
            ),
            region_keys,
            **totals,
        )
        return project(report, "*", passed_over="raw_listings - rejected - admitted")


def plan_collection(
    page_log: DataFrame,
    settings: DataFrame,
    stored_listings: DataFrame,
    portal: Portal = surabaya.PORTAL,
    defaults: CrawlDefaults = CrawlDefaults(),
) -> Collection:
    """Determine which listings the pages add to ``stored_listings``, without writing any output.

    The HTML is scanned twice to isolate duplicate pages, and parsed once with minimal shuffling. Later
    steps use only the extracted listings and the stored URLs of snapshots that have pages.
    """
    parsed_pages = materialize(
        pages.parse_listings(pages.deduplicate_pages(page_log), portal)
    )
    states = quotas.build_snapshot_states(
        settings, stored_listings, portal, page_log, defaults
    )
    flagged_pages = pages.with_kept_flag(parsed_pages, settings, defaults)
    listings = pages.explode_listings(
        flagged_pages.filter("kept"), "page_number", "slot", "region_ord"
    )
    existing = stored_listings.join(
        broadcast_if_small(parsed_pages.select("snapshot_id").distinct()),
        "snapshot_id",
        "left_semi",
    )
    return Collection(
        flagged_pages,
        admission.admit_new(
            listings, existing, states, [*pages.CRAWL_ORDER, "position"]
        ),
    )


def read_stored_listings(
    workspace: Workspace, earlier: DataFrame | None, only: str | None = None
) -> DataFrame:
    """Union the workspace's stored listings with the externally collected listings in ``earlier``.

    ``only`` is a predicate on ``snapshot_id``. Only workspace rows supply a date for snapshots without settings.
    """
    workspace_listings = (
        workspace.snapshots.read_snapshots(only) if only else workspace.snapshots.read()
    )
    if (
        earlier is not None
        and tuple(c for c in earlier.columns if c in LISTING_COLUMNS) != LISTING_COLUMNS
    ):
        raise DataError(
            f"To be resumed, stored listings need the columns {', '.join(LISTING_COLUMNS)} in this order."
        )
    external_dfs = (
        []
        if earlier is None
        else [earlier.filter(only or "true").select(*_STATE_COLUMNS)]
    )
    return union_by_name(
        [workspace_listings.select(*_STATE_COLUMNS, "snapshot_date"), *external_dfs]
    )


def collect(
    page_log: DataFrame,
    settings: DataFrame,
    output_dir: str,
    earlier: DataFrame | None = None,
    portal: Portal = surabaya.PORTAL,
    defaults: CrawlDefaults = CrawlDefaults(),
) -> DataFrame:
    """Resume every valid snapshot, then append and return the newly admitted listings.

    Seen URLs and counts are rebuilt from the stored rows, so a rerun adds exactly the rows an
    interrupted run missed. Rejected snapshots and regional shortfalls are published as reports.
    """
    workspace = Workspace(page_log.sparkSession, output_dir)
    workspace.snapshots.check_columns()
    collection = plan_collection(
        page_log, settings, read_stored_listings(workspace, earlier), portal, defaults
    )
    admitted = materialize(collection.admitted)
    workspace.snapshots.append(admitted)
    states = quotas.build_snapshot_states(
        settings, read_stored_listings(workspace, earlier), portal, page_log, defaults
    )
    states = materialize(states)
    workspace.reports.publish(
        {
            "refused_snapshots": states.filter("verdict <> 'ok'").drop(
                "regions", "listed"
            ),
            "quotas": quotas.compute_shortfalls(states.filter("verdict = 'ok'")),
        }
    )
    return admitted.select("snapshot_id", "fetch_id", *LISTING_COLUMNS)
