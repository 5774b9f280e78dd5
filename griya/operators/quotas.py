"""Compute regional quotas for each snapshot and check whether its collection can resume."""

from pyspark.sql import DataFrame

from griya.functions.sql import array, case_when, literal, lookup, struct
from griya.market import CrawlDefaults, Portal
from griya.operators.frames import with_columns, project, union_by_name, summarize
from griya.schema import DataError

MIN_TARGET_ROWS = 5


def quota(target: str, region_index: int, region_count: int) -> str:
    """Build a SQL expression for a region's share of a target. The remainder goes to the first regions."""
    return f"({target} div {region_count} + int({region_index} < {target} % {region_count}))"


def build_snapshot_states(
    settings: DataFrame,
    stored_listings: DataFrame,
    portal: Portal,
    pages: DataFrame | None = None,
    defaults: CrawlDefaults = CrawlDefaults(),
) -> DataFrame:
    """Build one row per snapshot that has settings, stored listings or pages, in a single aggregation.

    ``regions`` holds each region's quota and stored row count. ``verdict`` is 'ok' if collection can
    resume, otherwise 'bad_settings', 'bad_region' or 'over_quota'. A snapshot without settings uses
    ``defaults`` and the date of its stored listings, falling back to the date of its first page.
    """
    region_names = portal.regions
    if not region_names:
        raise DataError("Quotas need at least one search region.")
    region_index = lookup(
        "wilayah_scraping", {name: i for i, name in enumerate(region_names)}, "int"
    )
    inputs = [
        project(
            settings,
            "snapshot_id",
            "target_rows",
            "max_pages",
            listed_on="snapshot_date",
        ),
        project(
            stored_listings,
            "snapshot_id",
            stored_on="snapshot_date",
            region_no=f"coalesce({region_index}, -1)",
        ),
    ]
    if pages is not None:
        utc_date = "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))"
        inputs.append(project(pages, "snapshot_id", fetched_on=utc_date))
    target = f"coalesce(max(target_rows), {defaults.target_rows})"
    states = summarize(
        union_by_name(inputs),
        ["snapshot_id"],
        listed="count(listed_on) > 0",
        snapshot_date=f"coalesce(min(listed_on), min(stored_on), {'NULL' if pages is None else 'min(fetched_on)'})",
        target=target,
        page_cap=f"coalesce(max(max_pages), {defaults.max_pages})",
        stored_rows="count(region_no)",
        unknown_region_rows="count_if(region_no = -1)",
        regions=array(
            struct(
                search_region=literal(name),
                quota=quota(target, i, len(region_names)),
                stored_rows=f"count_if(region_no = {i})",
            )
            for i, name in enumerate(region_names)
        ),
    )
    rejection_rules = {
        "bad_settings": f"target < {MIN_TARGET_ROWS} OR page_cap < 1",
        "bad_region": "unknown_region_rows > 0",
        "over_quota": "exists(regions, region -> region.stored_rows > region.quota)",
    }
    return with_columns(states, verdict=case_when(rejection_rules, otherwise="ok"))


def compute_shortfalls(states: DataFrame) -> DataFrame:
    """Return the quota, stored row count and shortfall per region for snapshots with a valid target."""
    regions = states.filter(f"target >= {MIN_TARGET_ROWS}").selectExpr(
        "snapshot_id", "inline(regions)"
    )
    return with_columns(regions, shortfall="greatest(quota - stored_rows, 0)")


def get_regions_under_quota(states: DataFrame) -> DataFrame:
    """Return the under-quota regions of resumable snapshots, with the remaining quota in ``room``."""
    regions = states.filter("verdict = 'ok'").selectExpr(
        "snapshot_id", "snapshot_date", "inline(regions)"
    )
    return regions.filter("stored_rows < quota").selectExpr(
        "snapshot_id",
        "snapshot_date",
        "search_region AS wilayah_scraping",
        "quota - stored_rows AS room",
    )
