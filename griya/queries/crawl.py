"""Queries over stored search pages and listing collection quotas."""

from pyspark.sql import DataFrame, SparkSession

from griya.operators import admission, pages, quotas
from griya.operators.frames import project
from griya.plans import collect
from griya.queries.inputs import create_scratch_workspace
from griya.session import allow_duplicate_json_keys
from griya.sources.scratch import materialize
from griya.sources.tables import read_with_inferred_schema, read_portal, read_table


def _read_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(allow_duplicate_json_keys(spark), data_dir, "page_log")


def _read_crawl_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    other_dfs = (
        read_table(spark, data_dir, table_name)
        for table_name in ("crawl_snapshots", "portal_listings")
    )
    return [_read_page_log(spark, data_dir), *other_dfs]


def _read_pages_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.describe(_read_page_log(spark, data_dir), read_portal(spark, data_dir))


def _read_pages_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_listings(
        pages.deduplicate_pages(_read_page_log(spark, data_dir)),
        read_portal(spark, data_dir),
    )


def tag_pages_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each page with its requested district, region and page number, and its crawl rank."""
    tagged_df = _read_pages_with_metadata(spark, data_dir).select(
        "fetch_id", "snapshot_id", *pages.TAG_COLUMNS
    )
    return pages.with_crawl_rank(materialize(tagged_df.distinct()))


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as blocked, mismatched or usable without reading its HTML."""
    return (
        _read_pages_with_metadata(spark, data_dir)
        .select("fetch_id", "snapshot_id", "verdict")
        .distinct()
    )


def reassemble_page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each page's data payload by concatenating its unescaped script chunks."""
    return pages.reassemble_payloads(_read_page_log(spark, data_dir))


def explode_embedded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per well-formed advert object embedded in a page, with its JSON, slug and title."""
    return pages.explode_adverts(_read_page_log(spark, data_dir))


def extract_page_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract accepted listings from all usable pages for a backfill, ignoring quotas and page limits."""
    return pages.explode_listings(_read_pages_with_listings(spark, data_dir))


def trim_exhausted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each crawl's pages up to its page limit, three consecutive misses, or its first blocked page."""
    deduplicated_df = materialize(
        _read_pages_with_listings(spark, data_dir).drop("listings")
    )
    eligible_df = pages.with_kept_flag(
        deduplicated_df, read_table(spark, data_dir, "crawl_snapshots")
    ).filter("kept")
    return project(
        eligible_df,
        "fetch_id",
        "snapshot_id",
        "district",
        "page_number",
        "raw_listings",
        miss="raw_listings = 0",
    )


def check_resume_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether collection can resume for each snapshot, given its settings and stored rows."""
    page_log_df, settings_df, stored_df = _read_crawl_tables(spark, data_dir)
    states_df = quotas.build_snapshot_states(
        settings_df, stored_df, read_portal(spark, data_dir), page_log_df
    )
    return states_df.select(
        "snapshot_id", "stored_rows", "unknown_region_rows", "verdict"
    )


def quota_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's quota, stored row count and shortfall for snapshots that have settings."""
    settings_df, stored_df = (
        read_table(spark, data_dir, table_name)
        for table_name in ("crawl_snapshots", "portal_listings")
    )
    return quotas.compute_shortfalls(
        quotas.build_snapshot_states(
            settings_df, stored_df, read_portal(spark, data_dir)
        ).filter("listed")
    )


def quota_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 4,000 distinct adverts from the full archive, balanced across search regions."""
    return admission.quota_sample(
        read_table(spark, data_dir, "portal_listings"), read_portal(spark, data_dir)
    )


def collect_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job, resuming each snapshot from stored pages, and return the appended listings."""
    return collect.collect(
        _read_page_log(spark, data_dir),
        read_table(spark, data_dir, "crawl_snapshots"),
        create_scratch_workspace(spark).root,
        earlier=read_with_inferred_schema(spark, data_dir, "portal_listings"),
        portal=read_portal(spark, data_dir),
    )


def crawl_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page and advert outcomes per snapshot and region to explain why quotas were met or missed."""
    page_log_df, settings_df, stored_df = _read_crawl_tables(spark, data_dir)
    return collect.plan_collection(
        page_log_df, settings_df, stored_df, read_portal(spark, data_dir)
    ).yield_report()
