"""Deduplicate, classify and parse stored search pages, and apply crawl limits.

Duplicate deliveries of a page have the same ``fetch_id`` and identical values. ``deduplicate_pages``
shuffles very few non-duplicate pages, so most of the HTML in a large archive is never shuffled.
"""

import re

from pyspark.sql import DataFrame

from griya.functions import json_values as js
from griya.functions import payloads
from griya.functions.advert_fields import ALL_PATHS
from griya.functions.sql import case_when, let, literal, lookup
from griya.functions.text import contains_any, lower_or_empty
from griya.market import CrawlDefaults, Portal
from griya.operators.adverts import build_listing_struct
from griya.operators.bloom import BloomFilter
from griya.operators.frames import (
    with_columns,
    filter_without_pushdown,
    join_lookup,
    project,
    repartition_small_input,
    summarize,
)
from griya.operators.ranking import BLOCK_ROWS, number_rows, running_total

# HTTP statuses and title keywords that indicate the portal has blocked the crawler.
BLOCKING_STATUSES = (403, 429)
BLOCKING_TITLES = ("just a moment", "captcha", "challenge")

MAX_CONSECUTIVE_MISSES = 3
CRAWL_ORDER = ("page_number", "slot", "region_ord", "fetch_id")
TAG_COLUMNS = ("district", "search_region", "region_ord", "slot", "page_number")

_CRAWL_POSITION = f"struct({', '.join(CRAWL_ORDER)})"


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``fetch_id``, using a Bloom filter of duplicate ids to shuffle only candidate rows."""
    duplicate_ids = (
        summarize(pages, ["fetch_id"], n="count(*)").filter("n > 1").select("fetch_id")
    )
    unique, candidates = BloomFilter.of(
        duplicate_ids, expected=pages.count() // 2
    ).split(pages)
    return unique.unionByName(candidates.dropDuplicates(["fetch_id"]))


def describe(pages: DataFrame, portal: Portal) -> DataFrame:
    """Add each page's search metadata (``TAG_COLUMNS``, null if the search is unknown) and ``verdict``.

    The verdict is 'blocked', 'mismatched' (the response does not match the search) or 'usable'.
    """
    url_pattern = literal(
        rf"{re.escape(portal.sale_path)}([^/]*)/rumah/\?page=([0-9]{{1,9}})\z"
    )
    searches = {
        search.slug: {
            **search._asdict(),
            "title_word": next(iter(search.district.lower().split()), ""),
        }
        for search in portal.searches
    }
    search_type = "struct<district: string, search_region: string, region_ord: int, slot: int, title_word: string>"
    search = lookup(
        f"regexp_extract(request_url, {url_pattern}, 1)", searches, search_type
    )
    numbered = with_columns(
        pages,
        _number=f"regexp_extract(request_url, {url_pattern}, 2)",
        _title=lower_or_empty("title"),
    )
    matched = with_columns(numbered, _search=f"if(_number <> '', {search}, NULL)")
    verdict_rules = {
        "blocked": f"status IN {BLOCKING_STATUSES} OR {contains_any('_title', BLOCKING_TITLES)}",
        "usable": f"""status = 200 AND contains(final_url, {literal(portal.sale_path)})
                      AND contains(_title, _search.title_word)""",
    }
    return with_columns(
        matched,
        **{tag: f"_search.{tag}" for tag in TAG_COLUMNS[:-1]},
        page_number="if(_search IS NULL, NULL, int(_number))",
        verdict=case_when(verdict_rules, otherwise="mismatched"),
    ).drop("_number", "_title", "_search")


def with_crawl_rank(pages: DataFrame) -> DataFrame:
    """Number the tagged pages of each snapshot in crawl order. Expects materialized, deduplicated pages."""
    order = [f"coalesce({column}, -1)" for column in CRAWL_ORDER]
    ranked = running_total(
        pages, "crawl_rank", "int(district IS NOT NULL)", order, ["snapshot_id"]
    )
    return with_columns(ranked, crawl_rank="if(district IS NULL, NULL, crawl_rank)")


def reassemble_payloads(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its ``payload`` and its ``chunks`` and ``bad_chunks`` counts."""
    raw_chunks = project(
        repartition_small_input(deduplicate_pages(pages)),
        "fetch_id",
        raw=payloads.extract_raw_chunks("html"),
    )
    decoded = with_columns(
        raw_chunks, texts=f"transform(raw, chunk -> {payloads.unescape_chunk('chunk')})"
    )
    return project(
        decoded,
        "fetch_id",
        chunks="size(raw)",
        bad_chunks="size(filter(texts, text -> text IS NULL))",
        payload="array_join(zip_with(texts, raw, (text, chunk) -> coalesce(text, chunk)), '')",
    )


def explode_adverts(pages: DataFrame) -> DataFrame:
    """Explode distinct pages into one row per advert, with its 1-based ``position``, slug, title and JSON."""
    page_payloads = project(
        repartition_small_input(deduplicate_pages(pages)),
        "fetch_id",
        payload=payloads.payload("html"),
    )
    exploded = page_payloads.selectExpr(
        "fetch_id",
        f"posexplode({payloads.extract_adverts('payload')}) AS (place, object)",
    )
    return project(
        with_columns(exploded, heading=js.fields("object.advert", "slug", "title")),
        "fetch_id",
        position="place + 1",
        slug=js.string("heading.slug"),
        title=js.string("heading.title"),
        listing_json="string(object.advert)",
    )


def parse_listings(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return tagged pages with their tags, verdict, ``raw_listings`` count and parsed ``listings`` array.

    Rejected adverts become nulls in the array to preserve positions. Only usable pages are parsed.
    """
    tagged = filter_without_pushdown(
        describe(repartition_small_input(pages), portal), "district IS NOT NULL"
    )
    adverts_expr = payloads.extract_adverts(
        payloads.payload("if(verdict = 'usable', html, NULL)")
    )
    listing_expr = let(
        "advert",
        js.fields("object.advert", *ALL_PATHS),
        build_listing_struct("advert", "object.source", portal),
    )
    return project(
        with_columns(tagged, objects=adverts_expr),
        "fetch_id",
        "snapshot_id",
        *TAG_COLUMNS,
        "verdict",
        raw_listings="size(objects)",
        listings=f"transform(objects, object -> {listing_expr})",
    )


def explode_listings(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the output of ``parse_listings`` into one row per accepted listing, with its search region.

    Uses ``posexplode_outer`` because ``posexplode`` makes the optimizer infer a filter that reparses every page.
    """
    exploded = pages.selectExpr(
        "fetch_id",
        "snapshot_id",
        "search_region",
        *extra_columns,
        "posexplode_outer(listings) AS (place, listing)",
    )
    return exploded.filter("listing IS NOT NULL").selectExpr(
        "fetch_id",
        "place + 1 AS position",
        "snapshot_id",
        "listing.*",
        "search_region AS wilayah_scraping",
        *extra_columns,
    )


def with_kept_flag(
    pages: DataFrame,
    settings: DataFrame,
    defaults: CrawlDefaults = CrawlDefaults(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Flag pages within the crawl limits as ``kept``. Expects materialized, deduplicated, tagged pages.

    A district stops at the page cap or after three consecutive pages without adverts, and the whole
    snapshot stops at the first blocked page before that point. The limits are aggregated and
    joined back, so no single task has to hold all pages of a snapshot or district.
    """
    district_keys = ["snapshot_id", "district"]
    page_metadata = pages.select(
        *district_keys, *CRAWL_ORDER, "verdict", "raw_listings"
    )
    numbered = number_rows(
        page_metadata, "turn", CRAWL_ORDER, district_keys, block_rows=block_rows
    )
    misses = numbered.filter("raw_listings = 0").selectExpr(
        *district_keys,
        "verdict",
        f"{_CRAWL_POSITION} AS at",
        f"explode(sequence(turn, turn + {MAX_CONSECUTIVE_MISSES - 1})) AS streak_end",
    )
    streaks = summarize(
        misses,
        [*district_keys, "streak_end"],
        exhausted_at=f"if(count(*) = {MAX_CONSECUTIVE_MISSES}, max(at), NULL)",
        blocked_at="min(if(verdict = 'blocked', at, NULL))",
    )
    district_limits = summarize(
        streaks,
        district_keys,
        exhausted_at="min(exhausted_at)",
        blocked_at="min(blocked_at)",
    )
    snapshot_limits = summarize(
        district_limits.unionByName(
            settings.select("snapshot_id", "max_pages"), allowMissingColumns=True
        ),
        ["snapshot_id"],
        _cap="max(max_pages)",
        _blocked_at="min(if(blocked_at > exhausted_at, NULL, blocked_at))",
        _exhausted_at="map_from_entries(collect_list(if(exhausted_at IS NULL, NULL, struct(district, exhausted_at))))",
    )
    exceeds_limits = f"""page_number > coalesce(_cap, {defaults.max_pages})
        OR {_CRAWL_POSITION} > try_element_at(_exhausted_at, district) OR {_CRAWL_POSITION} >= _blocked_at"""
    joined = join_lookup(
        pages, snapshot_limits, ["snapshot_id"], spread_by="fetch_id", how="left"
    )
    return with_columns(joined, kept=f"({exceeds_limits}) IS NOT TRUE").drop(
        "_cap", "_blocked_at", "_exhausted_at"
    )
