"""DuckDB SQL for the final results of the ``griya.queries.streams`` queries that need no fitted model."""

from griya.queries.cleaning_sql import (
    ARCHIVE_FENCES,
    DATASET_COLUMNS,
    ENRICHMENT,
    ROW_RULES,
    DEDUP_CTE,
    WITHIN_FENCES,
    normalized_subquery,
)
from griya.queries.crawl_sql import NEW_LISTINGS, PAGES, collection_ctes
from griya.queries.features_sql import SPELLINGS
from griya.queries.inputs_sql import LISTINGS

STREAM_INCREMENTAL_INGEST = (
    f"{collection_ctes('judged_pages', 'fetch_id')} {NEW_LISTINGS}"
)

STREAM_PAGE_HEALTH = f"""WITH {PAGES}
SELECT date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start, count(*) AS fetched,
       count(*) FILTER (verdict = 'usable') AS usable, count(*) FILTER (verdict = 'mismatched') AS mismatched,
       count(*) FILTER (verdict = 'blocked') AS blocked,
       min(make_timestamp(epoch_us(fetched_at))) FILTER (verdict = 'blocked') AS first_block_at
FROM judged_pages GROUP BY ALL"""

STREAM_DEDUPLICATE_LISTINGS = f"""WITH {LISTINGS}, {DEDUP_CTE}
SELECT row_id, s.snapshot_date, s.url_listing, s.judul_listing, stored.harga
FROM sightings s JOIN portal_listings stored USING (row_id) WHERE feed = 'portal' AND arrival_no = first_no"""

STREAM_CLEAN_LISTINGS = f"""WITH {LISTINGS}, {SPELLINGS}, {ARCHIVE_FENCES},
survivors AS (
    SELECT * FROM {normalized_subquery("listings")} WHERE feed = 'broker' AND CASE {ROW_RULES} END IS NULL AND {WITHIN_FENCES}),
{ENRICHMENT}
SELECT row_id, {DATASET_COLUMNS} FROM final"""
