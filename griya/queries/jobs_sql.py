"""DuckDB SQL equivalents of the final outputs of the preparation jobs in ``griya.queries.jobs``."""

from griya.queries.cleaning_sql import (
    CLEANING_CTES,
    CLEANED,
    DATASET_COLUMNS,
    ROW_RULES,
    DEDUP_CTE,
    WITHIN_FENCES,
    fences,
    normalized_subquery,
)
from griya.queries.crawl_sql import collection_ctes
from griya.queries.features_sql import SPELLINGS
from griya.queries.files_sql import CSV_RECORDS, LATEST_SNAPSHOT
from griya.queries.inputs_sql import (
    ADVERT_COLUMNS,
    LISTINGS,
    csv_listings_cte,
    listings_cte,
)

PREPARE_DATASETS = f"{CLEANED} SELECT feed, row_id, {DATASET_COLUMNS} FROM final"

_CLEANED_FROM_FILES = f"""WITH {CSV_RECORDS},
delivered AS (
    SELECT records.*, if(source_name = 'broker', 'broker', 'portal') AS feed
    FROM records JOIN listing_files USING (file_id) WHERE source_name IN ('broker', {LATEST_SNAPSHOT})),
{csv_listings_cte("delivered")}, {CLEANING_CTES}"""

PREPARE_FROM_FILES = f"{_CLEANED_FROM_FILES} SELECT file_id, record_no, feed, {DATASET_COLUMNS} FROM final"

# The part of report_preparation_run that is independent of feature selection and the output folder.
FENCES_OF_DELIVERED_RECORDS = f"""{_CLEANED_FROM_FILES}
SELECT column_name, (SELECT count(*) FROM screened WHERE dropped_at IS NULL) AS n_rows, lower_fence, upper_fence,
       (SELECT count(*) FROM staged WHERE dropped_at = 'outlier') AS rows_removed,
       {LATEST_SNAPSHOT} AS input_scraping, 'broker' AS input_broker,
       (SELECT count(*) FROM delivered WHERE feed = 'portal') AS portal_records,
       (SELECT count(*) FROM delivered WHERE feed = 'broker') AS broker_records
FROM fences"""

# Row counts for validate_on_new_snapshot. New rows sort after all old rows, so deduplication keeps the old ones.
OLD_AND_NEW_POPULATIONS = f"""WITH
listings AS (
    WITH {LISTINGS}
    SELECT * REPLACE (row_number() OVER (ORDER BY is_new, arrival_no) AS arrival_no)
    FROM (SELECT *, snapshot_date IS NOT DISTINCT FROM max(snapshot_date) OVER () AS is_new FROM listings)),
{SPELLINGS}, {DEDUP_CTE},
screened AS (
    SELECT *, CASE WHEN arrival_no > first_no THEN 'duplicate' {ROW_RULES} END AS dropped_at
    FROM {normalized_subquery("sightings")}),
{fences("screened WHERE dropped_at IS NULL AND NOT is_new")}
SELECT if(is_new, 'new', 'holdout') AS population, (SELECT max(snapshot_date) FROM portal_listings) AS new_date,
       count(*) AS rows_read, count(*) FILTER (is_final) AS final_rows,
       if(is_new, final_rows, (final_rows + 4) // 5) AS n_scored
FROM (SELECT is_new, dropped_at IS NULL AND {WITHIN_FENCES} AS is_final FROM screened) GROUP BY is_new"""

COLLECT_THEN_PREPARE = f"""WITH arrivals AS MATERIALIZED (
    {collection_ctes("kept_pages", "crawl_rank")},
    dated AS (
        SELECT snapshot_id,
               coalesce(min(snapshot_date), make_timestamp(epoch_us(min(fetched_at)))::DATE) AS snapshot_date
        FROM page_log LEFT JOIN crawl_snapshots USING (snapshot_id)
        WHERE snapshot_id IN (SELECT snapshot_id FROM states s WHERE s.verdict = 'ok') GROUP BY snapshot_id)
    SELECT *, row_number() OVER (ORDER BY origin DESC, arrival) AS row_id
    FROM (SELECT 'stored' AS origin, row_id AS source_id, 0 AS position, row_id AS arrival, snapshot_id, snapshot_date,
                 {ADVERT_COLUMNS}, wilayah_scraping
          FROM portal_listings
          UNION ALL
          SELECT 'collected', fetch_id, position, arrival, snapshot_id, snapshot_date, {ADVERT_COLUMNS}, search_region
          FROM winners JOIN dated USING (snapshot_id))
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM dated)),
continued AS (SELECT row_id, snapshot_id, {ADVERT_COLUMNS}, wilayah_scraping FROM arrivals),
{listings_cte("continued")}, {CLEANING_CTES}
SELECT coalesce(origin, feed) AS origin, coalesce(source_id, row_id) AS source_id, coalesce(position, 0) AS position,
       snapshot_id, (SELECT max(snapshot_date) FROM arrivals) AS prepared_date, {DATASET_COLUMNS}
FROM (SELECT feed, row_id, {DATASET_COLUMNS} FROM final)
LEFT JOIN (SELECT 'portal' AS feed, row_id, origin, source_id, position, snapshot_id FROM arrivals)
    USING (feed, row_id)"""
