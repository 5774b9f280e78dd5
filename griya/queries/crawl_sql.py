"""DuckDB SQL equivalents of the queries in ``griya.queries.crawl``."""

from griya.queries.adverts_sql import flattened_cte, json_string_at
from griya.queries.inputs_sql import ADVERT_COLUMNS, SPACE, trimmed

PAGES = r"""
fetches AS (
    SELECT *, regexp_extract(request_url, '/jual/surabaya/([^/]*)/rumah/\?page=([0-9]{1,9})$', ['slug', 'n']) AS asked
    FROM (SELECT DISTINCT * FROM page_log)),
judged_pages AS (
    SELECT fetch_id, snapshot_id, fetched_at, district, search_region, region_ord, slot,
           if(district IS NULL, NULL, asked.n)::INTEGER AS page_number,
           CASE WHEN status IN (403, 429)
                     OR regexp_matches(lower(title), 'just a moment|captcha|challenge') THEN 'blocked'
                WHEN status IS DISTINCT FROM 200 OR coalesce(final_url, '') NOT LIKE '%/jual/surabaya/%'
                     OR district IS NULL
                     OR NOT contains(lower(coalesce(title, '')), lower(split_part(district, ' ', 1)))
                THEN 'mismatched' ELSE 'usable' END AS verdict
    FROM fetches LEFT JOIN search_districts s ON s.slug = if(asked.n <> '', asked.slug, NULL)),
ranked_pages AS (
    SELECT *, if(district IS NULL, NULL, row_number() OVER (
                  PARTITION BY snapshot_id ORDER BY page_number NULLS LAST, slot, region_ord, fetch_id)) AS crawl_rank
    FROM judged_pages)"""

_PAYLOADS = rf"""
payloads AS (
    SELECT fetch_id, len(found)::INTEGER AS chunks,
           len(list_filter(found, lambda c: NOT json_valid('"' || c || '"')))::INTEGER AS bad_chunks,
           coalesce(array_to_string(list_transform(found, lambda c:
               CASE WHEN json_valid('"' || c || '"') THEN json_extract_string('"' || c || '"', '$') ELSE c END),
               ''), '') AS payload
    FROM (SELECT DISTINCT fetch_id,
                 regexp_extract_all(coalesce(html, ''), 'self\.__next_f\.push\(\[1,{SPACE}*"(.*?)"\]\)', 1) AS found
          FROM page_log))"""

# Finds the end of each embedded JSON object by matching braces from its anchor, ignoring braces inside strings.
_EMBEDDED = r"""
anchors AS (
    SELECT fetch_id, piece_no, '{"slug":"' || array_to_string(pieces[piece_no:], '{"slug":"') AS rest
    FROM (SELECT fetch_id, pieces, generate_subscripts(pieces, 1) AS piece_no
          FROM (SELECT fetch_id, string_split(payload, '{"slug":"') AS pieces FROM payloads))
    WHERE piece_no > 1 AND regexp_matches(rest, '^\{"slug":"/properti/[^"]*hos[0-9]+[^"]*"')),
scanned AS MATERIALIZED (
    SELECT fetch_id, piece_no,
           regexp_extract_all(left(rest, 35000), '(?s)(?:"(?:[^"\\]|\\.)*"|[^"{}])*[{}]|.+') AS stretches
    FROM anchors),
closed AS (
    SELECT fetch_id, piece_no, min(stretch_no) AS last_stretch
    FROM (SELECT *, sum(CASE right(stretch, 1) WHEN '{' THEN 1 WHEN '}' THEN -1 END)
                        OVER (PARTITION BY fetch_id, piece_no ORDER BY stretch_no) AS depth
          FROM (SELECT fetch_id, piece_no, unnest(stretches) AS stretch, generate_subscripts(stretches, 1) AS stretch_no
                FROM scanned))
    WHERE depth = 0 GROUP BY ALL),
embedded AS (
    SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY piece_no))::INTEGER AS position, payload
    FROM (SELECT fetch_id, piece_no, array_to_string(stretches[:last_stretch], '') AS payload
          FROM scanned JOIN closed USING (fetch_id, piece_no))
    WHERE json_valid(payload))"""

_ELIGIBLE_PAGES = """
streaks AS (
    SELECT *, sum(miss::INTEGER) OVER (
                  PARTITION BY snapshot_id, district ORDER BY crawl_rank ROWS 2 PRECEDING) = 3 AS third
    FROM (SELECT p.*, if(verdict = 'usable', coalesce(n, 0), 0)::INTEGER AS raw_listings, raw_listings = 0 AS miss
          FROM ranked_pages p
          LEFT JOIN crawl_snapshots USING (snapshot_id)
          LEFT JOIN (SELECT fetch_id, count(*) AS n FROM embedded GROUP BY ALL) USING (fetch_id)
          WHERE page_number <= coalesce(max_pages, 250))),
unskipped AS (
    SELECT * FROM streaks
    QUALIFY (crawl_rank > min(crawl_rank) FILTER (third) OVER (PARTITION BY snapshot_id, district)) IS NOT TRUE),
kept_pages AS (
    SELECT * FROM unskipped
    QUALIFY NOT bool_or(verdict = 'blocked') OVER (PARTITION BY snapshot_id ORDER BY crawl_rank))"""

_REGIONS = """
regions AS (
    SELECT search_region, row_number() OVER (ORDER BY min(region_ord), search_region) - 1 AS place,
           count(*) OVER () AS n_regions
    FROM search_districts GROUP BY search_region)"""

_RESUME_STATES = f"""{_REGIONS},
snapshots AS (
    SELECT snapshot_id, coalesce(target_rows, 4000) AS target, coalesce(max_pages, 250) AS page_cap
    FROM (SELECT snapshot_id FROM crawl_snapshots UNION SELECT snapshot_id FROM portal_listings
          UNION SELECT snapshot_id FROM page_log)
    LEFT JOIN crawl_snapshots USING (snapshot_id)),
quotas AS (
    SELECT snapshot_id, target, search_region, quota, count(row_id) AS stored_rows
    FROM (SELECT * FROM snapshots, LATERAL (
              SELECT search_region, target // n_regions + (place < target % n_regions)::INTEGER AS quota FROM regions))
    LEFT JOIN (SELECT snapshot_id, wilayah_scraping AS search_region, row_id FROM portal_listings)
        USING (snapshot_id, search_region)
    GROUP BY ALL),
states AS (
    SELECT snapshot_id, count(row_id) AS stored_rows, count(row_id) - count(place) AS unknown_region_rows,
           CASE WHEN target < 5 OR page_cap < 1 THEN 'bad_settings' WHEN unknown_region_rows > 0 THEN 'bad_region'
                WHEN snapshot_id IN (SELECT snapshot_id FROM quotas q WHERE q.stored_rows > quota) THEN 'over_quota'
                ELSE 'ok' END AS verdict
    FROM snapshots LEFT JOIN portal_listings USING (snapshot_id) LEFT JOIN regions ON search_region = wilayah_scraping
    GROUP BY snapshot_id, target, page_cap)"""

# Selects ``winners`` from ``candidates``. Each iteration drops candidates whose region has already met its quota.
_QUOTA_ALLOCATION = """
passes(pass, arrival, snapshot_id, url_listing, search_region, room) AS (
    SELECT 0, arrival, snapshot_id, url_listing, search_region, room FROM candidates
    UNION ALL
    SELECT pass + 1, arrival, snapshot_id, url_listing, search_region, room
    FROM (SELECT *, (arrival = min(arrival) OVER (PARTITION BY snapshot_id, url_listing))::INTEGER AS is_first
          FROM passes WHERE pass < (SELECT count(*) FROM regions))
    QUALIFY sum(is_first) OVER (PARTITION BY snapshot_id, search_region ORDER BY arrival) - is_first < room),
winners AS (
    SELECT * FROM candidates WHERE arrival IN (
        SELECT min(arrival) FROM passes WHERE pass = (SELECT count(*) FROM regions)
        GROUP BY snapshot_id, url_listing))"""

_EXTRACTION = f"{PAGES}, {_PAYLOADS}, {_EMBEDDED}, {flattened_cte('embedded')}"


def collection_ctes(pages_table: str, order: str) -> str:
    """Build a WITH clause ending in ``winners``: the listings accepted from ``pages_table`` in the given page order."""
    return f"""WITH RECURSIVE {_EXTRACTION}, {_ELIGIBLE_PAGES}, {_RESUME_STATES},
candidates AS (
    SELECT row_number() OVER (ORDER BY snapshot_id, {order}, position) AS arrival, quota - stored_rows AS room,
           snapshot_id, fetch_id, position, {ADVERT_COLUMNS}, search_region
    FROM flattened JOIN {pages_table} USING (fetch_id) JOIN quotas USING (snapshot_id, search_region)
    ANTI JOIN portal_listings USING (snapshot_id, url_listing)
    WHERE reason IS NULL AND verdict = 'usable'
      AND snapshot_id IN (SELECT snapshot_id FROM states s WHERE s.verdict = 'ok')),
{_QUOTA_ALLOCATION}"""


NEW_LISTINGS = f"SELECT snapshot_id, fetch_id, {ADVERT_COLUMNS}, search_region AS wilayah_scraping FROM winners"

TAG_PAGES_WITH_REGION = f"""WITH {PAGES}
SELECT fetch_id, snapshot_id, district, search_region, region_ord, slot, page_number, crawl_rank FROM ranked_pages"""

CLASSIFY_PAGES = f"WITH {PAGES} SELECT fetch_id, snapshot_id, verdict FROM judged_pages"

REASSEMBLE_PAGE_PAYLOADS = f"WITH {_PAYLOADS} SELECT * FROM payloads"

# Excludes listing_json because its whitespace and key order are not guaranteed.
EMBEDDED_LISTING_HEADINGS = f"""WITH {_PAYLOADS}, {_EMBEDDED}
SELECT fetch_id, position, {json_string_at("payload", "$.slug")} AS slug, {json_string_at("payload", "$.title")} AS title
FROM embedded"""

EXTRACT_PAGE_LISTINGS = f"""WITH {_EXTRACTION}
SELECT fetch_id, position, snapshot_id, {ADVERT_COLUMNS}, search_region AS wilayah_scraping
FROM flattened JOIN judged_pages USING (fetch_id) WHERE verdict = 'usable' AND reason IS NULL"""

TRIM_EXHAUSTED_PAGES = f"""WITH {PAGES}, {_PAYLOADS}, {_EMBEDDED}, {_ELIGIBLE_PAGES}
SELECT fetch_id, snapshot_id, district, page_number, raw_listings, miss FROM kept_pages"""

CHECK_RESUME_STATE = f"WITH {_RESUME_STATES} SELECT * FROM states"

QUOTA_SHORTFALL = f"""WITH {_RESUME_STATES}
SELECT snapshot_id, search_region, quota, stored_rows, greatest(quota - stored_rows, 0) AS shortfall
FROM quotas SEMI JOIN crawl_snapshots USING (snapshot_id) WHERE target >= 5"""

QUOTA_SAMPLE = f"""WITH RECURSIVE {_REGIONS},
candidates AS (
    SELECT * FROM (
        SELECT row_id AS arrival, 0 AS snapshot_id, {trimmed("url_listing")} AS url_listing, search_region,
               4000 // n_regions + (place < 4000 % n_regions)::INTEGER AS room
        FROM portal_listings JOIN regions ON search_region = wilayah_scraping)
    WHERE url_listing <> ''),
{_QUOTA_ALLOCATION}
SELECT arrival AS row_id, url_listing, search_region AS wilayah_scraping,
       row_number() OVER (PARTITION BY search_region ORDER BY arrival) AS region_rank
FROM winners"""

COLLECT_LISTINGS = f"{collection_ctes('kept_pages', 'crawl_rank')} {NEW_LISTINGS}"

CRAWL_YIELD_REPORT = f"""{collection_ctes("kept_pages", "crawl_rank")}
SELECT *, raw_listings - rejected - admitted AS passed_over
FROM (
    SELECT p.snapshot_id, p.search_region, count(*) AS fetched_pages,
           count(*) FILTER (p.verdict = 'blocked') AS blocked_pages,
           count(*) FILTER (p.verdict = 'mismatched') AS mismatched_pages,
           count(k.fetch_id) AS kept_pages, coalesce(sum(k.raw_listings), 0)::BIGINT AS raw_listings,
           coalesce(sum(refused.n), 0)::BIGINT AS rejected, coalesce(sum(taken.n), 0)::BIGINT AS admitted
    FROM judged_pages p
    LEFT JOIN kept_pages k ON k.fetch_id = p.fetch_id
    LEFT JOIN (SELECT fetch_id, count(reason) AS n FROM flattened GROUP BY ALL) refused
        ON refused.fetch_id = if(k.miss, NULL, k.fetch_id)
    LEFT JOIN (SELECT fetch_id, count(*) AS n FROM winners GROUP BY ALL) taken ON taken.fetch_id = p.fetch_id
    WHERE p.district IS NOT NULL
    GROUP BY ALL)"""
