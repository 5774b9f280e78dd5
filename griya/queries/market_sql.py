"""DuckDB SQL that computes exact results for the queries in ``griya.queries.market``."""

from griya.queries.cleaning_sql import AUCTION, CLEANED, NONRESIDENTIAL, OUT_OF_AREA
from griya.queries.features_sql import LOCATED_ARCHIVE, SPELLINGS, haversine_km
from griya.queries.inputs_sql import VALID_COORDINATES, trimmed

DISTRICT_MARKET_SUMMARY = f"""{CLEANED}
SELECT kecamatan, count(*) AS listings, min(harga) AS min_harga, median(harga) AS median_harga, max(harga) AS max_harga,
       median(luas_tanah) AS median_luas_tanah, median(luas_bangunan) AS median_luas_bangunan,
       avg(jarak_ke_pusat_kota) AS mean_km
FROM final GROUP BY kecamatan"""

COMPARABLE_LISTINGS = f"""{CLEANED},
pinned AS MATERIALIZED (
    SELECT feed, row_id, harga, latitude, longitude, luas_tanah, luas_bangunan FROM final WHERE latitude IS NOT NULL),
pairs AS (
    SELECT a.feed, a.row_id, a.harga, b.feed AS comparable_feed, b.row_id AS comparable_row_id,
           b.harga AS comparable_harga,
           {haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS distance_km
    FROM pinned a JOIN pinned b ON (a.feed <> b.feed OR a.row_id <> b.row_id)
        AND 5 * abs(a.luas_tanah - b.luas_tanah) <= a.luas_tanah
        AND 5 * abs(a.luas_bangunan - b.luas_bangunan) <= a.luas_bangunan)
SELECT feed, row_id, (row_number() OVER (
           PARTITION BY feed, row_id
           ORDER BY distance_km, comparable_feed DESC, comparable_row_id))::INT AS comparable_no,
       harga, comparable_feed, comparable_row_id, comparable_harga, distance_km
FROM pairs QUALIFY comparable_no <= 5"""

ADVERTS_BY_HOUSE = f"""{CLEANED},
adverts AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY feed DESC, row_id) AS node FROM final),
matches AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM adverts a JOIN adverts b USING (luas_tanah, luas_bangunan)
    WHERE (a.kamar_tidur <> b.kamar_tidur OR a.kamar_mandi <> b.kamar_mandi) IS NOT TRUE
      AND coalesce({haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.05,
                   a.judul_listing = b.judul_listing AND {trimmed("a.judul_listing")} <> '')),
houses AS (
    WITH RECURSIVE reached(start, node) AS (
        SELECT node, node FROM adverts UNION SELECT start, other FROM reached JOIN matches USING (node))
    SELECT start AS node, min(node) AS house, count(*) AS n_listings FROM reached GROUP BY start)
SELECT own.feed, own.row_id, own.harga, head.feed AS house_feed, head.row_id AS house_row_id, n_listings
FROM houses JOIN adverts own ON own.node = houses.node JOIN adverts head ON head.node = house"""

SEARCH_REGION_AGREEMENT = f"""{LOCATED_ARCHIVE}
SELECT wilayah_scraping AS searched_region, coalesce(search_region, 'Tidak diketahui') AS located_region,
       count(*) AS listings, count(*) FILTER (asal_kecamatan = 'perkiraan_centroid_GPS') AS from_pin,
       count(*) / sum(count(*)) OVER (PARTITION BY wilayah_scraping) AS share
FROM located LEFT JOIN search_districts ON district = kecamatan
WHERE wilayah_scraping IN (SELECT search_region FROM search_districts)
GROUP BY 1, 2"""

SNAPSHOT_QUALITY_TREND = f"""WITH {SPELLINGS},
flagged AS (
    SELECT snapshot_date, nullif({trimmed("url_listing")}, '') AS url, {OUT_OF_AREA} AS is_foreign,
           {AUCTION} AS is_auction, {NONRESIDENTIAL} AS is_commercial, {VALID_COORDINATES} AS has_pin
    FROM portal_listings)
SELECT snapshot_date, count(*) AS n_rows, count(DISTINCT url) AS distinct_urls,
       count(DISTINCT url) FILTER (snapshot_date = first_date) AS new_urls,
       count(*) FILTER (is_foreign) AS out_of_area, count(*) FILTER (is_auction) AS auctions,
       count(*) FILTER (is_commercial) AS nonresidential, count(*) FILTER (NOT has_pin) AS without_pin
FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY url) AS first_date FROM flagged)
GROUP BY snapshot_date"""
