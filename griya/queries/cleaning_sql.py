"""DuckDB reference queries for ``griya.queries.cleaning`` and the full cleaning pipeline."""

from griya.queries.features_sql import RATIOS, SPELLINGS, location_cte, condition_cte
from griya.queries.inputs_sql import (
    ADVERT_COLUMNS,
    LISTINGS,
    NUMBERS,
    SPACE,
    VALID_COORDINATES,
    WORD_END,
    WORD_START,
    render_per_column,
    has_phrase,
    trimmed,
)

SIZES = ("harga", "luas_tanah", "luas_bangunan")
DATASET_COLUMNS = """judul_listing, harga, luas_tanah, luas_bangunan, kamar_tidur, kamar_mandi, lantai, carport,
    furnished, kondisi_properti, keamanan, taman, latitude, longitude, kecamatan, jarak_ke_pusat_kota,
    rasio_bangunan_tanah, luas_bangunan_per_lantai, sumber_data"""

_TOWNS = "Mojokerto|Sidoarjo|Gresik|Lamongan|Bangkalan|Mojosari|Krian"
_LOCAL_ADDRESS = f"""regexp_matches(lower(coalesce(alamat_teks, '')),
    '{WORD_START}(' || (SELECT string_agg(regexp_escape(spelling), '|') FROM spellings)
    || '){SPACE}*,{SPACE}*(kota{SPACE}+)?surabaya{WORD_END}')"""
OUT_OF_AREA = f"""CASE WHEN {has_phrase("alamat_teks", _TOWNS)} THEN true
    WHEN {has_phrase("judul_listing", _TOWNS)} THEN NOT {_LOCAL_ADDRESS} ELSE false END"""

AUCTION = has_phrase("judul_listing", "lelang|sita|sitaan|disita|penyitaan|eksekusi")

_LEADING_CLAUSE = f"""regexp_replace(lower(judul_listing),
    '(?s)({WORD_START})(?:cocok|dekat|untuk|utk|unt|bisa|potensi|ada){WORD_END}.*', '\\1')"""
NONRESIDENTIAL = has_phrase(
    _LEADING_CLAUSE,
    r"rumah\s+(kost?(-kosan)?|homestay|gudang)|kost?(-kosan)?\s+(aktif|eksklusif|investment)|eks\s+penginapan"
    r"|^((di\s*jual|jual|sewa)\s*(/\s*jual)?\s+)?(hotel|apartemen|ruko|gedung)".replace(
        r"\s", SPACE
    ),
)

MEETS_MINIMUM_BOUNDS = """coalesce(harga >= 100000000 AND luas_tanah >= 15 AND luas_bangunan >= 15
    AND isfinite(luas_tanah) AND isfinite(luas_bangunan), false)"""

_IN_DOMAIN = f"""{render_per_column("if(@ >= 0 AND @ = floor(@), @, NULL) AS @", ("kamar_tidur", "kamar_mandi"))},
    if(lantai IN (1, 2, 3, 4, 5, 6), lantai, NULL) AS lantai,
    if(carport >= 0 AND carport = floor(carport), carport, NULL) AS carport,
    {render_per_column("if(@ IN (0, 1), @, NULL)::INTEGER AS @", ("keamanan", "taman"))}"""
_PLAUSIBLE = """if(6 * kamar_tidur > luas_bangunan, NULL, kamar_tidur) AS kamar_tidur,
    if(2 * kamar_mandi > luas_bangunan, NULL, kamar_mandi) AS kamar_mandi,
    if(10 * carport > luas_tanah, NULL, carport) AS carport"""
_VALIDATED_COORDINATES = render_per_column(
    f"if({VALID_COORDINATES}, @, NULL) AS @", ("latitude", "longitude")
)
_FURNISHED = f"""CASE lower({trimmed("furnished")})
    WHEN 'unfurnished' THEN 'Unfurnished' WHEN 'semi furnished' THEN 'Semi Furnished'
    WHEN 'furnished' THEN 'Furnished' WHEN 'fully furnished' THEN 'Furnished' END AS furnished"""

# Adds the size of each listing's duplicate group and the arrival number of the group's first row.
DEDUP_CTE = f"""
sightings AS (
    SELECT * REPLACE (coalesce(url, url_listing) AS url_listing),
           count(*) OVER advert AS copies, min(arrival_no) OVER advert AS first_no
    FROM (SELECT *, nullif({trimmed("url_listing")}, '') AS url FROM listings)
    WINDOW advert AS (PARTITION BY url, CASE WHEN url IS NULL THEN
        (judul_listing, alamat_teks, harga, luas_tanah, luas_bangunan, kamar_tidur, kamar_mandi, sumber_data) END))"""


def normalized_subquery(source_table: str) -> str:
    """Build a subquery that normalises the rows of ``source_table``."""
    return f"""(SELECT * REPLACE ({_PLAUSIBLE}, {_VALIDATED_COORDINATES}, {_FURNISHED})
                FROM (SELECT * REPLACE ({_IN_DOMAIN}) FROM {source_table}))"""


def fences(from_clause: str) -> str:
    """Build the ``fences`` CTE, with one row of log-scale IQR fences per column, fitted on ``from_clause``."""
    quartiles_template = f"""SELECT '@' AS column_name, count(*) AS n_rows,
        quantile_cont(ln(1 + @::DOUBLE), 0.25) AS q1, quantile_cont(ln(1 + @::DOUBLE), 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM {from_clause}"""
    return f"fences AS ({render_per_column(quartiles_template, SIZES, ' UNION ALL ')})"


_WITHIN_FENCE = """ln(1 + greatest(@::DOUBLE, 0)) BETWEEN (SELECT lower_fence FROM fences WHERE column_name = '@')
    AND (SELECT upper_fence FROM fences WHERE column_name = '@')"""
WITHIN_FENCES = render_per_column(_WITHIN_FENCE, SIZES, " AND ")

ROW_RULES = f"""WHEN {OUT_OF_AREA} THEN 'out_of_area' WHEN {AUCTION} THEN 'auction'
    WHEN {NONRESIDENTIAL} THEN 'nonresidential' WHEN NOT {MEETS_MINIMUM_BOUNDS} THEN 'minimum_bounds'"""

# Builds ``final`` by adding all features to the ``survivors`` table.
ENRICHMENT = f"{condition_cte('survivors')}, {location_cte('conditioned')}, final AS (SELECT *, {RATIOS} FROM located)"

# Builds ``staged`` (all rows, tagged with ``dropped_at``) and ``final`` from ``listings``.
CLEANING_CTES = f"""{SPELLINGS}, {DEDUP_CTE},
screened AS (
    SELECT *, CASE WHEN arrival_no > first_no THEN 'duplicate' {ROW_RULES} END AS dropped_at
    FROM {normalized_subquery("sightings")}),
{fences("screened WHERE dropped_at IS NULL")},
staged AS (SELECT * REPLACE (coalesce(dropped_at, if({WITHIN_FENCES}, NULL, 'outlier')) AS dropped_at) FROM screened),
survivors AS (SELECT * FROM staged WHERE dropped_at IS NULL),
{ENRICHMENT}"""
CLEANED = f"WITH {LISTINGS}, {CLEANING_CTES}"

ARCHIVE_FENCES = f"credible AS (SELECT * FROM portal_listings WHERE {MEETS_MINIMUM_BOUNDS}), {fences('credible')}"

UNION_SOURCES = f"""WITH {LISTINGS}
SELECT feed, row_id, arrival_no, {ADVERT_COLUMNS}, wilayah_scraping, kondisi_properti FROM listings"""

COERCE_NUMERICS = (
    f"WITH {LISTINGS} SELECT feed, row_id, {', '.join(NUMBERS)} FROM listings"
)

DEDUPLICATE_LISTINGS = f"""WITH {LISTINGS}, {DEDUP_CTE}
SELECT feed, row_id, url_listing, judul_listing, harga, copies FROM sightings WHERE arrival_no = first_no"""

FILTER_OUT_OF_AREA = f"""WITH {LISTINGS}, {SPELLINGS}
SELECT feed, row_id, judul_listing, alamat_teks FROM listings WHERE NOT {OUT_OF_AREA}"""

FILTER_AUCTIONS = f"WITH {LISTINGS} SELECT feed, row_id, judul_listing FROM listings WHERE NOT {AUCTION}"

FILTER_NONRESIDENTIAL = f"WITH {LISTINGS} SELECT feed, row_id, judul_listing FROM listings WHERE NOT {NONRESIDENTIAL}"

NULLIFY_OUT_OF_DOMAIN = (
    f"WITH {LISTINGS} SELECT feed, row_id, {_IN_DOMAIN} FROM listings"
)

NULLIFY_IMPLAUSIBLE = f"WITH {LISTINGS} SELECT feed, row_id, {_PLAUSIBLE} FROM listings"

VALIDATE_COORDINATES = (
    f"WITH {LISTINGS} SELECT feed, row_id, {_VALIDATED_COORDINATES} FROM listings"
)

CANONICALIZE_CATEGORIES = (
    f"WITH {LISTINGS} SELECT feed, row_id, {_FURNISHED} FROM listings"
)

NORMALIZE_ATTRIBUTES = f"""WITH {LISTINGS}
SELECT feed, row_id, harga, luas_tanah, luas_bangunan, kamar_tidur, kamar_mandi, lantai, carport, furnished,
       keamanan, taman, latitude, longitude
FROM {normalized_subquery("listings")}"""

FILTER_MINIMUM_BOUNDS = f"WITH {LISTINGS} SELECT feed, row_id, {', '.join(SIZES)} FROM listings WHERE {MEETS_MINIMUM_BOUNDS}"

_COUNT_OUTLIERS = (
    f"WHEN '@' THEN (SELECT count(*) FROM credible WHERE NOT {_WITHIN_FENCE})"
)
LOG_IQR_FENCES = f"""WITH {ARCHIVE_FENCES}
SELECT *, CASE column_name {render_per_column(_COUNT_OUTLIERS, SIZES, " ")} END AS outliers FROM fences"""

FILTER_LOG_IQR_OUTLIERS = f"WITH {ARCHIVE_FENCES} SELECT row_id, {', '.join(SIZES)} FROM credible WHERE {WITHIN_FENCES}"

QUARANTINE_DROPPED_LISTINGS = f"""{CLEANED}
SELECT s.feed, s.row_id, s.dropped_at, s.judul_listing, kept.feed AS kept_feed, kept.row_id AS kept_row_id
FROM staged s LEFT JOIN listings kept ON kept.arrival_no = nullif(s.first_no, s.arrival_no)
WHERE s.dropped_at IS NOT NULL"""
