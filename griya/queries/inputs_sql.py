"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

SPACE = r"[\s\x0B\x{85}\pZ]"
WORD = r"[\pL\pN_]"
WORD_START = r"(?:^|[^\pL\pN_])"
WORD_END = r"(?:$|[^\pL\pN_])"

NUMBERS = (
    "harga",
    "luas_tanah",
    "luas_bangunan",
    "kamar_tidur",
    "kamar_mandi",
    "lantai",
    "carport",
    "keamanan",
    "taman",
    "latitude",
    "longitude",
)
ADVERT_COLUMNS = """judul_listing, harga, luas_tanah, luas_bangunan, kamar_tidur, kamar_mandi, lantai, carport,
    furnished, keamanan, taman, alamat_teks, latitude, longitude, url_listing, sumber_data"""
VALID_COORDINATES = "coalesce(latitude BETWEEN -7.5 AND -7.1 AND longitude BETWEEN 112.5 AND 112.9, false)"


def trimmed(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace from ``text``."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def has_phrase(text: str, pattern: str) -> str:
    """Build a predicate that matches ``pattern`` between word boundaries, treating null as an empty string."""
    return f"regexp_matches(coalesce({text}, ''), '(?i){WORD_START}(?:{pattern}){WORD_END}')"


def render_per_column(
    template: str, columns: tuple[str, ...], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


PARSE_NUMERIC_TEXT = rf"""CASE WHEN regexp_full_match({trimmed("@")}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    THEN TRY_CAST({trimmed("@")} AS DOUBLE) END AS @"""


def listings_cte(portal: str) -> str:
    """Build the ``listings`` CTE as a union of both feeds; ``present`` lists the columns populated in the source."""
    return f"""
both_feeds AS (
    SELECT 'portal' AS feed,
           * EXCLUDE (snapshot_id) REPLACE (
               {render_per_column("@::DOUBLE AS @", NUMBERS)},
               coalesce(wilayah_scraping, 'Tidak tercatat (data lama)') AS wilayah_scraping),
           [{render_per_column("if(NOT isnan(@::DOUBLE), '@', NULL)", NUMBERS)}, if(furnished <> '', 'furnished', NULL)] AS present
    FROM {portal}
    UNION ALL BY NAME
    SELECT 'broker' AS feed, * REPLACE ({render_per_column(PARSE_NUMERIC_TEXT, NUMBERS)}), 'Broker (bukan scraping)' AS wilayah_scraping,
           [{render_per_column("if(@ <> '', '@', NULL)", (*NUMBERS, "furnished"))}] AS present
    FROM broker_listings),
listings AS (
    SELECT * REPLACE ({render_per_column("if(isfinite(@), @, NULL) AS @", NUMBERS)}),
           row_number() OVER (ORDER BY feed DESC, row_id) AS arrival_no
    FROM both_feeds)"""


LISTINGS = listings_cte("portal_listings")


def csv_listings_cte(records_table: str) -> str:
    """Build the ``listings`` CTE from a table of CSV records with a ``feed`` column."""
    return f"""
listings AS (
    SELECT * REPLACE ({render_per_column("if(isfinite(@), @, NULL) AS @", NUMBERS)}),
           row_number() OVER (ORDER BY feed DESC, file_id, record_no) AS arrival_no
    FROM (SELECT * REPLACE ({render_per_column(PARSE_NUMERIC_TEXT, NUMBERS)}) FROM {records_table}))"""
