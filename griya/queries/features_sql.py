"""DuckDB SQL equivalents of the queries in ``griya.queries.features``."""

from griya.queries.inputs_sql import (
    LISTINGS,
    SPACE,
    VALID_COORDINATES,
    WORD,
    WORD_END,
    WORD_START,
    trimmed,
)

_PREFIX = rf"kec(?:amatan)?\.?{SPACE}+"
_RENOVATION = " (?:di ?)?renov(?:asi)?"

SPELLINGS = """
spellings AS (
    SELECT lower(spelling) AS spelling, ord, row_number() OVER (ORDER BY kind DESC, ord) AS precedence
    FROM (SELECT ord, district, alt_spelling FROM districts) UNPIVOT (spelling FOR kind IN (district, alt_spelling)))"""


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""round(2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - ({lon1})) / 2), 2))), 2)"""


def location_cte(table: str) -> str:
    """Build the ``located`` CTE, which adds district and distance columns to ``table``. Requires ``SPELLINGS``."""
    return f"""
addresses AS (SELECT DISTINCT alamat_teks, regexp_split_to_array(lower(alamat_teks), '[,;]') AS parts FROM {table}),
address_labels AS (
    SELECT alamat_teks, first(ord ORDER BY rule, part_no, precedence) AS ord
    FROM (
        SELECT alamat_teks, ord, 1 AS rule, part_no, precedence
        FROM (SELECT alamat_teks, unnest(parts) AS part, generate_subscripts(parts, 1) AS part_no FROM addresses)
        JOIN spellings ON spelling = regexp_replace({trimmed("part")}, '^{_PREFIX}', '')
        UNION ALL
        SELECT alamat_teks, ord, 2, 0, precedence
        FROM addresses JOIN spellings
            ON regexp_matches(replace(lower(alamat_teks), spelling, 'NAME'), '{WORD_START}{_PREFIX}NAME{WORD_END}'))
    GROUP BY ALL),
pin_labels AS (
    SELECT latitude, longitude, first(district ORDER BY km, ord) AS nearest, min(km) AS centroid_km
    FROM (SELECT DISTINCT latitude, longitude FROM {table} WHERE {VALID_COORDINATES}),
         LATERAL (SELECT district, ord, {haversine_km("latitude", "longitude", "lat", "lon")} AS km FROM districts)
    GROUP BY ALL),
located AS (
    SELECT r.*, d.district AS labelled, nearest, centroid_km,
           coalesce(labelled, nearest, 'Tidak diketahui') AS kecamatan,
           CASE WHEN labelled IS NOT NULL THEN 'label_alamat' WHEN nearest IS NOT NULL THEN 'perkiraan_centroid_GPS'
                ELSE 'tidak_diketahui' END AS asal_kecamatan,
           CASE WHEN {VALID_COORDINATES} THEN {haversine_km("latitude", "longitude", "-7.2575", "112.7521")}
                ELSE {haversine_km("d.lat", "d.lon", "-7.2575", "112.7521")} END AS jarak_ke_pusat_kota,
           CASE WHEN {VALID_COORDINATES} THEN 'pin' WHEN labelled IS NOT NULL THEN 'centroid' ELSE 'none' END AS measured_from,
           CASE WHEN {VALID_COORDINATES} THEN {haversine_km("latitude", "longitude", "d.lat", "d.lon")} END AS offset_km
    FROM {table} r
    LEFT JOIN address_labels USING (alamat_teks)
    LEFT JOIN districts d USING (ord)
    LEFT JOIN pin_labels USING (latitude, longitude))"""


def _extract_phrase(pattern: str) -> str:
    return f"regexp_extract(words, '{WORD_START}({pattern}){WORD_END}', 1)"


def condition_cte(table: str) -> str:
    """Build the ``conditioned`` CTE, which adds the property condition's label, source and evidence to ``table``."""
    negation_pattern = f"(?:tidak|tak|belum|bukan|tanpa) (?:{WORD}+ ){{0,2}}(?:terawat|baru|renov{WORD}*|bagus|baik)"
    new_house_expr = f"""regexp_extract(regexp_replace(words, 'rumah baru( (?:di ?)?renov)', 'rumah lama\\1', 'g'),
        '{WORD_START}(rumah baru|baru gress|brand new|bangunan baru){WORD_END}', 1)"""
    return f"""
claimed AS (
    SELECT *, lower({trimmed("kondisi_properti")}) AS entry,
           CASE WHEN entry = 'baru' THEN 'Baru'
                WHEN entry IN ('baik', 'bagus', 'bagus sekali', 'terawat') THEN 'Terawat'
                WHEN entry IN ('butuh renovasi', 'perlu renovasi') THEN 'Perlu renovasi'
                WHEN entry = 'sedang renovasi' THEN 'Sedang renovasi'
                WHEN entry IN ('baru renovasi', 'baru direnovasi', 'direnovasi') THEN 'Direnovasi' END AS stated,
           regexp_replace(lower(coalesce(judul_listing, '')), '{SPACE}+', ' ', 'g') AS words,
           list_filter([
               ['Perlu renovasi', {_extract_phrase(f"(?:butuh|perlu|memerlukan){_RENOVATION}")}],
               ['Sedang renovasi', {_extract_phrase(f"(?:sedang|proses|on progress){_RENOVATION}")}],
               ['Direnovasi', {_extract_phrase(f"(?:baru|selesai|sudah){_RENOVATION}")}],
               ['Baru', {new_house_expr}]], lambda claim: claim[2] <> '') AS claims,
           {_extract_phrase("terawat|kondisi (?:rumah )?(?:bagus|baik|prima)")} AS well_kept,
           CASE WHEN stated IS NOT NULL THEN [stated, 'kolom_sumber', kondisi_properti]
                WHEN {_extract_phrase(negation_pattern)} <> '' OR len(claims) > 1 THEN ['Tidak diketahui', 'judul_ambigu', '']
                WHEN len(claims) = 1 THEN [claims[1][1], 'judul_listing', claims[1][2]]
                WHEN well_kept <> '' THEN ['Terawat', 'judul_listing', well_kept]
                ELSE ['Tidak diketahui', 'tidak_tersedia', ''] END AS finding
    FROM {table}),
conditioned AS (
    SELECT * REPLACE (finding[1] AS kondisi_properti), finding[2] AS asal_kondisi, finding[3] AS bukti_kondisi
    FROM claimed)"""


RATIOS = """
    CASE WHEN isfinite(luas_bangunan) AND isfinite(luas_tanah) AND luas_tanah > 0
         THEN luas_bangunan / luas_tanah END AS rasio_bangunan_tanah,
    CASE WHEN isfinite(luas_bangunan) AND lantai > 0 THEN luas_bangunan / lantai END AS luas_bangunan_per_lantai"""

LOCATED_ARCHIVE = f"WITH {SPELLINGS}, {location_cte('portal_listings')}"

CLASSIFY_CONDITION = f"""WITH {LISTINGS}, {condition_cte("listings")}
SELECT feed, row_id, kondisi_properti, asal_kondisi, bukti_kondisi FROM conditioned"""

DERIVE_SIZE_RATIOS = f"SELECT row_id, {RATIOS} FROM portal_listings"

MATCH_DISTRICT_LABEL = (
    f"{LOCATED_ARCHIVE} SELECT row_id, labelled AS kecamatan FROM located"
)

JOIN_NEAREST_CENTROID = (
    f"{LOCATED_ARCHIVE} SELECT row_id, nearest AS kecamatan, centroid_km FROM located"
)

RESOLVE_DISTRICT = (
    f"{LOCATED_ARCHIVE} SELECT row_id, kecamatan, asal_kecamatan FROM located"
)

DISTANCE_TO_CENTER = (
    f"{LOCATED_ARCHIVE} SELECT row_id, jarak_ke_pusat_kota, measured_from FROM located"
)

HAVERSINE_DISTANCE = (
    f"{LOCATED_ARCHIVE} SELECT row_id, labelled AS kecamatan, offset_km FROM located"
)

JOIN_DISTRICT_SPELLINGS = MATCH_DISTRICT_LABEL

JOIN_DISTRICT_LOCATIONS = f"""{LOCATED_ARCHIVE}
SELECT row_id, kecamatan, asal_kecamatan, jarak_ke_pusat_kota, measured_from FROM located"""
