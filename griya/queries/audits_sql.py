"""DuckDB reference queries for ``griya.queries.audits``."""

from griya.queries.cleaning_sql import CLEANED, SIZES
from griya.queries.inputs_sql import NUMBERS, render_per_column

_UNION = " UNION ALL "

_FUNNEL = """
SELECT stage_no, stage,
       ((SELECT count(*) FROM staged) - sum(removed) OVER (ORDER BY stage_no))::BIGINT AS rows_left,
       removed AS rows_removed
FROM (
    SELECT stage_no, stage, (SELECT count(*) FROM staged WHERE dropped_at = tag) AS removed
    FROM (VALUES (1, 'setelah_gabung', NULL), (2, 'setelah_dedup', 'duplicate'),
                 (3, 'setelah_filter_non_surabaya', 'out_of_area'), (4, 'setelah_filter_lelang', 'auction'),
                 (5, 'setelah_filter_jenis_properti', 'nonresidential'), (6, 'setelah_normalisasi', NULL),
                 (7, 'setelah_sanity_check', 'minimum_bounds'), (8, 'setelah_outlier_removal', 'outlier'),
                 (9, 'final', NULL)) AS stages(stage_no, stage, tag))"""

_NULLIFIED = render_per_column(
    """SELECT '@' AS column_name, count(*) AS nullified FROM staged
    WHERE coalesce(dropped_at, 'outlier') IN ('minimum_bounds', 'outlier')
      AND list_contains(present, '@') AND @ IS NULL""",
    (*NUMBERS, "furnished"),
    _UNION,
)

_MISSING = render_per_column(
    "SELECT '@' AS column_name, count(*) - count(@) AS missing, count(*) AS n_rows FROM final",
    ("judul_listing", *NUMBERS, "furnished", "sumber_data"),
    _UNION,
)

_RANGES = render_per_column(
    "SELECT '@' AS column_name, min(@) AS min_value, max(@) AS max_value FROM final",
    SIZES,
    _UNION,
)

_CATEGORIES = render_per_column(
    "SELECT '@' AS column_name, @ AS category, count(*) AS listings FROM final WHERE @ IS NOT NULL GROUP BY @",
    (
        "asal_kecamatan",
        "kondisi_properti",
        "asal_kondisi",
        "wilayah_scraping",
        "sumber_data",
    ),
    _UNION,
)

_COVERAGE = """
SELECT kecamatan, count(feed) AS listings, (rank() OVER (ORDER BY count(feed) DESC))::INTEGER AS size_rank
FROM (SELECT district AS kecamatan FROM districts UNION SELECT 'Tidak diketahui') LEFT JOIN final USING (kecamatan)
GROUP BY kecamatan"""

_RETENTION = """
SELECT (SELECT count(*) FROM broker_listings) AS broker_input,
       count(*) FILTER (sumber_data ILIKE '%broker%') AS broker_final,
       count(*) FILTER (feed = 'broker') AS broker_feed_final
FROM final"""

_EXAMPLES = """
SELECT kondisi_properti, (row_number() OVER (PARTITION BY kondisi_properti ORDER BY arrival_no))::INTEGER AS example_no,
       feed, row_id, judul_listing, asal_kondisi, bukti_kondisi
FROM final WHERE kondisi_properti <> 'Tidak diketahui' QUALIFY example_no <= 5"""

_REJECTED = """
SELECT dropped_at, row_number() OVER (PARTITION BY dropped_at ORDER BY arrival_no) AS example_no,
       feed, row_id, judul_listing
FROM staged QUALIFY dropped_at = 'nonresidential' OR (dropped_at = 'out_of_area' AND example_no <= 10)"""

_EVIDENCE = render_per_column(
    """SELECT 'contoh_bukti_kondisi', '[' || row_number() OVER (ORDER BY feed DESC, row_id) || '].@', NULL, @
    FROM examples""",
    ("judul_listing", "kondisi_properti", "asal_kondisi", "bukti_kondisi"),
    _UNION,
)

CLEANING_FUNNEL = f"{CLEANED} {_FUNNEL}"

COUNT_NULLIFIED_VALUES = f"{CLEANED} {_NULLIFIED}"

PROFILE_MISSING_VALUES = f"{CLEANED} {_MISSING}"

NUMERIC_RANGES = f"{CLEANED} {_RANGES}"

CATEGORY_FREQUENCIES = f"{CLEANED} {_CATEGORIES}"

DISTRICT_COVERAGE = f"{CLEANED} {_COVERAGE}"

SOURCE_RETENTION = f"{CLEANED} {_RETENTION}"

EXAMPLES_PER_GROUP = f"{CLEANED} {_EXAMPLES}"

REJECTED_EXAMPLES = f"{CLEANED} {_REJECTED}"

AUDIT_LONG_TABLE = f"""{CLEANED},
funnel AS ({_FUNNEL}), ranges AS ({_RANGES}), retention AS ({_RETENTION}), examples AS ({_EXAMPLES})
SELECT 'tahapan' AS section, stage AS key_path, rows_left::DOUBLE AS number_value, NULL::VARCHAR AS text_value
FROM funnel
UNION ALL SELECT if(stage_no = 7, 'dihapus_sanity', 'dihapus_iqr_log'), '', rows_removed, NULL
          FROM funnel WHERE stage_no IN (7, 8)
UNION ALL SELECT 'nilai_invalid_dikosongkan', column_name, nullified, NULL FROM ({_NULLIFIED})
UNION ALL SELECT 'missing_final_sebelum_imputasi_training', column_name, missing, NULL FROM ({_MISSING})
UNION ALL SELECT column_name, category, listings, NULL FROM ({_CATEGORIES})
UNION ALL SELECT 'kecamatan_audit', kecamatan, listings, NULL FROM ({_COVERAGE})
UNION ALL SELECT 'rentang', column_name || '.min', min_value, NULL FROM ranges
UNION ALL SELECT 'rentang', column_name || '.max', max_value, NULL FROM ranges
UNION ALL SELECT if(dropped_at = 'out_of_area', 'contoh_non_surabaya_dihapus', 'jenis_properti_dihapus'),
                 '[' || example_no || ']', NULL, judul_listing FROM ({_REJECTED})
UNION ALL {_EVIDENCE}
UNION ALL SELECT 'broker_input', '', broker_input, NULL FROM retention
UNION ALL SELECT 'broker_final', '', broker_final, NULL FROM retention"""
