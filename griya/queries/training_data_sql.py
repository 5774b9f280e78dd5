"""DuckDB SQL equivalents of the ``griya.queries.training_data`` queries that have exact results."""

from griya.queries.inputs_sql import NUMBERS, render_per_column

_SHARED = (
    "judul_listing",
    "harga",
    "luas_tanah",
    "luas_bangunan",
    "kamar_tidur",
    "kamar_mandi",
    "lantai",
    "carport",
    "furnished",
    "kondisi_properti",
    "keamanan",
    "taman",
    "sumber_data",
)
_ENGINEERED_NUMBERS = (
    *NUMBERS[1:-2],
    "jarak_ke_pusat_kota",
    "rasio_bangunan_tanah",
    "luas_bangunan_per_lantai",
)
_CATEGORIES = ("furnished", "kondisi_properti")
_ENGINEERED_CATEGORIES = (*_CATEGORIES, "kecamatan")
_PRICED = """
priced AS (SELECT *, ln(1 + harga) AS target_log FROM engineered_dataset WHERE harga > 0 AND isfinite(harga))"""


def _median_impute_template(train_table: str) -> str:
    median = (
        f"(SELECT median(t.@::DOUBLE) FROM {train_table} t WHERE isfinite(t.@::DOUBLE))"
    )
    return f"if(isfinite(@::DOUBLE) AND {median} IS NOT NULL, @::DOUBLE, {median}) AS @"


def _mode_impute_template(train_table: str) -> str:
    mode = f"(SELECT t.@ FROM {train_table} t WHERE t.@ IS NOT NULL GROUP BY t.@ ORDER BY count(*) DESC, t.@ LIMIT 1)"
    return f"if(@ IS NOT NULL AND {mode} IS NOT NULL, @, {mode}) AS @"


CHECK_DATASET_ALIGNMENT = f"""
SELECT row_id,
       CASE WHEN e.row_id IS NULL THEN 'only_baseline' WHEN b.row_id IS NULL THEN 'only_engineered'
            ELSE 'differs' END AS problem,
       if(problem = 'differs', concat_ws(',', {render_per_column("if(b.@ IS DISTINCT FROM e.@, '@', NULL)", _SHARED)}), NULL)
           AS differing_columns
FROM baseline_dataset b FULL JOIN engineered_dataset e USING (row_id)
WHERE differing_columns IS DISTINCT FROM ''"""

FEATURE_COVERAGE_GATE = """
SELECT count(*) AS n_rows, count(*) FILTER (kondisi_properti <> 'Tidak diketahui') AS known_rows,
       known_rows / nullif(n_rows, 0) AS coverage, coalesce(coverage >= 0.5, false) AS eligible
FROM engineered_dataset"""

IMPUTE_MEDIAN = f"SELECT row_id, {render_per_column(_median_impute_template('baseline_dataset'), NUMBERS[1:])} FROM portal_listings"

IMPUTE_MODE = f"SELECT row_id, {render_per_column(_mode_impute_template('baseline_dataset'), _CATEGORIES)} FROM broker_listings"

ONE_HOT_ENCODE = f"""WITH
indicators AS (
    SELECT name, category, (row_number() OVER (ORDER BY name, category) - 1)::INTEGER AS feature_no
    FROM baseline_dataset UNPIVOT (category FOR name IN ({", ".join(_CATEGORIES)})) GROUP BY name, category)
SELECT row_id, feature_no, name || '=' || category AS feature, (given = category)::INTEGER AS flag
FROM (SELECT * FROM ({IMPUTE_MODE}) UNPIVOT (given FOR name IN ({", ".join(_CATEGORIES)})))
JOIN indicators USING (name)"""

LOG_TARGET = f"WITH {_PRICED} SELECT row_id, harga, target_log FROM priced"

ASSEMBLE_FEATURES = f"""WITH {_PRICED},
filled AS (
    SELECT row_id, target_log, {render_per_column(_median_impute_template("priced"), _ENGINEERED_NUMBERS)},
           {render_per_column(_mode_impute_template("priced"), _ENGINEERED_CATEGORIES)}
    FROM priced),
entries AS (
    SELECT row_id, name, name AS feature, feature_value, target_log
    FROM filled UNPIVOT (feature_value FOR name IN ({", ".join(_ENGINEERED_NUMBERS)}))
    UNION ALL
    SELECT row_id, name, name || '=' || category, 1, target_log
    FROM filled UNPIVOT (category FOR name IN ({", ".join(_ENGINEERED_CATEGORIES)})))
SELECT row_id,
       (dense_rank() OVER (
           ORDER BY list_position([{render_per_column("'@'", (*_ENGINEERED_NUMBERS, *_ENGINEERED_CATEGORIES))}], name), feature) - 1
       )::INTEGER AS feature_no,
       feature, feature_value, target_log
FROM entries QUALIFY feature_value <> 0"""
