"""DuckDB SQL equivalents of the queries in ``griya.queries.storage``."""

from griya.queries.cleaning_sql import CLEANED
from griya.queries.inputs_sql import ADVERT_COLUMNS, trimmed
from griya.queries.models_sql import REGRESSION_METRICS

_SHARED = """feed, row_id, judul_listing, harga, luas_tanah, luas_bangunan, kamar_tidur, kamar_mandi, lantai, carport,
    furnished"""
_ENGINEERED = (
    "kecamatan, jarak_ke_pusat_kota, rasio_bangunan_tanah, luas_bangunan_per_lantai"
)
_METRIC_COLUMNS = (
    "run_version, model, scenario, r2, mae_million, rmse_million, mape_pct"
)
_NEWEST = "(SELECT max(run_version) FROM prediction_log)"

SINK_APPEND_SNAPSHOT = f"""
SELECT row_id, snapshot_id, snapshot_date, {ADVERT_COLUMNS}, wilayah_scraping FROM portal_listings"""

MERGE_CURRENT_LISTINGS = f"""
SELECT url AS url_listing, first(snapshot_date) OVER history AS first_seen, snapshot_date AS last_seen, row_id,
       judul_listing, first(harga) OVER history AS first_harga, harga
FROM (SELECT *, {trimmed("url_listing")} AS url FROM portal_listings) WHERE url <> ''
WINDOW history AS (PARTITION BY url ORDER BY snapshot_date, row_id)
QUALIFY lead(row_id) OVER history IS NULL"""

PROJECT_FEATURE_SETS = (
    f"{CLEANED} SELECT {_SHARED}, {_ENGINEERED}, sumber_data FROM final"
)

SINK_PAIRED_DATASETS = f"""{CLEANED}
SELECT 'engineered' AS dataset, {_SHARED}, NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude,
       {_ENGINEERED}, sumber_data
FROM final
UNION ALL
SELECT 'baseline', {_SHARED}, latitude, longitude, NULL, NULL, NULL, NULL, sumber_data FROM final"""

SINK_RESULT_TABLES = f"""
SELECT 'Model' AS result_table, {_METRIC_COLUMNS} FROM ({REGRESSION_METRICS}) WHERE run_version = {_NEWEST}
UNION ALL
SELECT 'Riwayat', {_METRIC_COLUMNS} FROM run_history"""

UPSERT_RUN_HISTORY = f"""
SELECT * FROM run_history WHERE run_version IS DISTINCT FROM {_NEWEST}
UNION ALL
SELECT {_METRIC_COLUMNS}, (SELECT count(*) FROM engineered_dataset),
       (SELECT min(harga) FROM engineered_dataset WHERE isfinite(harga)),
       (SELECT max(harga) FROM engineered_dataset WHERE isfinite(harga))
FROM ({REGRESSION_METRICS}) WHERE run_version = {_NEWEST}"""
