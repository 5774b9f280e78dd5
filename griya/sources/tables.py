"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet`` in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from griya import surabaya
from griya.market import City, District, Portal, DistrictSearch
from griya.schema import LISTING_TYPES, REQUIRED_COLUMNS, DataError, ddl

SCHEMAS = {
    "portal_listings": f"row_id bigint, snapshot_id bigint, snapshot_date date, {ddl(LISTING_TYPES)}",
    "broker_listings": f"row_id bigint, {ddl(dict.fromkeys(REQUIRED_COLUMNS, 'string'))}, kondisi_properti string",
    "listing_files": "file_id bigint, source_name string, body string",
    "listing_objects": "object_id bigint, snapshot_id bigint, payload string",
    "crawl_snapshots": "snapshot_id bigint, snapshot_date date, target_rows int, max_pages int",
    "page_log": (
        "fetch_id bigint, snapshot_id bigint, fetched_at timestamp, request_url string, "
        "final_url string, status int, title string, html string"
    ),
    "prediction_log": (
        "prediction_id bigint, run_version string, model string, scenario string, harga double, pred_log double"
    ),
    "run_history": (
        "run_version string, model string, scenario string, r2 double, mae_million double, "
        "rmse_million double, mape_pct double, n_rows bigint, price_min double, price_max double"
    ),
    "districts": "ord bigint, district string, alt_spelling string, lat double, lon double",
    "search_districts": "slug string, district string, search_region string, region_ord int, slot int",
}

# Maximum number of districts, or district searches, to inline in a query plan.
MAX_DISTRICTS = 2_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that validate or adapt to the actual columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _collect_district_rows(districts: DataFrame) -> list[Row] | None:
    """Collect the rows sorted by their first column, or return None if there are too many to inline in a plan."""
    rows = districts.take(MAX_DISTRICTS + 1)
    return sorted(rows, key=lambda row: row[0]) if len(rows) <= MAX_DISTRICTS else None


def read_city(spark: SparkSession, data_dir: str, city: City = surabaya.CITY) -> City:
    """Return ``city`` with its gazetteer loaded from the ``districts`` table, which may be of any size."""
    districts = read_table(spark, data_dir, "districts")
    rows = _collect_district_rows(districts)
    if rows is None:
        return replace(city, districts=(), gazetteer=districts)
    entries = tuple(District(r.district, r.lat, r.lon, r.alt_spelling) for r in rows)
    return replace(city, districts=entries, gazetteer=None)


def read_portal(
    spark: SparkSession, data_dir: str, portal: Portal = surabaya.PORTAL
) -> Portal:
    """Return ``portal`` with its searches loaded from the ``search_districts`` table."""
    rows = _collect_district_rows(read_table(spark, data_dir, "search_districts"))
    if rows is None:
        raise DataError(
            f"Table search_districts lists more than {MAX_DISTRICTS} searches for one city."
        )
    return replace(
        portal, searches=tuple(DistrictSearch(**row.asDict()) for row in rows)
    )
