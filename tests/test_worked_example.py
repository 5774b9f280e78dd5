"""Test reports on a small synthetic housing dataset against hand-calculated results."""

import datetime
import json
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from griya.operators.datasets import DatasetPair, find_mismatches, compare_datasets
from griya.queries import features, streams
from griya.schema import LISTING_COLUMNS
from griya.sources.tables import SCHEMAS
from tests.support import create_df

MONDAY = datetime.date(2026, 1, 5)
NEXT_MONDAY = datetime.date(2026, 1, 12)

# Alpha is at the city centre; Beta is 0.1 degrees (11.12 km) south of it.
ALPHA = {"latitude": -7.2575, "longitude": 112.7521}
BETA = {"latitude": -7.3575, "longitude": 112.7521}
NULL_COORDINATES = {"latitude": None, "longitude": None}


def listing(row_id, title, **overrides):
    snapshot = {
        "snapshot_id": 1 if row_id < 7 else 2,
        "snapshot_date": MONDAY if row_id < 7 else NEXT_MONDAY,
    }
    defaults = {
        "harga": 10**9,
        "luas_tanah": 100.0,
        "luas_bangunan": 180.0,
        "lantai": 2,
        "alamat_teks": "Alpha, Surabaya",
    }
    source_fields = {
        "url_listing": f"u{row_id}",
        "sumber_data": "portal",
        "wilayah_scraping": "North",
    }
    return {
        "row_id": row_id,
        "judul_listing": title,
        **snapshot,
        **defaults,
        **ALPHA,
        **source_fields,
        **overrides,
    }


def make_broker_row(row_id, title, **overrides):
    defaults = {
        "harga": "2000000000",
        "luas_tanah": "100",
        "luas_bangunan": "180",
        "alamat_teks": "Beta",
    }
    return {
        "row_id": row_id,
        "judul_listing": title,
        "sumber_data": "Broker A",
        **defaults,
        **overrides,
    }


def page(fetch_id, slug, page_number, *prices, status=200):
    areas = {"landSize": 90, "buildingSize": 90}
    listings = [
        {"slug": f"/properti/x/hos{price}/", "price": price, "attributes": areas}
        for price in prices
    ]
    url = f"https://listings.example/jual/surabaya/{slug}/rumah/?page={page_number}"
    return {
        "fetch_id": fetch_id,
        "snapshot_id": 3,
        "fetched_at": datetime.datetime(2026, 1, 19, tzinfo=datetime.UTC),
        "request_url": url,
        "final_url": url,
        "status": status,
        "title": f"Rumah di {slug}",
        "html": f"self.__next_f.push([1,{json.dumps(json.dumps(listings, separators=(',', ':')))}])",
    }


def make_prediction_log_rows(start_id, version, scenario, *predictions):
    run = {"run_version": version, "model": "boosted", "scenario": scenario}
    pairs = enumerate(zip((1e9, 3e9), predictions), start=start_id)
    return [
        run | {"prediction_id": i, "harga": price, "pred_log": math.log1p(prediction)}
        for i, (price, prediction) in pairs
    ]


TABLES = {
    "districts": [
        {
            "ord": i,
            "district": name,
            "lat": coords["latitude"],
            "lon": coords["longitude"],
        }
        for i, (name, coords) in enumerate({"Alpha": ALPHA, "Beta": BETA}.items())
    ],
    "search_districts": [
        {
            "slug": "alpha",
            "district": "Alpha",
            "search_region": "North",
            "region_ord": 0,
            "slot": 0,
        },
        {
            "slug": "beta",
            "district": "Beta",
            "search_region": "South",
            "region_ord": 1,
            "slot": 0,
        },
    ],
    "portal_listings": [
        listing(1, "Rumah baru"),
        listing(
            2, "Rumah terawat", harga=2 * 10**9, lantai=9, alamat_teks=None, **BETA
        ),
        listing(3, "Again", url_listing=" u1 "),
        listing(4, "Rumah di Gresik", alamat_teks="Gresik"),
        listing(5, "Lelang rumah"),
        listing(6, "Rumah kost", lantai=0),
        listing(7, "Too cheap", harga=5, luas_tanah=0.0),
        listing(8, "Too dear", harga=10**12, wilayah_scraping="South", **BETA),
        listing(
            9,
            None,
            alamat_teks=None,
            longitude=None,
            wilayah_scraping=None,
            sumber_data="via broker",
        ),
        listing(10, "Once more", url_listing="u5", **NULL_COORDINATES),
    ],
    "broker_listings": [
        make_broker_row(1, "Unit baru", kondisi_properti="Baru", kamar_tidur="3+1"),
        make_broker_row(2, "Unit baru", harga="2e9"),
        make_broker_row(3, "Unit lama", harga="3000000000", sumber_data=None),
        make_broker_row(4, "Sitaan bank"),
    ],
    "crawl_snapshots": [
        {"snapshot_id": 1, "snapshot_date": MONDAY, "target_rows": 10},
        {"snapshot_id": 3, "snapshot_date": NEXT_MONDAY, "target_rows": 5},
        {"snapshot_id": 4, "snapshot_date": NEXT_MONDAY, "max_pages": 0},
    ],
    "page_log": [
        page(1, "beta", 1, 11, 12, 13, 14),
        *[page(2, "alpha", 1, 11, 0)] * 2,
        page(3, "alpha", 2, 14),
        page(4, "beta", 2, 15, status=500),
        page(5, "alpha", 3, status=429),
        page(6, "alpha", 4, 16),
        page(7, "gamma", 1, 17),
    ],
    "listing_files": [
        {
            "file_id": 1,
            "source_name": "a",
            "body": ",".join(LISTING_COLUMNS) + '\n"two\nlines"\n\n' + "," * 17,
        },
        {"file_id": 2, "source_name": "a", "body": ",".join(LISTING_COLUMNS[2:])},
    ],
    "prediction_log": [
        *make_prediction_log_rows(0, "v1", "engineered", 2e9, 2e9),
        *make_prediction_log_rows(2, "v2", "engineered", 1.1e9, 2.9e9),
        *make_prediction_log_rows(4, "v2", "baseline", 1.5e9, 2.5e9),
    ],
}


def write_tables(folder, tables):
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def round_and_sort_rows(rows):
    return sorted(
        (
            tuple(round(v, 9) + 0.0 if isinstance(v, float) else v for v in row)
            for row in rows
        ),
        key=repr,
    )


def test_stream_cleaning_keeps_iqr_boundary_values_and_duplicates(spark, tmp_path):
    # Q1 and Q3 of the portal prices are both 1e9, so any other price falls outside the IQR fences.
    broker_rows = [
        make_broker_row(1, "Unit", harga="1e9"),
        make_broker_row(2, "Unit", harga="1e9"),
        make_broker_row(3, "Unit"),
    ]
    data_dir = write_tables(
        tmp_path,
        TABLES
        | {
            "broker_listings": [*broker_rows, make_broker_row(4, "Sitaan", harga="1e9")]
        },
    )
    cleaned_df = streams.stream_clean_listings(spark, data_dir).select(
        "row_id", "kecamatan", "jarak_ke_pusat_kota"
    )
    assert round_and_sort_rows(cleaned_df.collect()) == [
        (1, "Beta", 11.12),
        (2, "Beta", 11.12),
    ]


def test_alignment_reports_mismatched_columns(spark):
    schema = "row_id long, judul_listing string, harga double"
    baseline = [(1, None, math.nan), (2, "a", 1.0), (3, "a", None), (4, "a", 1.0)]
    engineered = [(1, None, math.nan), (2, "A", 2.0), (3, "a", math.nan), (5, "a", 1.0)]
    mismatches_df = find_mismatches(
        compare_datasets(
            DatasetPair(
                create_df(spark, baseline, schema), create_df(spark, engineered, schema)
            )
        )
    )
    assert round_and_sort_rows(mismatches_df.collect()) == [
        (2, "differs", "judul_listing,harga"),
        (3, "differs", "harga"),
        (4, "only_baseline", None),
        (5, "only_engineered", None),
    ]
