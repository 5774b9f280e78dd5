"""Test parsing of raw advert payloads. All adverts here are synthetic."""

import json

import pytest

from griya.operators import adverts
from griya.surabaya import PORTAL
from tests.support import column, create_table_df

ADVERT = {
    "slug": "/properti/surabaya/hos101/",
    "title": " Rumah baru siap huni\xa0",
    "shortDescription": "One gate",
    "price": {"offer": 1_500_000_000, "display": "Rp 1,5 Miliar"},
    "overview": ["Halaman luas"],
    "attributes": {
        "landSize": {"value": "100"},
        "buildingSize": {"formattedValue": "180 m²"},
        "bedrooms": {"value": "3"},
        "bathrooms": 2,
        "tier": "2 lantai",
        "carports": 0,
        "garages": 1,
        "furnishing": {"value": "semi", "formattedValue": "Semi Furnished"},
    },
    "locations": [{"name": "Rungkut"}, {"name": "Surabaya"}, {"name": "Surabaya"}],
    "locationPin": {},
    "coordinate": {"lat": -7.3195, "lng": "112,7758"},
}


@pytest.fixture
def objects(spark):
    def create_objects_df(payloads):
        return create_table_df(
            spark,
            "listing_objects",
            [{"object_id": i, "payload": text} for i, text in enumerate(payloads)],
        )

    return create_objects_df


def test_parses_prices(objects):
    cases = {
        '{"offer": "850000000", "display": "Rp 9 M"}': 850_000_000,
        '{"offer": 0, "display": "Rp 1,5 Miliar"}': 1_500_000_000,
        '{"offer": 0.9, "display": "2 jt"}': 2_000_000,
        '{"offer": 12.9}': 12,
        '{"offer": true}': None,
        '{"offer": 1e30, "display": "2 jt"}': None,
        '"Rp 1.250 Juta"': 1_250_000_000,
        '"Rp 1.25 M"': 1_250_000_000,
        '"Rp 1.250,5 jt"': 1_250_500_000,
        '"Rp 4,1 Miliar"': 4_100_000_000,
        '"0,9999999999999999999999999 M"': 999_999_999,
        '"Rp 750.000,00"': 75_000_000,
        '"120 m2"': 120_000_000_000,
        '"9223372036854775807"': 2**63 - 1,
        '"9223372036854775808"': None,
        '"Rp. 500 Juta"': None,
        '"Hubungi agen"': None,
        '"Rp 0"': 0,
        "750000000": 750_000_000,
        "7500.50": 75_005,
        "5.0": 50,
        "1e9": 10_000_000_000,
        "0.0001": 1,
        "0.000025": 25,
        "1e16": 1,
        "1.25e16": 125,
        "100000000000000000000": None,
        "0": None,
        "{}": None,
        "[5]": None,
    }
    prices_df = adverts.with_price(objects(f'{{"price": {price}}}' for price in cases))
    assert dict(zip(cases, column(prices_df, "harga", "object_id"))) == cases


def test_parses_areas_and_counts(objects):
    cases = {
        '"120,5 m²"': (120.5, 120),
        '"1.200 m²"': (1.2, 1),
        '{"value": 0, "formattedValue": "72"}': (72.0, 72),
        '{"value": 0}': (None, None),
        '{"value": "0"}': (0.0, 0),
        '{"value": -2}': (-2.0, 2),
        '{"value": {"value": 3}}': (None, None),
        '""': (None, None),
        "0": (0.0, 0),
        "-2": (-2.0, -2),
        '"-2"': (-2.0, 2),
        "-2.5": (-2.5, 2),
        '"3+1"': (3.0, 3),
        "2147483648": (2147483648.0, None),
        "true": (None, None),
        "[3]": (None, None),
    }
    objects_df = objects(
        f'{{"attributes": {{"landSize": {value}, "bedrooms": {value}}}}}'
        for value in cases
    )
    parsed_rows = (
        adverts.with_counts(adverts.with_areas_and_coordinates(objects_df))
        .orderBy("object_id")
        .collect()
    )
    assert {
        value: (row.luas_tanah, row.kamar_tidur)
        for value, row in zip(cases, parsed_rows)
    } == cases


def test_flattens_complete_advert(objects):
    (listing,) = (
        adverts.flatten(objects([json.dumps(ADVERT)]), PORTAL)
        .drop("object_id", "snapshot_id")
        .collect()
    )
    assert listing.asDict() == {
        "judul_listing": "Rumah baru siap huni",
        "harga": 1_500_000_000,
        "luas_tanah": 100.0,
        "luas_bangunan": 180.0,
        "kamar_tidur": 3,
        "kamar_mandi": 2,
        "lantai": 2,
        "carport": 1,
        "furnished": "Semi Furnished",
        "keamanan": 1,
        "taman": 1,
        "alamat_teks": "Rungkut, Surabaya",
        "latitude": -7.3195,
        "longitude": 112.7758,
        "url_listing": "https://listings.example/properti/surabaya/hos101/",
        "sumber_data": "portal",
    }


def test_rejection_reason_is_first_failed_check(objects):
    valid_json = json.dumps(ADVERT)
    cases = {
        valid_json: None,
        valid_json.replace('"100"', '"-100"'): None,
        valid_json.replace('"100"', '"0"'): "Luas tanah atau bangunan kosong",
        json.dumps(
            {**ADVERT, "price": "Rp 0", "attributes": None}
        ): "Harga tidak valid",
        json.dumps({**ADVERT, "slug": 7, "price": None}): "URL kosong",
        valid_json[:-1] + ', "price": null}': "Harga tidak valid",
        valid_json + " trailing": "URL kosong",
        valid_json + ", 1": "URL kosong",
        valid_json[:-1]: "URL kosong",
        None: "URL kosong",
    }
    assert column(
        adverts.with_rejection_reason(objects(cases), PORTAL), "reason", "object_id"
    ) == list(cases.values())


def test_facility_keywords_match_substrings_and_span_adjacent_fields(objects):
    payloads = [
        {"title": "Kamar utamanya luas"},
        {"shortDescription": "jaga 24", "overview": [7, "JAM"]},
        {"title": "24", "overview": "jam"},
        {"attributes": {"roomFacilities": ["CCTV"]}},
    ]
    flagged_df = adverts.with_facilities(objects(map(json.dumps, payloads))).orderBy(
        "object_id"
    )
    assert [tuple(row) for row in flagged_df.select("keamanan", "taman").collect()] == [
        (0, 1),
        (1, 0),
        (0, 0),
        (0, 0),
    ]
