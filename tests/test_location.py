"""Tests for district resolution and distance features, using the default city and synthetic addresses."""

import math
import random
import re
from dataclasses import replace

from griya.market import District
from griya.operators import features
from griya.queries.features import match_district_label
from griya.surabaya import CITY, PORTAL
from tests.support import column, create_table_df, create_df


def create_locations_df(spark, locations):
    rows = ((row_id, *location) for row_id, location in enumerate(locations))
    return create_df(
        spark,
        rows,
        "row_id long, alamat_teks string, latitude double, longitude double",
    )


def test_every_default_district_is_searched_once():
    assert sorted(search.district for search in PORTAL.searches) == sorted(
        district.name for district in CITY.districts
    )
    assert len(PORTAL.regions) == 5


def test_location_prefers_address_for_district_and_coordinates_for_distance(spark):
    cases = {
        ("Rungkut, Surabaya", None, None): ("Rungkut", "label_alamat", 7.37),
        ("Kec. Rungkut; Surabaya", -7.28, 112.76): ("Rungkut", "label_alamat", 2.65),
        ("Wiyung, Gubeng", -7.3, -7.3): ("Wiyung", "label_alamat", 9.42),
        ("Jl. A kec. Wiyung dekat kecamatan Gubeng", None, None): (
            "Gubeng",
            "label_alamat",
            2.58,
        ),
        ("Jl. Raya Kenjeran, Surabaya", -7.28, 112.76): (
            "Gubeng",
            "perkiraan_centroid_GPS",
            2.65,
        ),
        (None, -7.2575, 112.7521): ("Genteng", "perkiraan_centroid_GPS", 0.0),
        ("Kec.Rungkut", math.nan, 112.7): ("Tidak diketahui", "tidak_diketahui", None),
    }
    located_df = features.with_location(
        create_locations_df(spark, cases), CITY
    ).orderBy("row_id")
    actual = located_df.select(
        "kecamatan", "asal_kecamatan", "jarak_ke_pusat_kota"
    ).collect()
    assert list(map(tuple, actual)) == list(cases.values())


def compute_distance_km(lat, lon, district):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2
        * 6371
        * math.asin(
            math.dist(
                to_unit_vector(lat, lon), to_unit_vector(district.lat, district.lon)
            )
            / 2
        ),
        2,
    )


def test_nearest_centroid_grid_lookup_matches_brute_force(spark):
    rng = random.Random(6)
    points = [(lat, lon) for lat in CITY.lat_range for lon in CITY.lon_range]
    points += [
        ((a.lat + b.lat) / 2, (a.lon + b.lon) / 2)
        for a in CITY.districts
        for b in CITY.districts
    ]
    points += [
        (rng.uniform(*CITY.lat_range), rng.uniform(*CITY.lon_range))
        for _ in range(8_000)
    ]
    located_df = features.with_nearest_district(
        create_locations_df(spark, [(None, *point) for point in points]), CITY
    )
    for row in located_df.select(
        "latitude", "longitude", "kecamatan", "centroid_km"
    ).collect():
        distances = [
            compute_distance_km(row.latitude, row.longitude, district)
            for district in CITY.districts
        ]
        assert row.centroid_km == min(distances)
        assert row.kecamatan == CITY.districts[distances.index(min(distances))].name


def test_spellings_match_literally_and_names_take_precedence_over_aliases(spark):
    districts = (
        District("St. O'Neil (a+b) x", -7.3, 112.7, "Twin"),
        District("Twin", -7.2, 112.8),
    )
    locations = [
        (address, None, None)
        for address in ("st. o'neil (a+b) x", "stx o'neil aab x", "twin")
    ]
    labelled_df = features.with_labelled_district(
        create_locations_df(spark, locations), replace(CITY, districts=districts)
    )
    assert [row.kecamatan for row in labelled_df.orderBy("row_id").collect()] == [
        districts[0].name,
        None,
        "Twin",
    ]


def test_empty_gazetteer_returns_unknown_district(spark):
    row = features.with_location(
        create_locations_df(spark, [("kec. , ", -7.28, 112.76)]),
        replace(CITY, districts=()),
    ).first()
    assert (row.kecamatan, row.jarak_ke_pusat_kota) == ("Tidak diketahui", 2.65)


def test_district_lookup_matches_reference_with_50k_districts(spark, tmp_path):
    rng = random.Random(8)
    names = [
        f"Desa{i // 2}{' Timur' * (i % 2)}" for i in rng.sample(range(50_000), 50_000)
    ]
    aliases = [rng.choice(names).upper() if i % 9 else f"St. é{i}" for i in range(300)]
    district_by_spelling = {}
    for spelling, name in (*zip(names, names), *zip(aliases, names)):
        district_by_spelling.setdefault(
            spelling.lower(), (len(district_by_spelling), name)
        )

    def lookup_district(address):
        for part in re.split("[,;]", address):
            if entry := district_by_spelling.get(
                re.sub(r"^kec(amatan)?\.?\s+", "", part.strip())
            ):
                return entry[1]
        starts = [
            prefix.end() for prefix in re.finditer(r"\bkec(amatan)?\.?\s+", address)
        ]
        phrases = {
            address[start : word.end()]
            for start in starts
            for word in re.finditer(r"\w+", address)
        }
        return min(
            (
                district_by_spelling[phrase]
                for phrase in phrases & district_by_spelling.keys()
            ),
            default=(0, None),
        )[1]

    templates = [
        "Jl. {}, {}",
        "Jl. A kec. {} dekat Kecamatan\xa0{} 5",
        " KEC {} ; {}",
        "kec.{} sekec {}",
        "di kec {}x{}",
    ]
    addresses = [
        rng.choice(templates).format(*rng.choices(names[:300] + aliases, k=2))
        for _ in range(600)
    ]
    entries = zip(names, [*aliases, *[None] * len(names)])
    districts = (
        {"ord": i, "district": name, "alt_spelling": alias}
        for i, (name, alias) in enumerate(entries)
    )
    listings = (
        {"row_id": i, "alamat_teks": address}
        for i, address in enumerate([*addresses, "", None])
    )
    for name, rows in (("districts", districts), ("portal_listings", listings)):
        create_table_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [lookup_district(address.lower()) for address in addresses]
    assert column(match_district_label(spark, str(tmp_path)), "kecamatan") == [
        *expected,
        None,
        None,
    ]
    assert 100 < expected.count(None) < 300
