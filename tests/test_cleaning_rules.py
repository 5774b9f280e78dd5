"""Example-based tests for the cleaning rules, using the default city and synthetic listings."""

import pytest

from griya.functions.sql import literal
from griya.operators import cleaning, duplicates, outliers
from griya.operators.feeds import CHECKED_COLUMNS, normalize_feed, merge_feeds
from griya.operators.normalize import normalize
from griya.queries.inputs import read_combined_feeds
from griya.schema import CONDITION, DataError
from griya.surabaya import CITY
from tests.support import assert_same_rows, column, create_table_df

HOUSE = {"harga": "1000000000", "luas_tanah": "100", "luas_bangunan": "180"}


@pytest.fixture
def feed(spark):
    def create_feed_df(overrides):
        rows = [
            {"row_id": i, **HOUSE, **override}
            for i, override in enumerate(overrides, start=1)
        ]
        return normalize_feed(create_table_df(spark, "broker_listings", rows), "broker")

    return create_feed_df


def test_sql_literal_escapes_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "\\u0041",
        "\\%_",
        "${spark.app.name}",
        "line\nbreak\0",
        "/* -- ",
        "🏠",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_text_rules(feed):
    cases = {
        ("Rumah dekat Sidoarjo", "Gunung Anyar, Kota Surabaya"): None,
        ("Rumah dekat Sidoarjo", "GUNUNGANYAR\xa0,surabaya"): None,
        ("Rumah dekat Sidoarjo", "Surabaya"): "out_of_area",
        ("Lelang", "Jl. Raya Gresik, Krembangan, Surabaya"): "out_of_area",
        ("Rumah SITAAN bank", None): "auction",
        ("Rumah bukan lelang", None): "auction",
        ("❤️Pra-Lelang", None): "auction",
        ("Rumah dekat universitas", None): None,
        ("lelang_1 ésita 𝐀sita sita²", None): None,
        ("Rumah Kost Aktif", None): "nonresidential",
        ("Dijual Ruko 3 Lantai", None): "nonresidential",
        ("Rumah Cocok Untuk Kos", None): None,
        ("Dijual cepat ruko", None): None,
        ("Murah\nruko", None): None,
        ("Dekat kampus rumah kos", None): None,
        ("luas " * 5_000 + "eks penginapan", None): "nonresidential",
        (None, None): None,
    }
    listings = feed(
        {"judul_listing": title, "alamat_teks": address} for title, address in cases
    )
    assert column(cleaning.apply_row_rules(listings, CITY), "dropped_at") == list(
        cases.values()
    )


def test_condition_classification(feed):
    ambiguous = ("Tidak diketahui", "judul_ambigu", "")
    cases = {
        (" Bagus", "Rumah butuh renov"): ("Terawat", "kolom_sumber", " Bagus"),
        ("lumayan", "Rumah\t BARU terawat"): ("Baru", "judul_listing", "rumah baru"),
        (None, "Rumah baru renovasi"): ("Direnovasi", "judul_listing", "baru renovasi"),
        (None, "Rumah butuh renov"): ("Perlu renovasi", "judul_listing", "butuh renov"),
        (None, "Proses renovasi"): (
            "Sedang renovasi",
            "judul_listing",
            "proses renovasi",
        ),
        (None, "Kondisi rumah prima"): (
            "Terawat",
            "judul_listing",
            "kondisi rumah prima",
        ),
        (None, "Belum pernah renovasi"): ambiguous,
        (None, "Brand new, perlu renovasi"): ambiguous,
        (None, "Rumah tinggal"): ("Tidak diketahui", "tidak_tersedia", ""),
    }
    listings = feed(
        {"kondisi_properti": condition, "judul_listing": title}
        for condition, title in cases
    )
    actual = (
        cleaning.apply_row_rules(listings, CITY)
        .orderBy("row_id")
        .select(*CONDITION)
        .collect()
    )
    assert dict(zip(cases, map(tuple, actual))) == cases


@pytest.mark.parametrize(
    ("name", "cases"),
    [
        (
            "harga",
            {
                "abc": None,
                "inf": None,
                "3d": None,
                "1e999": None,
                "\xa03.0 ": 3,
                "-.5E1": -5,
            },
        ),
        ("lantai", {"0": None, "1": 1, "1.5": None, "6": 6, "7": None}),
        ("carport", {"0": 0, "10": 10, "11": None, "-1": None}),
        ("kamar_tidur", {"30": 30, "31": None, "1e300": None}),
        ("taman", {"0": 0, "1.0": 1, "2": None}),
        ("furnished", {" FULLY furnished ": "Furnished", "Bagus": None}),
    ],
)
def test_normalization(feed, name, cases):
    assert column(normalize(feed({name: text} for text in cases), CITY), name) == list(
        cases.values()
    )


def test_normalization_is_idempotent(spark, hostile_dir):
    normalized_df = normalize(read_combined_feeds(spark, hostile_dir), CITY)
    renormalized_df = normalize(normalize_feed(normalized_df, "portal"), CITY)
    assert_same_rows(
        renormalized_df.select("row_id", *CHECKED_COLUMNS),
        normalized_df.select("row_id", *CHECKED_COLUMNS),
    )


def test_deduplicates_by_url_with_fallback_to_attributes(feed):
    records = [(" a ", "100"), ("a", "5"), (None, "100"), (" ", "1e2"), (None, "7")]
    keyed_df = duplicates.with_advert_key(
        feed({"url_listing": url, "harga": price} for url, price in records)
    )
    deduplicated_df = duplicates.deduplicate_adverts(keyed_df, ["url_listing"]).orderBy(
        "row_id"
    )
    assert [tuple(row) for row in deduplicated_df.drop("feed").collect()] == [
        (1, "a", 2),
        (3, None, 2),
        (5, None, 1),
    ]
    assert dict(
        duplicates.repeats(keyed_df, []).select("row_id", "kept_row_id").collect()
    ) == {2: 1, 4: 3}


def test_iqr_filter_drops_both_tails_and_keeps_boundary_values(feed):
    listings = feed(
        {"luas_tanah": str(area)}
        for area in (15, 90, 100, 110, 120, 130, 140, 150, 5000)
    )
    fences = outliers.fit_fences(listings)
    assert fences.limits("luas_tanah") == pytest.approx((4.114661, 5.449219), abs=1e-6)
    assert len(set(fences.limits("harga"))) == 1
    assert column(outliers.drop_outliers(listings, fences), "luas_tanah") == [
        90,
        100,
        110,
        120,
        130,
        140,
        150,
    ]


def test_merge_feeds_validates_required_columns(spark):
    portal = create_table_df(spark, "portal_listings", [{"row_id": 1}])
    broker = create_table_df(spark, "broker_listings", [{"row_id": 1}])
    assert merge_feeds(portal.drop("taman", "wilayah_scraping"), broker).count() == 2
    with pytest.raises(DataError, match="harga, taman"):
        merge_feeds(portal.drop("taman", "harga"), broker.drop("taman", "harga"))
    with pytest.raises(DataError, match="row_id"):
        merge_feeds(portal, broker.drop("row_id"))
