"""Tests for cleaning with a gazetteer too large to inline in a query plan, using synthetic districts and adverts."""

from dataclasses import replace
from itertools import product

import pytest

from griya.market import District
from griya.ml.learners import Boosted
from griya.operators import scope
from griya.queries import audits, audits_sql, streams, streams_sql
from griya.sources import tables
from griya.surabaya import CITY
from tests.support import assert_same_rows, column, connect_duckdb, create_table_df

EDGE_CASE_NAMES = ["Sari", "Sari Timur", "St. é", "Dua, Tiga", "Ujung ", ""]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            audits.district_coverage, audits_sql.DISTRICT_COVERAGE, id="coverage"
        ),
        pytest.param(audits.audit_long_table, audits_sql.AUDIT_LONG_TABLE, id="audit"),
        pytest.param(
            streams.stream_clean_listings,
            streams_sql.STREAM_CLEAN_LISTINGS,
            id="stream",
        ),
    ],
)
def test_joined_gazetteer_matches_reference_sql(
    spark, hostile_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(tables, "MAX_DISTRICTS", 5)
    assert tables.read_city(spark, hostile_dir).gazetteer is not None
    assert_same_rows(
        query(spark, hostile_dir),
        connect_duckdb(hostile_dir).sql(statement).to_arrow_table(),
    )


@pytest.mark.parametrize("query", [streams.stream_price_scoring])
def test_predictions_match_for_inlined_and_joined_gazetteer(
    spark, tiny_dir, monkeypatch, query
):
    learner = Boosted(n_trees=3, max_depth=5)
    inlined_result = query(spark, tiny_dir, learner=learner).toArrow()
    monkeypatch.setattr(tables, "MAX_DISTRICTS", 5)
    assert inlined_result.num_rows > 0
    assert_same_rows(query(spark, tiny_dir, learner=learner), inlined_result)


@pytest.mark.parametrize("names", [EDGE_CASE_NAMES, []], ids=["odd", "none"])
def test_out_of_area_filter_keeps_same_rows_with_join_and_regex(spark, names):
    prefixes = ["", "Jl. Mawar, ", "x", "\N{HOUSE BUILDING}", "lain, surabaya; "]
    suffixes = [
        ", Surabaya",
        "\xa0,\nKota  Surabaya 60111",
        " Surabaya",
        ", Surabayan",
        ", Surabaya, Gresik",
    ]
    addresses = [
        None,
        *map(
            "".join,
            product(prefixes, ["SARI", "Timur", "sari timur", *names], suffixes),
        ),
    ]
    rows = (
        {"row_id": i, "judul_listing": "Dekat Sidoarjo", "alamat_teks": text}
        for i, text in enumerate(addresses)
    )
    listings = create_table_df(spark, "portal_listings", rows)
    districts = create_table_df(
        spark,
        "districts",
        ({"ord": i, "district": name} for i, name in enumerate(names)),
    )
    inlined_city = replace(
        CITY, districts=tuple(District(name, *CITY.center) for name in names)
    )
    in_area_ids = column(
        scope.drop_out_of_area(
            listings, replace(CITY, districts=(), gazetteer=districts)
        ),
        "row_id",
    )
    assert in_area_ids == column(
        scope.drop_out_of_area(listings, inlined_city), "row_id"
    )
    assert bool(in_area_ids) == bool(names) and len(in_area_ids) < len(addresses)
