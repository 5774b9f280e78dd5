"""Tests for parsing and filtering search pages. The pages are synthetic, and some are intentionally corrupt."""

import json
import random
from collections import Counter

import pytest

from griya.functions.payloads import MAX_ADVERT_LENGTH
from griya.operators import pages
from griya.operators.frames import create_small_df
from griya.queries import crawl, crawl_sql
from griya.surabaya import PORTAL
from tests.support import assert_same_rows, column, connect_duckdb, create_table_df


def advert(advert_id, **fields):
    return json.dumps(
        {"slug": f"/properti/surabaya/hos{advert_id}/", **fields},
        separators=(",", ":"),
        ensure_ascii=False,
    )


def html(*chunks):
    return "".join(
        f"<script>self.__next_f.push([1,{json.dumps(chunk)}])</script>"
        for chunk in chunks
    )


def page_log(spark, documents):
    return create_table_df(
        spark,
        "page_log",
        [{"fetch_id": i, "html": document} for i, document in enumerate(documents)],
    )


def test_reassembles_payload_split_at_any_offset(spark):
    payload = '4:[{"title":"é \\"L\\" 🏠"}, (a[1])]\n'
    documents = [
        html(payload[:offset], payload[offset:]) for offset in range(len(payload) + 1)
    ]
    actual = pages.reassemble_payloads(page_log(spark, documents)).collect()
    assert len(actual) == len(documents)
    assert {(row.chunks, row.bad_chunks, row.payload) for row in actual} == {
        (2, 0, payload)
    }


def test_extracts_valid_embedded_adverts_intact(spark):
    nested = advert(3, title="nested")
    valid = [
        advert(1, title="brace } in {text", price=1.25),
        advert(2, similar=[json.loads(nested)], title=7),
        nested,
    ]
    invalid = [
        advert(4)[:-1] + ",}",
        advert(5).replace("hos", "aps"),
        advert(6, title="never closed")[:-1],
    ]
    payload = ",".join([invalid[0], valid[0], invalid[1], valid[1], invalid[2]])
    actual = (
        pages.explode_adverts(page_log(spark, [html(payload[:70], payload[70:])]))
        .orderBy("position")
        .collect()
    )
    assert [json.loads(row.listing_json) for row in actual] == [
        json.loads(text) for text in valid
    ]
    assert [(row.position, row.title) for row in actual] == [
        (1, "brace } in {text"),
        (2, None),
        (3, "nested"),
    ]


@pytest.mark.parametrize("filler", ["x", "🏠"])
def test_advert_length_limit_counts_code_points(spark, filler):
    max_title_length = MAX_ADVERT_LENGTH - len(advert(1, title=""))
    documents = [
        html(advert(1, title=filler * length) + ", more")
        for length in (max_title_length, max_title_length + 1)
    ]
    assert column(
        pages.explode_adverts(page_log(spark, documents)), "fetch_id", "fetch_id"
    ) == [0]


@pytest.mark.parametrize("folder", ["small_dir", "hostile_dir"])
def test_advert_extraction_matches_brace_counting_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = (
        connect_duckdb(data_dir)
        .sql(crawl_sql.EMBEDDED_LISTING_HEADINGS)
        .to_arrow_table()
    )
    assert_same_rows(
        crawl.explode_embedded_listings(spark, data_dir).drop("listing_json"), expected
    )


def test_classifies_pages_with_default_searches(spark):
    url = "https://listings.example/jual/surabaya/gununganyar/rumah/?page=2"
    usable_page = {
        "request_url": url,
        "final_url": url,
        "status": 200,
        "title": "Rumah di GUNUNG Anyar",
    }
    overrides = [
        {},
        {"status": 429},
        {"title": "Captcha"},
        {"status": None},
        {"title": "Anyar"},
        {"final_url": "/"},
    ]
    rows = [
        {"fetch_id": i, **usable_page, **override}
        for i, override in enumerate(overrides)
    ]
    classified_df = pages.describe(create_table_df(spark, "page_log", rows), PORTAL)
    assert column(classified_df, "verdict", "fetch_id") == [
        "usable",
        "blocked",
        "blocked",
        *["mismatched"] * 3,
    ]
    assert tuple(classified_df.select(*pages.TAG_COLUMNS).first()) == (
        "Gunung Anyar",
        "Surabaya Timur",
        0,
        1,
        2,
    )


def reference_crawl(rows, page_limits):
    empty_streaks = Counter()
    blocked_snapshots = set()
    retained_ids = set()
    for page in sorted(rows, key=lambda row: [row[name] for name in pages.CRAWL_ORDER]):
        snapshot = page["snapshot_id"]
        district = page["district"]
        if (
            snapshot in blocked_snapshots
            or page["page_number"] > page_limits.get(snapshot, 250)
            or empty_streaks[snapshot, district] == 3
        ):
            continue
        if page["verdict"] == "blocked":
            blocked_snapshots.add(snapshot)
            continue
        retained_ids.add(page["fetch_id"])
        empty_streaks[snapshot, district] = (
            0 if page["raw_listings"] else empty_streaks[snapshot, district] + 1
        )
    return retained_ids


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_page_filtering_matches_sequential_crawl(spark, block_rows):
    rng = random.Random(1)
    rows = []
    for fetch_id in range(900):
        slot = rng.randrange(3)
        (verdict,) = rng.choices(["usable", "mismatched", "blocked"], [80, 18, 2])
        rows.append(
            {
                "fetch_id": fetch_id,
                "snapshot_id": rng.choice([0, rng.randrange(25)]),
                "district": f"district {slot}",
                "slot": slot,
                "region_ord": 0,
                "page_number": rng.randrange(12),
                "verdict": verdict,
                "raw_listings": rng.randrange(4) if verdict == "usable" else 0,
            }
        )
    page_limits = {snapshot: rng.randrange(12) for snapshot in range(1, 25, 2)}
    settings = create_table_df(
        spark,
        "crawl_snapshots",
        [
            {"snapshot_id": snapshot, "max_pages": limit}
            for snapshot, limit in page_limits.items()
        ],
    )
    schema = "fetch_id long, snapshot_id long, district string, slot int, region_ord int, page_number int"
    pages_df = create_small_df(
        spark, rows, f"{schema}, verdict string, raw_listings int"
    )
    retained_df = pages.with_kept_flag(
        pages_df, settings, block_rows=block_rows
    ).filter("kept")
    assert column(retained_df, "fetch_id", "fetch_id") == sorted(
        reference_crawl(rows, page_limits)
    )
