"""Test quota admission against a sequential reference implementation, using synthetic candidates."""

import random
from collections import Counter, defaultdict

import pytest

from griya.operators import admission, quotas
from griya.operators.frames import create_small_df
from griya.surabaya import PORTAL
from tests.support import create_table_df

SCHEMA = "row_id long, snapshot_id long, wilayah_scraping string, url_listing string, room long"


def make_candidate(row_id, snapshot_id, region, url, room):
    return {
        "row_id": row_id,
        "snapshot_id": snapshot_id,
        "wilayah_scraping": region,
        "url_listing": url,
        "room": room,
    }


def reference_admission_ranks(candidates):
    seen_urls = defaultdict(set)
    admitted_counts = Counter()
    ranks = {}
    for row in sorted(candidates, key=lambda row: row["row_id"]):
        region_key = row["snapshot_id"], row["wilayah_scraping"]
        if (
            row["url_listing"] not in seen_urls[row["snapshot_id"]]
            and admitted_counts[region_key] < row["room"]
        ):
            seen_urls[row["snapshot_id"]].add(row["url_listing"])
            admitted_counts[region_key] += 1
            ranks[row["row_id"]] = admitted_counts[region_key]
    return ranks


def admitted(spark, candidates, walk_rows):
    admitted_df = admission.admit(
        create_small_df(spark, candidates, SCHEMA), ["row_id"], walk_rows
    )
    return dict(admitted_df.select("row_id", "region_rank").collect())


@pytest.mark.parametrize("walk_rows", [0, 1_000])
def test_url_skipped_by_full_region_consumes_next_region_quota(spark, walk_rows):
    region_urls = ["A1", "A2", "B2", "B3", "C3", "C4", "D4", "D5"]
    candidates = [
        make_candidate(i, 1, region, url, room=1)
        for i, (region, url) in enumerate(region_urls)
    ]
    assert [region_urls[i] for i in sorted(admitted(spark, candidates, walk_rows))] == [
        "A1",
        "B2",
        "C3",
        "D4",
    ]


@pytest.mark.parametrize(
    "walk_rows", [0, 200, 100_000], ids=["distributed", "cut_then_walked", "walked"]
)
def test_admission_matches_sequential_reference(spark, walk_rows):
    rng = random.Random(2)
    capacities = defaultdict(lambda: rng.randint(1, 6))
    candidates = []
    for row_id in rng.sample(range(10**6), 3_000):
        snapshot_id = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        region = rng.choice("AABCDE")
        url = rng.choice(["hot", str(rng.randrange(30)), str(rng.randrange(30))])
        candidates.append(
            make_candidate(
                row_id, snapshot_id, region, url, capacities[snapshot_id, region]
            )
        )
    assert admitted(spark, candidates, walk_rows) == reference_admission_ranks(
        candidates
    )


@pytest.mark.parametrize(
    ("target", "block_rows"), [(3, 1_000), (42, 1_000), (42, 5), (4_000, 1_000)]
)
def test_quota_sample_matches_sequential_reference(spark, target, block_rows):
    rng = random.Random(3)
    capacities = {
        region: len(range(i, target, 5)) for i, region in enumerate(PORTAL.regions)
    }
    regions = rng.choices(PORTAL.regions, [1, 2, 4, 8, 16], k=600)
    rows = [
        make_candidate(i, 0, region, str(rng.randrange(70)), capacities[region])
        for i, region in enumerate(regions)
    ]
    sample_df = admission.quota_sample(
        create_small_df(spark, rows, SCHEMA), PORTAL, target, block_rows
    )
    assert dict(
        sample_df.select("row_id", "region_rank").collect()
    ) == reference_admission_ranks(rows)


def test_quota_sample_cascades_displacement_across_all_regions(spark):
    region_urls = [
        (region, str(index + offset))
        for index, region in enumerate(PORTAL.regions)
        for offset in (0, 1)
    ]
    rows = [
        make_candidate(i, 0, region, url, room=1)
        for i, (region, url) in enumerate(region_urls)
    ]
    sample_df = admission.quota_sample(
        create_small_df(spark, rows, SCHEMA), PORTAL, target=5
    )
    assert sorted(row.row_id for row in sample_df.collect()) == [0, 2, 4, 6, 8]


def test_empty_input_admits_no_rows(spark):
    assert admitted(spark, [], admission.MAX_SEQUENTIAL_ROWS) == {}
    assert (
        admission.quota_sample(create_small_df(spark, [], SCHEMA), PORTAL).collect()
        == []
    )


def test_target_remainder_is_allocated_to_first_regions(spark):
    settings_df = create_table_df(
        spark, "crawl_snapshots", [{"snapshot_id": 1, "target_rows": 12}]
    )
    states = quotas.build_snapshot_states(
        settings_df, create_table_df(spark, "portal_listings", []), PORTAL
    )
    assert dict(
        quotas.compute_shortfalls(states).select("search_region", "quota").collect()
    ) == dict(zip(PORTAL.regions, [3, 3, 2, 2, 2]))


def test_only_large_snapshots_use_iterative_admission(spark, monkeypatch):
    iterated_snapshot_ids = set()
    first_per_key = admission.first_per_key

    def first_per_key_spy(df, *args):
        iterated_snapshot_ids.update(row.snapshot_id for row in df.collect())
        return first_per_key(df, *args)

    monkeypatch.setattr(admission, "first_per_key", first_per_key_spy)
    candidates = [
        make_candidate(i, max(0, i - 49), "A", str(i), room=3) for i in range(60)
    ]
    assert admitted(spark, candidates, walk_rows=10) == reference_admission_ranks(
        candidates
    )
    assert iterated_snapshot_ids == {0}
