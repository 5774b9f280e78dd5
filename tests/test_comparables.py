"""Tests for the comparables search against a brute-force reference, using synthetic houses."""

import math
import random
from itertools import islice

import pytest

from griya.operators import comparables as operator
from griya.operators.comparables import INITIAL_BATCH_SIZE, find_comparables
from tests.support import get_physical_plan, create_df

SCHEMA = "feed string, row_id long, harga double, latitude double, longitude double, luas_tanah double, luas_bangunan double"


def haversine_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a[3:5], *b[3:5]))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return round(2 * 6371 * math.asin(math.sqrt(haversine)), 2)


def brute_force_comparables(houses):
    geolocated = [house for house in houses if house[3] is not None]
    for subject in geolocated:
        candidates = [
            h
            for h in geolocated
            if h != subject
            and all(5 * abs(h[i] - subject[i]) <= subject[i] for i in (5, 6))
        ]
        nearest = sorted(
            candidates, key=lambda h: (haversine_km(subject, h), h[0] != "portal", h[1])
        )[:5]
        yield from (
            (*subject[:2], rank, subject[2], *h[:3], haversine_km(subject, h))
            for rank, h in enumerate(nearest, start=1)
        )


@pytest.mark.parametrize("queue_front", [INITIAL_BATCH_SIZE, 1])
def test_comparables_match_brute_force(spark, queue_front):
    rng = random.Random(1)
    houses = [
        ("portal", -1, 1.0, None, None, 100.0, 100.0),
        ("portal", -2, 1.0, -7.3, 112.7, 9e3, 9e3),
    ]
    houses += [
        ("portal", -3, 1.0, -7.5, 112.5, 1e3, 1e3),
        ("broker", -3, 1.0, -7.1, 112.9, 800.0, 1200.0),
    ]
    for i in range(600):
        jitter = rng.choice([0, 0.0002, 0.01, 0.19])
        coordinates = (
            -7.3 + rng.uniform(-jitter, jitter),
            112.7 + rng.uniform(-jitter, jitter),
        )
        areas = rng.choices(
            [80.0, 100.0, 100.0, 120.0, 125.0, rng.uniform(60, 400)], k=2
        )
        houses.append(
            (("portal", "broker")[i % 2], i // 2, float(i), *coordinates, *areas)
        )
    actual_df = find_comparables(
        create_df(spark, houses, SCHEMA), queue_front=queue_front
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_comparables(houses)
    )


def test_many_houses_at_same_coordinates_get_first_matches_by_row_id(spark):
    rng = random.Random(2)
    houses = [
        ("portal", i, 1.0, -7.3, 112.7, rng.uniform(90, 150), rng.uniform(90, 150))
        for i in range(8_000)
    ]
    actual = (
        find_comparables(create_df(spark, houses, SCHEMA))
        .orderBy("row_id", "comparable_no")
        .toArrow()
    )
    expected = []
    for subject in houses:
        candidate_ids = (
            h[1]
            for h in houses
            if h != subject
            and all(5 * abs(h[i] - subject[i]) <= subject[i] for i in (5, 6))
        )
        expected += islice(candidate_ids, 5)
    assert actual["comparable_row_id"].to_pylist() == expected


def test_empty_input_returns_no_comparables(spark):
    assert find_comparables(create_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("limit", [0, 59])
def test_locations_replicated_across_grid_cells_are_broadcast_only_within_row_limit(
    spark, monkeypatch, limit
):
    rng = random.Random(4)
    plans = []
    original_store = operator.store
    monkeypatch.setattr(operator, "_BROADCAST_ROWS", limit, raising=False)
    monkeypatch.setattr(
        operator,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or original_store(df),
    )
    houses = [
        ("portal", i, 1.0, -7.3 + rng.random() / 9, 112.7, 100.0, rng.uniform(90, 110))
        for i in range(59)
    ]
    houses.append(("portal", 59, 1.0, -7.3, 112.7, 100.0, 900.0))
    assert sorted(
        map(tuple, find_comparables(create_df(spark, houses, SCHEMA)).collect())
    ) == sorted(brute_force_comparables(houses))
    joins = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "Join" in line and "latitude_cell" in line
    ]
    assert "SortMergeJoin" in joins[0]
    assert ("BuildLeft" in joins[-1]) == (limit > 0)
