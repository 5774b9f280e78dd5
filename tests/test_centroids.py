"""Test the nearest-centroid join against a brute-force search. The districts are synthetic."""

import math

import numpy as np
import pytest

from griya.operators import features, gazetteer
from griya.operators.centroids import (
    TARGET_CANDIDATES,
    find_candidate_pairs,
    join_nearest_district,
)
from griya.queries.features import join_nearest_centroid
from griya.sources.tables import read_city, read_table
from griya.surabaya import CITY
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_table_df,
    create_df,
)

SOUTH_WEST, NORTH_EAST = zip(CITY.lat_range, CITY.lon_range)


def places(seed, count):
    """Generate points across the city's bounding box, with a third clustered within about 2 km of the centre."""
    rng = np.random.default_rng(seed)
    uniform_points = rng.uniform(SOUTH_WEST, NORTH_EAST, (count - count // 3, 2))
    return rng.permutation(
        np.vstack([uniform_points, rng.normal(CITY.center, 0.01, (count // 3, 2))])
    )


def create_districts_df(spark, centroids):
    rows = (
        {"ord": i, "district": f"Desa {i}", "lat": lat, "lon": lon}
        for i, (lat, lon) in enumerate(centroids)
    )
    return create_table_df(spark, "districts", rows)


def create_listings_df(spark, pins):
    rows = (
        {"row_id": i, "latitude": lat, "longitude": lon}
        for i, (lat, lon) in enumerate(pins)
    )
    return create_table_df(spark, "portal_listings", rows)


def to_unit_vectors(points):
    lat, lon = np.radians(points).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def brute_force_nearest_centroids(pins, centroids):
    centroids = to_unit_vectors(centroids)
    for pin in to_unit_vectors(pins):
        distances_km = np.round(
            2 * 6371 * np.arcsin(np.linalg.norm(centroids - pin, axis=1) / 2), 2
        )
        yield f"Desa {distances_km.argmin()}", distances_km.min()


def collect_nearest_centroids(df):
    return [
        tuple(row)
        for row in df.orderBy("row_id").select("kecamatan", "centroid_km").collect()
    ]


def test_join_matches_brute_force_with_50k_centroids(spark, tmp_path):
    centroids = places(1, 50_000)
    centroids[-50:] = centroids[:50]
    pins = np.vstack([places(2, 400), centroids[:50], SOUTH_WEST, NORTH_EAST])
    create_districts_df(spark, centroids).write.parquet(f"{tmp_path}/districts.parquet")
    create_listings_df(spark, pins).write.parquet(f"{tmp_path}/portal_listings.parquet")
    assert collect_nearest_centroids(
        join_nearest_centroid(spark, str(tmp_path))
    ) == list(brute_force_nearest_centroids(pins, centroids))


def test_candidates_per_pin_are_bounded_in_dense_areas(spark):
    pins_df = create_df(spark, places(3, 3_000), "lat double, lon double")
    centroids = np.vstack([places(4, 1_000), [CITY.center] * 500])
    pairs_df = find_candidate_pairs(
        pins_df, create_districts_df(spark, centroids), CITY
    )
    candidate_counts = [
        row["count"]
        for row in pairs_df.groupBy(*pairs_df.columns[:2]).count().collect()
    ]
    assert len(candidate_counts) == 3_000 and max(candidate_counts) <= TARGET_CANDIDATES
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


def test_ties_resolve_to_first_centroid_and_invalid_pins_to_null(spark):
    lat, lon = CITY.center
    angles = np.linspace(0, 2 * math.pi, 3 * TARGET_CANDIDATES)
    ring = zip(
        lat + 0.009 * np.sin(angles),
        lon + 0.009 * np.cos(angles) / math.cos(math.radians(lat)),
    )
    districts_df = create_districts_df(
        spark, [(None, lon), (math.nan, lon), (lat, math.inf), *ring]
    )
    invalid_pins = [(None, None), (math.nan, lon), (lat, math.inf), (lat, lat)]
    joined_df = join_nearest_district(
        create_listings_df(spark, [CITY.center, CITY.center, *invalid_pins]),
        districts_df,
        CITY,
    )
    assert collect_nearest_centroids(joined_df) == [("Desa 3", 1.0)] * 2 + [
        (None, None)
    ] * len(invalid_pins)


@pytest.mark.parametrize(
    ("pins", "centroids"),
    [([], [CITY.center]), ([CITY.center], [])],
    ids=["pins", "districts"],
)
def test_no_matches_when_either_table_is_empty(spark, pins, centroids):
    joined_df = join_nearest_district(
        create_listings_df(spark, pins), create_districts_df(spark, centroids), CITY
    )
    assert collect_nearest_centroids(joined_df) == [(None, None)] * len(pins)


@pytest.mark.parametrize(
    ("by_join", "in_plan"),
    [
        (join_nearest_district, features.with_nearest_district),
        (gazetteer.join_pin_offset, features.with_pin_offset),
        (gazetteer.join_location, features.with_location),
    ],
)
def test_gazetteer_join_matches_inlined_lookup(spark, hostile_dir, by_join, in_plan):
    listings_df, districts_df = (
        read_table(spark, hostile_dir, name)
        for name in ("portal_listings", "districts")
    )
    assert_same_rows(
        by_join(listings_df, districts_df, CITY),
        in_plan(listings_df, read_city(spark, hostile_dir)),
    )
