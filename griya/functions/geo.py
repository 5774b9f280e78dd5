"""Compute distances and resolve addresses or coordinates to districts.

Districts are identified by their index in ``City.districts``.
"""

from functools import cache

import numpy as np

from griya.functions.sql import constant, literal, lookup, struct
from griya.functions.text import WORD_END, WORD_START, build_alternation, regex
from griya.market import City

EARTH_RADIUS_KM = 6371.0

# Optional prefix of a district name: "kec", "kec." or "kecamatan".
DISTRICT_PREFIX = r"kec(?:amatan)?\.?\s+"

_GRID_SIZE = 32
_ROUNDING_TOLERANCE_KM = 0.02


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance between two points given in degrees, rounded to two decimals."""
    haversine = f"""pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    return haversine_to_km(haversine)


def haversine_to_km(haversine: str) -> str:
    """Convert the haversine of a central angle to a great-circle distance, rounded to two decimals."""
    return f"rint({literal(2 * EARTH_RADIUS_KM)} * asin(sqrt({haversine})) * 100) / 100"


def is_within_city_bounds(lat: str, lon: str, city: City) -> str:
    """Check whether a point is inside the city's bounding box. False for null and NaN."""
    south, north, west, east = map(literal, (*city.lat_range, *city.lon_range))
    return f"coalesce({lat} >= {south} AND {lat} <= {north} AND {lon} >= {west} AND {lon} <= {east}, false)"


def get_district_name(index: str, city: City) -> str:
    """Return the district name, or null for a null index."""
    return (
        f"get({constant([d.name for d in city.districts], 'array<string>')}, {index})"
    )


def get_district_centroid(index: str, city: City) -> tuple[str, str]:
    """Return the latitude and longitude of a district's centroid."""
    lats = constant([d.lat for d in city.districts], "array<double>")
    lons = constant([d.lon for d in city.districts], "array<double>")
    return f"get({lats}, {index})", f"get({lons}, {index})"


def extract_district(address: str, city: City) -> str:
    """Return the district explicitly named in a lowercase address, or null.

    Use the leftmost comma-separated component that is a district name. Otherwise, match a prefixed name
    anywhere in the address, breaking ties by gazetteer order. Streets named after a district do not match.
    """
    spellings = city.spellings
    component_names = [
        name for name in spellings if name == name.strip() and not set(name) & set(",;")
    ]
    component_pattern = regex(
        rf"(?:^|[,;])\s*+(?:{DISTRICT_PREFIX})?+({build_alternation(component_names)})\s*+(?:[,;]|\z)"
    )
    prefixed_pattern = regex(
        f"{WORD_START}{DISTRICT_PREFIX}(?=({build_alternation(spellings)}){WORD_END})"
    )
    ordered_spellings = constant(list(spellings), "array<string>")
    prefixed_match = f"get(array_intersect({ordered_spellings}, regexp_extract_all({address}, {prefixed_pattern})), 0)"
    return f"""coalesce(
        {lookup(f"regexp_extract({address}, {component_pattern})", spellings, "int")},
        if(contains({address}, 'kec'), {lookup(prefixed_match, spellings, "int")}, NULL))"""


def _to_unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


@cache
def _build_candidate_grid(city: City) -> str:
    """Build a grid index over the city's bounding box, listing the nearest-district candidates per cell.

    By the triangle inequality, no other centroid can be nearest or tied, even after rounding distances.
    """
    (south, north), (west, east) = city.lat_range, city.lon_range
    midpoints = (np.arange(_GRID_SIZE) + 0.5) / _GRID_SIZE
    lat, lon = np.meshgrid(
        south + midpoints * (north - south),
        west + midpoints * (east - west),
        indexing="ij",
    )
    centroids = _to_unit_vectors(
        np.array([d.lat for d in city.districts]),
        np.array([d.lon for d in city.districts]),
    )
    distances_km = EARTH_RADIUS_KM * np.arccos(
        np.clip(_to_unit_vectors(lat.ravel(), lon.ravel()) @ centroids.T, -1, 1)
    )
    diagonal_km = (
        EARTH_RADIUS_KM * np.radians(np.hypot(north - south, east - west)) / _GRID_SIZE
    )
    search_radius_km = (
        distances_km.min(axis=1, keepdims=True, initial=np.inf)
        + diagonal_km
        + _ROUNDING_TOLERANCE_KM
    )
    return constant(
        [np.flatnonzero(mask).tolist() for mask in distances_km <= search_radius_km],
        "array<array<int>>",
    )


def get_grid_cell(lat: str, lon: str, city: City, grid_size: int) -> str:
    """Return a valid point's cell index in a ``grid_size`` x ``grid_size`` grid over the city's bounding box."""
    row, column = (
        f"least(bigint(({coordinate} - {literal(low)}) / {literal((high - low) / grid_size)}), {grid_size - 1})"
        for coordinate, (low, high) in ((lat, city.lat_range), (lon, city.lon_range))
    )
    return f"{row} * {grid_size} + {column}"


def find_nearest_centroid(lat: str, lon: str, city: City) -> str:
    """Return a struct with the nearest centroid's rounded distance (``km``) and ``district``.

    Ties after rounding are broken by gazetteer order, and invalid coordinates return null. Distances
    are computed only for the candidates in the point's grid cell, avoiding a full gazetteer scan.
    """
    cell_index = f"int({get_grid_cell(lat, lon, city, _GRID_SIZE)})"
    candidate_struct = struct(
        km=distance_km(lat, lon, *get_district_centroid("contender", city)),
        district="contender",
    )
    nearest = f"array_min(transform(get({_build_candidate_grid(city)}, {cell_index}), contender -> {candidate_struct}))"
    return f"if({is_within_city_bounds(lat, lon, city)}, {nearest}, NULL)"
