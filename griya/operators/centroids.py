"""Nearest-centroid search that scales to a gazetteer of any size.

Points are bucketed into progressively finer grid cells. Each cell inherits its parent's candidate
centroids and prunes them using the triangle inequality: a candidate is kept only if its distance to
the cell centre is at most the closest candidate's plus the cell diagonal. Once few candidates remain,
the cell's points are compared against only those. Empty cells are never created, and only cells with
too many candidates are subdivided.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame

from griya.functions import geo
from griya.functions.sql import array, literal
from griya.market import City
from griya.operators.frames import (
    with_columns,
    join_skewed,
    project,
    union_by_name,
    summarize,
)
from griya.schema import COORDINATES
from griya.sources.scratch import store

TARGET_CANDIDATES = 64

# Number of subdivisions per axis when a cell is split.
_GRID_SPLITS = 4
# Exceeds the combined rounding error from comparing two distances at a cell centre and again at a point.
_TOLERANCE_KM = "0.03D"
_ROOT_CELL = "1L"
_PIN_COLUMNS = ["_pin_lat", "_pin_lon"]


def join_nearest_district(
    listings: DataFrame, districts: DataFrame, city: City
) -> DataFrame:
    """Add the district with the nearest centroid as ``kecamatan`` and its distance as ``centroid_km``.

    Ties after rounding are broken by lowest ``ord``. Both columns are null if the point is outside the
    bounding box of ``city`` or no district has a centroid. Distances are computed once per distinct point.
    ``listings`` is scanned twice, with one scan reading only the coordinates.
    """
    in_bounds = geo.is_within_city_bounds(*COORDINATES, city)
    keyed_df = with_columns(
        listings.drop("kecamatan", "centroid_km"),
        **{
            key_col: f"if({in_bounds}, {source_col}, NULL)"
            for key_col, source_col in zip(_PIN_COLUMNS, COORDINATES)
        },
    )
    pairs = find_candidate_pairs(
        keyed_df.select(*_PIN_COLUMNS).dropna().distinct(), districts, city
    )
    nearest_df = summarize(
        pairs,
        _PIN_COLUMNS,
        best=f"min(struct({geo.distance_km(*_PIN_COLUMNS, 'lat', 'lon')} AS km, entry))",
    )
    district_lookup = project(
        nearest_df,
        *_PIN_COLUMNS,
        kecamatan="best.entry.district",
        centroid_km="best.km",
    )
    return join_skewed(keyed_df, district_lookup, _PIN_COLUMNS, "left").drop(
        *_PIN_COLUMNS
    )


def find_candidate_pairs(
    points: DataFrame, districts: DataFrame, city: City
) -> DataFrame:
    """Pair each (latitude, longitude) point with the ``lat``, ``lon`` and ``entry`` of its candidate centroids.

    A point has more than ``TARGET_CANDIDATES`` only if they are nearly equidistant. Identical centroids are deduplicated.
    """
    valid_districts = districts.filter("abs(lat) <= 90 AND abs(lon) <= 360")
    centroids = summarize(
        valid_districts, ["lat", "lon"], entry="min(struct(ord, district))"
    )
    points = store(points.toDF(*_PIN_COLUMNS))
    candidates_by_level = list(_resolve_cells_by_level(points, centroids, city))
    enclosing_cells = array(
        _cell_id(city, level) for level in range(1, len(candidates_by_level) + 1)
    )
    pairs = join_skewed(
        with_columns(points, cell=f"explode({enclosing_cells})"),
        union_by_name(candidates_by_level),
        ["cell"],
    )
    return pairs.select(*_PIN_COLUMNS, "lat", "lon", "entry")


def _cell_id(city: City, level: int) -> str:
    """Build an expression for a point's cell id at grid ``level``. Ids are unique across levels."""
    grid_size = _GRID_SPLITS**level
    return (
        f"{grid_size * grid_size} + {geo.get_grid_cell(*_PIN_COLUMNS, city, grid_size)}"
    )


def _resolve_cells_by_level(
    points: DataFrame, centroids: DataFrame, city: City
) -> Iterator[DataFrame]:
    """Yield the candidates of cells that need no further subdivision, from the coarsest grid to the finest."""
    unresolved_df = store(with_columns(centroids, cell=_ROOT_CELL))
    for level in count(1):
        bucketed_points = with_columns(
            points, parent=_cell_id(city, level - 1), cell=_cell_id(city, level)
        )
        candidates = store(_refine_parent_candidates(unresolved_df, bucketed_points))
        candidate_counts = summarize(
            candidates.filter(f"diagonal_km > {_TOLERANCE_KM}"),
            ["cell"],
            crowd="count(*)",
        )
        cells_to_split = store(candidate_counts.filter(f"crowd > {TARGET_CANDIDATES}"))
        yield candidates.join(cells_to_split, "cell", "left_anti")
        if cells_to_split.isEmpty():
            return
        unresolved_df = candidates.join(cells_to_split, "cell", "left_semi")


def _refine_parent_candidates(candidates: DataFrame, points: DataFrame) -> DataFrame:
    """Prune the candidates each ``cell`` inherits from its ``parent``, using the bounding box of the cell's points."""
    lat, lon = _PIN_COLUMNS
    diagonal_degrees = f"hypot(max({lat}) - min({lat}), max({lon}) - min({lon}))"
    cells = summarize(
        points,
        ["parent", "cell"],
        middle_lat=f"(min({lat}) + max({lat})) / 2",
        middle_lon=f"(min({lon}) + max({lon})) / 2",
        diagonal_km=f"{literal(geo.EARTH_RADIUS_KM)} * radians({diagonal_degrees})",
    )
    parent_candidates = project(candidates, "lat", "lon", "entry", parent="cell")
    cell_candidates = join_skewed(parent_candidates, store(cells), ["parent"])
    distances = with_columns(
        cell_candidates, km=geo.distance_km("middle_lat", "middle_lon", "lat", "lon")
    )
    min_distances = summarize(distances, ["cell"], least_km="min(km)")
    pruned_df = join_skewed(distances, min_distances, ["cell"]).filter(
        f"km <= least_km + diagonal_km + {_TOLERANCE_KM}"
    )
    return pruned_df.select("cell", "diagonal_km", "lat", "lon", "entry")
