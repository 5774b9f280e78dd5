"""Find comparables with a k-nearest-neighbour search over houses of similar size."""

import math

from pyspark.sql import DataFrame

from griya.functions.geo import EARTH_RADIUS_KM, distance_km
from griya.functions.numbers import is_finite, is_positive
from griya.functions.sql import literal, struct
from griya.operators.feeds import arrival_order
from griya.operators.frames import (
    with_columns,
    join_skewed,
    filter_without_pushdown,
    project,
    union_by_name,
    summarize,
)
from griya.operators.ranking import number_rows
from griya.schema import id_columns
from griya.sources.scratch import store

NUM_COMPARABLES = 5
# Each of a comparable's areas may differ by at most the subject house's area divided by this value.
SIZE_TOLERANCE_DIVISOR = 5

_AREA_COLUMNS = ("luas_tanah", "luas_bangunan")
_PIN_COLUMNS = ("latitude", "longitude")
_QUERY_POINT_KEY = [*_PIN_COLUMNS, *_AREA_COLUMNS]
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
# Distances are rounded to this precision, so houses up to this much farther away can still tie.
_ROUNDING_KM = 0.01
_RADIUS_GROWTH = 4

# Pad search ranges by this factor so that rounding errors cannot exclude a match.
_SAFETY_FACTOR = 1.001
_SIZE_MARGIN = _SAFETY_FACTOR / SIZE_TOLERANCE_DIVISOR
_IS_SIMILAR = " AND ".join(
    f"{SIZE_TOLERANCE_DIVISOR} * abs({area} - offer.{area}) <= {area}"
    for area in _AREA_COLUMNS
)

# A group's first batch is compared with every nearby query point. Later batches grow geometrically.
INITIAL_BATCH_SIZE = 12
_BATCH_GROWTH = 8

# Broadcast threshold in rows for the grid join, and the approximate number of cells probed per query point.
_BROADCAST_ROWS = 200_000
_CELLS_PER_QUERY_POINT = 18


def find_comparables(
    houses: DataFrame, k: int = NUM_COMPARABLES, queue_front: int = INITIAL_BATCH_SIZE
) -> DataFrame:
    """For each house with coordinates, find the ``k`` nearest others with land and building areas within 20% of its own.

    Returns the house's ids, a 1-based ``comparable_no``, ``harga``, the comparable's ids and price, and
    ``distance_km`` rounded to two decimals. There is no distance limit, and ties are broken by arrival order.

    Houses with identical coordinates and areas form one query point, which is searched once and contributes
    only its first few houses as candidates. Thousands of identical units therefore cost no more than one house.
    Other houses that share coordinates are grouped by size bucket and scanned in arrival order only as far as needed.
    """
    id_cols = id_columns(houses.columns)
    is_valid = " AND ".join(
        [*map(is_finite, _PIN_COLUMNS), *map(is_positive, _AREA_COLUMNS)]
    )
    arrival_key = struct(
        **{f"by_{i}": sort_expr for i, sort_expr in enumerate(arrival_order(id_cols))}
    )
    valid_df = store(
        project(
            houses.filter(is_valid),
            *id_cols,
            "harga",
            *_QUERY_POINT_KEY,
            arrival=arrival_key,
        )
    )
    ranked_df = with_columns(
        valid_df,
        place=f"row_number() OVER (PARTITION BY {', '.join(_QUERY_POINT_KEY)} ORDER BY arrival)",
    )
    # Keep k + 1 candidates because each house also matches itself.
    earliest_df = ranked_df.filter(f"place <= {k + 1}")
    candidates = store(
        project(
            earliest_df,
            *_QUERY_POINT_KEY,
            "arrival",
            "place",
            listing=f"struct({', '.join(id_cols)}, harga)",
        )
    )
    nearest_df = _find_nearest_offers(candidates, k + 1, queue_front)
    comparables_expr = (
        f"slice(filter(nearest, other -> other.arrival <> arrival), 1, {k})"
    )
    exploded_df = join_skewed(valid_df, nearest_df, _QUERY_POINT_KEY).selectExpr(
        *id_cols, "harga", f"posexplode({comparables_expr}) AS (i, other)"
    )
    return project(
        exploded_df,
        *id_cols,
        comparable_no="i + 1",
        harga="harga",
        **{
            f"comparable_{name}": f"other.listing.{name}"
            for name in (*id_cols, "harga")
        },
        distance_km="other.km",
    )


def _size_bucket(area: str, share: float = 1.0) -> str:
    return f"floor(log({1 + _SIZE_MARGIN}D, {area} * {share}D))"


def _find_nearest_offers(candidates: DataFrame, k: int, queue_front: int) -> DataFrame:
    """Return each query point with its ``k`` closest candidates of similar size in ``nearest``.

    Candidates are grouped by coordinates and size bucket, and the groups' first batches give an initial top k.
    Later batches are processed in order, and scanned for a query point only if their coordinates, earliest
    arrival and area ranges could improve its top k.
    """
    group_key = struct(
        **{
            name: _size_bucket(name) if name in _AREA_COLUMNS else name
            for name in _QUERY_POINT_KEY
        }
    )
    order = [f"arrival.{name}" for name in candidates.schema["arrival"].dataType.names]
    batched_df = number_rows(
        with_columns(candidates, queue=group_key), "turn", order, ["xxhash64(queue)"]
    )
    batched_df = store(
        with_columns(
            batched_df,
            batch=f"greatest(0, ceil(log({_BATCH_GROWTH}, turn / {queue_front})))",
        )
    )
    query_points = candidates.filter("place = 1").select(*_QUERY_POINT_KEY)
    results_by_radius = _search_grids(
        query_points,
        batched_df.filter("batch = 0").select(*_QUERY_POINT_KEY, "arrival", "listing"),
        k,
    )
    nearest_df, deferred_df = union_by_name(
        results_by_radius.values()
    ), batched_df.filter("batch > 0")
    if deferred_df.isEmpty():
        return nearest_df

    bound_aggs = {name: f"min({name})" for name in (*_QUERY_POINT_KEY, "arrival")} | {
        f"most_{a}": f"max({a})" for a in _AREA_COLUMNS
    }
    batch_bounds = store(summarize(deferred_df, ["queue", "batch"], **bound_aggs))
    may_match_size = " AND ".join(
        f"{SIZE_TOLERANCE_DIVISOR} * greatest(offer.{a} - {a}, {a} - offer.most_{a}) <= {a}"
        for a in _AREA_COLUMNS
    )
    kth_nearest = f"get(nearest, {k - 1})"
    threshold_expr = f"if({kth_nearest} IS NULL, NULL, struct({kth_nearest}.km AS km, {kth_nearest}.arrival AS first))"
    may_improve = "to_beat IS NULL OR struct(km, first) < to_beat"
    nearby_batches = union_by_name(
        _join_on_grid(
            project(df, *_QUERY_POINT_KEY, to_beat=threshold_expr),
            batch_bounds,
            degrees,
        )
        for degrees, df in results_by_radius.items()
    )
    pending_batches = project(
        nearby_batches.filter(may_match_size),
        *_QUERY_POINT_KEY,
        "km",
        "to_beat",
        "offer.queue",
        "offer.batch",
        first="offer.arrival",
    )
    pending_batches = store(pending_batches.filter(may_improve).drop("to_beat"))
    for (batch,) in sorted(pending_batches.select("batch").distinct().collect()):
        thresholds = project(nearest_df, *_QUERY_POINT_KEY, to_beat=threshold_expr)
        batches_to_scan = (
            pending_batches.filter(f"batch = {batch}")
            .join(thresholds, _QUERY_POINT_KEY, "left")
            .filter(may_improve)
            .drop("to_beat")
        )
        new_pairs = join_skewed(
            batches_to_scan,
            project(deferred_df, "queue", "batch", offer="struct(*)"),
            ["queue", "batch"],
        )
        affected_points = store(batches_to_scan.select(*_QUERY_POINT_KEY).distinct())
        affected_df, unchanged_df = (
            nearest_df.join(affected_points, _QUERY_POINT_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        updated_df = _select_top_k_offers(
            union_by_name(
                [
                    affected_df.selectExpr(*_QUERY_POINT_KEY, "inline(nearest)"),
                    _filter_similar_offers(new_pairs),
                ]
            ),
            k,
        )
        nearest_df = store(union_by_name([unchanged_df, updated_df]))
    return nearest_df


def _search_grids(
    query_points: DataFrame, candidates: DataFrame, k: int
) -> dict[float, DataFrame]:
    """Return query points with their ``nearest`` candidates, keyed by the search radius in degrees that resolved them.

    Query points are joined to candidates on a grid over location and size. A point is resolved once it has
    ``k`` matches within the search radius. Only unresolved points move on to the next, coarser grid.
    """
    extent = summarize(
        candidates,
        [],
        n="count(*)",
        degrees="coalesce(greatest(max(latitude) - min(latitude), max(longitude) - min(longitude)), 0)",
        narrowing="coalesce(cos(radians(max(abs(latitude)))), 1)",
    ).first()
    degrees = max(
        extent.degrees * math.sqrt(k / max(1, extent.n)),
        3 * _ROUNDING_KM / _KM_PER_DEGREE,
    )
    results_by_radius = {}
    while True:
        matches = _filter_similar_offers(
            _join_on_grid(query_points, candidates, degrees)
        )
        if degrees >= extent.degrees:
            return results_by_radius | {
                degrees: store(
                    query_points.join(
                        _select_top_k_offers(matches, k), _QUERY_POINT_KEY, "left"
                    )
                )
            }
        # The chord along the smallest circle of latitude is a lower bound on the distance covered.
        covered_km = (
            2 * EARTH_RADIUS_KM * extent.narrowing * math.sin(math.radians(degrees) / 2)
        )
        matches_in_radius = filter_without_pushdown(
            matches, f"km < {literal(covered_km - _ROUNDING_KM)}"
        )
        results_by_radius[degrees] = store(
            _select_top_k_offers(matches_in_radius, k).filter(f"size(nearest) = {k}")
        )
        query_points = store(
            query_points.join(results_by_radius[degrees], _QUERY_POINT_KEY, "left_anti")
        )
        if query_points.isEmpty():
            return results_by_radius
        degrees *= _RADIUS_GROWTH


def _join_on_grid(
    query_points: DataFrame, candidates: DataFrame, degrees: float
) -> DataFrame:
    """Join query points to candidates in compatible size buckets within ``degrees`` of latitude and longitude.

    Adds the candidate as ``offer`` and its distance as ``km``. Cells are about as wide as the search range,
    so each query point probes two cells on each of the four axes. The planner's size estimate ignores
    this explode, so the broadcast side is chosen from row counts.
    """
    radius = _SAFETY_FACTOR * degrees

    def get_spatial_cell(axis: str, offset: float = 0.0) -> str:
        return f"floor(({axis} + {literal(offset)}) / {literal(2 * radius)})"

    def get_size_cell(area: str, share: float = 1.0) -> str:
        return f"floor({_size_bucket(area, share)} / 2)"

    cell_exprs = {f"{axis}_cell": get_spatial_cell(axis) for axis in _PIN_COLUMNS} | {
        f"{area}_cell": get_size_cell(area) for area in _AREA_COLUMNS
    }
    cell_ranges = [
        (get_spatial_cell(axis, -radius), get_spatial_cell(axis, radius))
        for axis in _PIN_COLUMNS
    ]
    cell_ranges += [
        (get_size_cell(area, 1 - _SIZE_MARGIN), get_size_cell(area, 1 + _SIZE_MARGIN))
        for area in _AREA_COLUMNS
    ]
    query_cells = query_points
    candidate_cells = project(candidates, offer="struct(*)", **cell_exprs)
    for cell_col, (low, high) in zip(cell_exprs, cell_ranges):
        query_cells = with_columns(
            query_cells, **{cell_col: f"explode(sequence({low}, {high}))"}
        )
    if candidates.count() <= _BROADCAST_ROWS:
        candidate_cells = candidate_cells.hint("broadcast")
    else:
        query_cells = query_cells.hint(
            "broadcast"
            if query_points.count() * _CELLS_PER_QUERY_POINT <= _BROADCAST_ROWS
            else "merge"
        )
    pairs = query_cells.join(candidate_cells, list(cell_exprs))
    nearby_pairs = pairs.filter(
        " AND ".join(
            f"abs({axis} - offer.{axis}) <= {literal(radius)}" for axis in _PIN_COLUMNS
        )
    )
    return with_columns(
        nearby_pairs, km=distance_km(*_PIN_COLUMNS, "offer.latitude", "offer.longitude")
    )


def _filter_similar_offers(pairs: DataFrame) -> DataFrame:
    """Keep pairs within the size tolerance, selecting only the columns needed to rank and identify them."""
    return pairs.filter(_IS_SIMILAR).select(
        *_QUERY_POINT_KEY, "km", "offer.arrival", "offer.listing"
    )


def _select_top_k_offers(fitting: DataFrame, k: int) -> DataFrame:
    """Collect each query point's ``k`` closest matches as ``nearest``. Tasks keep only their top k before the shuffle."""
    ranked_df = with_columns(
        fitting,
        rank=f"row_number() OVER (PARTITION BY {', '.join(_QUERY_POINT_KEY)} ORDER BY km, arrival)",
    )
    nearest_expr = "sort_array(collect_list(struct(km, arrival, listing)))"
    return summarize(
        ranked_df.filter(f"rank <= {k}"), _QUERY_POINT_KEY, nearest=nearest_expr
    )
