"""Admit listings under regional quotas while deduplicating by URL.

The rule is sequential: in arrival order, a listing is admitted if its region is under quota and its
URL has not already been admitted. A URL skipped by a full region can still be admitted in another,
so deduplicating first and applying quotas afterwards gives incorrect results.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from griya.functions.sql import any_of, array, literal, struct
from griya.functions.text import strip
from griya.market import CrawlDefaults, Portal
from griya.operators.frames import (
    broadcast_if_small,
    with_columns,
    first_per_key,
    join_lookup,
    project,
    union_by_name,
    summarize,
)
from griya.operators.quotas import get_regions_under_quota, quota
from griya.operators.ranking import BLOCK_ROWS, number_rows
from griya.sources.scratch import materialize, store

# Maximum number of candidates per snapshot to process sequentially in a single task.
MAX_SEQUENTIAL_ROWS = 100_000

_ADVERT_KEY = ["snapshot_id", "url_listing"]
_REGION_KEY = ["snapshot_id", "wilayah_scraping"]


def drop_already_stored(listings: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop listings whose exact URL is already stored in the same snapshot.

    Stored URLs are deduplicated first, so a heavily duplicated advert is shuffled once per task.
    Adding the hash to the join key forces a separate shuffle on that side, which adaptive query
    execution needs in order to split skewed keys in the incoming listings.
    """
    hash_expr = f"xxhash64({', '.join(_ADVERT_KEY)})"
    stored_keys = with_columns(
        stored.select(*_ADVERT_KEY).filter("url_listing IS NOT NULL").distinct(),
        _hash=hash_expr,
    )
    return (
        with_columns(listings, _hash=hash_expr)
        .join(stored_keys, ["_hash", *_ADVERT_KEY], "left_anti")
        .select(*listings.columns)
    )


def admit_new(
    listings: DataFrame,
    stored: DataFrame,
    snapshot_states: DataFrame,
    order: Sequence[str],
) -> DataFrame:
    """Return the new listings to append to resumable snapshots, with their ``snapshot_date``."""
    deduplicated_df = first_per_key(listings, [*_ADVERT_KEY, "wilayah_scraping"], order)
    candidates = join_lookup(
        drop_already_stored(deduplicated_df, stored),
        get_regions_under_quota(snapshot_states),
        _REGION_KEY,
        spread_by="url_listing",
    )
    return admit(candidates, order).drop("room", "region_rank")


def quota_sample(
    listings: DataFrame,
    portal: Portal,
    target: int = CrawlDefaults.target_rows,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Select up to ``target`` distinct adverts in ``row_id`` order, balanced across search regions.

    Given the cutoff row at which each region reaches its quota, every URL can be assigned independently
    to its first observation in a region still under quota. Cutoffs are found iteratively: assign all
    URLs, record where each region reaches its quota, and reassign. Each iteration finalizes at least
    one more region and collects only a count and a row id per region to the driver.
    """
    regions = portal.regions[:target]
    observations = project(
        listings, "row_id", "wilayah_scraping", url_listing=strip("url_listing")
    )
    eligible_df = observations.filter(
        f"url_listing <> '' AND wilayah_scraping IN ({', '.join(map(literal, regions))})"
    )
    first_row_aggs = {
        f"first_{i}": f"min(if(wilayah_scraping = {literal(r)}, row_id, NULL))"
        for i, r in enumerate(regions)
    }
    adverts = store(summarize(eligible_df, ["url_listing"], **first_row_aggs))
    region_quotas = {
        region: quota(str(target), i, len(portal.regions))
        for i, region in enumerate(regions)
    }
    cutoffs: dict[str, int] = {}
    while True:
        assignments = _first_eligible_observations(adverts, region_quotas, cutoffs)
        region_counts = summarize(
            assignments, ["wilayah_scraping", "room"], n="count(*)"
        ).collect()
        total = sum(region.n for region in region_counts)
        ranked_df = number_rows(
            assignments,
            "region_rank",
            ["row_id"],
            ["wilayah_scraping"],
            row_count=total,
            block_rows=block_rows,
        )
        if all(region.n <= region.room for region in region_counts):
            return ranked_df.select(
                "row_id", "url_listing", "wilayah_scraping", "region_rank"
            )
        cutoffs = dict(
            ranked_df.filter("region_rank = room")
            .select("wilayah_scraping", "row_id")
            .collect()
        )


def _first_eligible_observations(
    adverts: DataFrame, region_quotas: Mapping[str, str], cutoffs: Mapping[str, int]
) -> DataFrame:
    """Return each advert's earliest observation at or before that region's cutoff row."""
    conditions, observations = [], []
    for i, (region, quota_expr) in enumerate(region_quotas.items()):
        conditions.append(
            f"first_{i} <= {cutoffs[region]}"
            if region in cutoffs
            else f"first_{i} IS NOT NULL"
        )
        observation = struct(
            row_id=f"first_{i}", wilayah_scraping=literal(region), room=quota_expr
        )
        observations.append(f"if({conditions[-1]}, {observation}, NULL)")
    assignments = project(
        adverts.filter(any_of(conditions)),
        "url_listing",
        entry=f"array_min({array(observations)})",
    )
    return assignments.select("url_listing", "entry.*")


def admit(
    candidates: DataFrame, order: Sequence[str], walk_rows: int = MAX_SEQUENTIAL_ROWS
) -> DataFrame:
    """Apply the admission rule per snapshot, given each region's positive remaining quota in ``room``.

    Returns the admitted rows with their ``region_rank``. Admission reads only the keys, ``order`` and
    ``room``. The other columns are joined back once on ``order``, which must be unique within a snapshot.
    """
    candidates = materialize(candidates)
    admitted_df = _resolve_admissions(
        candidates.select(*_ADVERT_KEY, "wilayah_scraping", "room", *order),
        order,
        walk_rows,
    )
    return candidates.join(
        admitted_df.select("snapshot_id", *order, "region_rank"),
        ["snapshot_id", *order],
    )


def _resolve_admissions(
    candidates: DataFrame, order: Sequence[str], walk_rows: int
) -> DataFrame:
    """Process each small snapshot in a single task, and losslessly prune larger ones until they fit.

    A region is guaranteed to be full after ``room`` first observations, so its later candidates can be
    pruned, which may turn duplicates in other regions into first observations. Each iteration finalizes
    at least one region. Once nothing more can be pruned, the first observations are the admitted rows.
    """
    admitted_dfs, previous_total = [], None
    while True:
        large_snapshots = summarize(candidates, ["snapshot_id"], n="count(*)").filter(
            f"n > {walk_rows}"
        )
        (total,) = large_snapshots.selectExpr("sum(n)").first()
        if total is None:
            return union_by_name([*admitted_dfs, _walk(candidates, order)])
        large_snapshots = broadcast_if_small(large_snapshots.select("snapshot_id"))
        admitted_dfs.append(
            _walk(candidates.join(large_snapshots, "snapshot_id", "left_anti"), order)
        )
        candidates = candidates.join(large_snapshots, "snapshot_id", "left_semi")
        first_observations = number_rows(
            materialize(first_per_key(candidates, _ADVERT_KEY, order)),
            "region_rank",
            order,
            _REGION_KEY,
        )
        if total == previous_total:
            return union_by_name([*admitted_dfs, first_observations])
        sort_key = f"struct({', '.join(order)})"
        cutoffs = project(
            first_observations.filter("region_rank = room"),
            *_REGION_KEY,
            _full_at=sort_key,
        )
        joined_df = join_lookup(
            candidates, cutoffs, _REGION_KEY, spread_by="url_listing", how="left"
        )
        candidates = materialize(
            joined_df.filter(f"_full_at IS NULL OR {sort_key} <= _full_at").drop(
                "_full_at"
            )
        )
        previous_total = total


def _walk(candidates: DataFrame, order: Sequence[str]) -> DataFrame:
    """Apply the admission rule sequentially. Each snapshot must fit in a single task."""
    sort_keys = [(name, "ascending") for name in order]

    def admit_snapshot_rows(snapshot: pa.Table) -> pa.Table:
        sorted_table = snapshot.sort_by(sort_keys)
        columns = (
            sorted_table[name].to_pylist()
            for name in ("url_listing", "wilayah_scraping", "room")
        )
        region_counts: Counter[str] = Counter()
        row_index_by_url: dict[str, int] = {}
        ranks = []
        for row_index, (url, region, capacity) in enumerate(zip(*columns)):
            if (
                region_counts[region] < capacity
                and row_index_by_url.setdefault(url, row_index) == row_index
            ):
                region_counts[region] += 1
                ranks.append(region_counts[region])
        admitted_table = sorted_table.take(
            pa.array(row_index_by_url.values(), pa.int64())
        )
        return admitted_table.append_column("region_rank", pa.array(ranks, pa.int64()))

    schema = with_columns(candidates, region_rank="bigint(NULL)").schema
    return candidates.groupBy("snapshot_id").applyInArrow(admit_snapshot_rows, schema)
