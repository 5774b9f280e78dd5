"""Exact Jaccard similarity self-join on word n-grams, using R-trees over count vectors.

A single tree over the whole corpus would neither fit in a task nor prune well, so the join is first
partitioned without losing any similar pair:

1. Documents with identical shingle sets form an equivalence class, and only one representative is compared.
2. Classes that share a pigeonhole signature form a cell. Similar sets always share one. Boilerplate can
   also connect dissimilar sets, so large cells are split by a prefix filter on their sets' rarest shingles.
3. In a large cell, the sets very close to its consensus set form a core. Core sets are pairwise similar,
   so large groups of near-duplicates need no internal comparisons.
4. Core and non-core sets are sorted by size and split into pages of bounded volume. Two pages in a cell
   form a tile if their size ranges allow a match, unless both belong to the core.

Each tile indexes the count vectors of one page, queries the tree with those of the other, and verifies
the candidate pairs. It emits a spanning forest and link counts rather than the pairs themselves.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from griya.llm.chunks import select_docs_with_id, map_chunks, deduplicate_by_id
from griya.llm.count_tree import similar_pairs
from griya.llm.texts import TextBuffer, mix64, rolling_hashes
from griya.operators.components import connected_components, find_min_reachable_nodes
from griya.operators.frames import with_columns, join_skewed, project, summarize
from griya.operators.ranking import balanced_block_rows, running_total
from griya.sources.scratch import store

PAGE_VOLUME = 1 << 19

# Per-set overhead added to the shingle count. This also bounds the number of sets per page.
_SET_WEIGHT = 256
# The number of parts per set is rounded up to a power of this factor, with some headroom.
_PARTS_GROWTH = 1.5
_SPARE_PARTS = 1.25
# Shingles that occur in more than this many sets of a cell are treated as boilerplate in that cell.
_MAX_RARE_FREQUENCY = 64
_CLASS_KEY = ["set_hash", "set_check"]
_MEMBER_COLUMNS = ["cell", "class_id", "size", "copies"]


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    groups: int = 64,
    page_volume: int = PAGE_VOLUME,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` per row.

    Each document is represented by its distinct shingles of ``shingle_words`` words, tokenized on ASCII
    whitespace with A-Z lowercased; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least ``min_percent``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of other rows linked directly. ``groups`` is the dimension
    of the count vectors; like ``page_volume``, it only affects performance.

    Null or blank text has no shingles or links. Duplicate rows match each other and are all returned.
    Rows without an id are dropped. If different texts share an id, all are matched to exact duplicates,
    but only one, chosen by hash, is matched to near-duplicates. Shingles are compared by 64-bit hashes.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent between 1 and 100."
        )
    docs = select_docs_with_id(docs)
    sets = store(_summarize_sets(docs, shingle_words, min_percent))
    representative_expr = "min(struct(doc_id AS class_id, text_hash))"
    classes = summarize(
        sets.filter("n_shingles > 0"),
        _CLASS_KEY,
        size="min(n_shingles)",
        first=representative_expr,
        copies="count(*)",
    ).select(*_CLASS_KEY, "size", "copies", "first.*")
    candidates = classes.join(_assign_cells(sets), "set_hash").join(
        docs.toDF("class_id", "text"), "class_id"
    )
    members = store(_with_shingles(candidates, shingle_words))
    members = _split_by_prefix_filter(members, min_percent, page_volume)
    marked = store(_mark_cores(members, min_percent, page_volume))
    paged = _with_pages(marked, min_percent, page_volume).join(
        members.select("class_id", "shingles"), "class_id"
    )
    matches = store(
        _search_tiles(paged, min_percent, groups).unionByName(
            _link_core_members(marked)
        )
    )

    components = connected_components(
        matches.filter("root < class_id").select("class_id", "root")
    )
    link_counts = summarize(matches, ["class_id"], links="sum(links)")
    linked_classes = link_counts.join(
        components.toDF("class_id", "component"), "class_id"
    )
    return project(
        join_skewed(
            sets.drop("signatures"),
            classes.join(linked_classes, "class_id", "left"),
            _CLASS_KEY,
            "left",
        ),
        "doc_id",
        "n_shingles",
        component_id="coalesce(component, class_id, doc_id)",
        n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_components`` cluster, preserving all columns."""
    root_ids = (
        jaccard_components(docs, shingle_words, min_percent)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return deduplicate_by_id(docs.join(root_ids, "doc_id", "left_semi"))


def _iter_shingle_sets(
    chunk: pa.RecordBatch, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    texts = TextBuffer.of(chunk)
    words = texts.words()
    hashes = words.hashes(
        texts.map(lambda char: ord(char.lower() if char.isascii() else char), np.int64)
    )
    shingles = rolling_hashes(hashes, shingle_words)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            yield rolling_hashes(hashes[start:end], end - start, seed=end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def signatures(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Return pigeonhole signatures; any two sets at least ``min_percent`` similar share one or more.

    If two sets differ in at most ``d`` elements and are partitioned the same way into more than ``d``
    parts, at most ``d`` parts differ. They therefore match on one of their ``d + 1`` largest parts, which
    are the least likely to match by chance. The larger set determines the number of parts, so
    signatures are generated for every possible size of a matching set.
    """
    if not len(shingles):
        return shingles

    def max_differences(size: int) -> int:
        return size * 100 // min_percent - size

    def partition_level(size: int) -> int:
        return math.ceil(
            math.log(_SPARE_PARTS * max_differences(size) + 1, _PARTS_GROWTH)
        )

    max_diff = max_differences(len(shingles))
    selected = []
    for exponent in range(
        partition_level(len(shingles)), partition_level(len(shingles) + max_diff) + 1
    ):
        n_parts = math.ceil(_PARTS_GROWTH**exponent)
        part_ids = (shingles >> 32) % n_parts
        hashes = np.arange(n_parts) + (n_parts << 32)
        np.add.at(hashes, part_ids, shingles)
        selected.append(
            hashes[
                np.argsort(-np.bincount(part_ids, minlength=n_parts), kind="stable")[
                    : max_diff + 1
                ]
            ]
        )
    return mix64(np.concatenate(selected))


def _summarize_sets(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    def summarize_chunk(chunk: pa.RecordBatch) -> list:
        sets = list(_iter_shingle_sets(chunk, shingle_words))
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        set_signatures = [signatures(shingles, min_percent) for shingles in sets]
        return [
            *chunk.columns[:2],
            [len(shingles) for shingles in sets],
            digests[::2],
            digests[1::2],
            set_signatures,
        ]

    schema = "doc_id long, text_hash long, n_shingles long, set_hash long, set_check long, signatures array<long>"
    return map_chunks(
        project(docs, "doc_id", text_hash="xxhash64(text)", text="text"),
        summarize_chunk,
        schema,
    )


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Assign a ``cell`` to each ``set_hash`` that shares a signature with another set.

    Sets in the same batch are linked locally, so each batch shuffles a signature only once.
    """

    def link_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, set_idx = np.unique(
                batch["set_hash"].to_numpy(), return_inverse=True
            )
            parent_idx = set_idx[pc.list_parent_indices(batch["signatures"]).to_numpy()]
            flat_signatures = batch["signatures"].flatten().to_numpy()
            distinct, first_idx, inverse = np.unique(
                flat_signatures, return_index=True, return_inverse=True
            )
            roots = hashes[
                find_min_reachable_nodes(
                    parent_idx, parent_idx[first_idx][inverse], len(hashes)
                )
            ]
            nulls = pa.nulls(len(distinct), pa.int64())
            linked = hashes[roots < hashes]
            yield pa.record_batch(
                {
                    "signature": distinct,
                    "set_hash": hashes[parent_idx[first_idx]],
                    "root": nulls,
                }
            )
            yield pa.record_batch(
                {"signature": linked, "set_hash": linked, "root": roots[roots < hashes]}
            )

    links = sets.select("set_hash", "signatures").mapInArrow(
        link_locally, "signature long, set_hash long, root long"
    )
    edges = project(
        links,
        "set_hash",
        root="coalesce(root, min(set_hash) OVER (PARTITION BY signature))",
    )
    return connected_components(edges.filter("root < set_hash")).toDF(
        "set_hash", "cell"
    )


def _with_shingles(classes: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> list:
        return [*chunk.columns[:-1], list(_iter_shingle_sets(chunk, shingle_words))]

    schema = ", ".join(
        [*(f"{name} bigint" for name in _MEMBER_COLUMNS), "shingles array<bigint>"]
    )
    representatives = deduplicate_by_id(
        classes, "class_id", preferring="struct(xxhash64(text) = text_hash, text_hash)"
    )
    return map_chunks(
        representatives.select(*_MEMBER_COLUMNS, "text"), shingle_chunk, schema
    )


def _find_oversized_cells(members: DataFrame, page_volume: int) -> DataFrame:
    cells = summarize(
        members,
        ["cell"],
        classes="count(*)",
        hub="min(class_id)",
        volume=f"sum(size + {_SET_WEIGHT})",
    )
    return cells.filter(f"volume > {page_volume}")


def _split_by_prefix_filter(
    members: DataFrame, min_percent: int, page_volume: int
) -> DataFrame:
    """Split cells larger than one page with a prefix filter, dropping sets left without candidates.

    With a cell's shingles sorted by ascending frequency, similar sets must share a shingle in their
    prefixes. A prefix is one longer than the number of unmatched shingles the set may have. For each
    prefix shingle, the set is linked to a set containing it. A set with too few rare shingles is also
    linked to a hub node representing all boilerplate. This separates texts that only share a footer.
    """
    cells = store(_find_oversized_cells(members, page_volume))
    if cells.isEmpty():
        return members
    with_cell_stats = join_skewed(members, cells, ["cell"], "left")
    oversized = with_cell_stats.filter("hub IS NOT NULL")
    exploded = project(oversized, "cell", "class_id", shingle="explode(shingles)")
    # One row over the frequency limit identifies a shingle as boilerplate, so tasks shuffle no more than that.
    ranked = with_columns(
        exploded,
        turn="row_number() OVER (PARTITION BY cell, shingle ORDER BY class_id)",
    )
    capped = ranked.filter(f"turn <= {_MAX_RARE_FREQUENCY + 1}")
    inverted_index = summarize(
        capped, ["cell", "shingle"], holders="collect_list(class_id)"
    )
    rare_shingles = inverted_index.filter(f"size(holders) <= {_MAX_RARE_FREQUENCY}")
    entry_expr = "struct(size(holders), if(size(holders) > 1, shingle, 0), array_min(holders) AS holder)"
    postings = project(rare_shingles, entry=entry_expr, class_id="explode(holders)")
    neighbors = summarize(
        postings, ["class_id"], holders="sort_array(collect_list(entry)).holder"
    )
    prefix = f"slice(coalesce(holders, array()) || array(hub), 1, int(size * {100 - min_percent} div 100) + 1)"
    edges = project(
        oversized.join(neighbors, "class_id", "left"),
        "class_id",
        other=f"explode(array_distinct({prefix}))",
    )
    partitioned = with_cell_stats.join(
        connected_components(edges).toDF("class_id", "part"), "class_id", "left"
    )
    candidates = partitioned.filter("hub IS NULL OR part IS NOT NULL")
    return store(
        with_columns(candidates, cell="xxhash64(cell, part)").select(*members.columns)
    )


def _mark_cores(members: DataFrame, min_percent: int, page_volume: int) -> DataFrame:
    """Flag the classes that belong to the ``core`` of a cell larger than one page.

    The intersection of two sets is at least the consensus minus the shingles missing from either, and
    their union is at most the consensus plus the extra shingles in either. They are therefore guaranteed
    to match if each deviates from the consensus by at most half of the allowed difference.
    """
    oversized = store(
        join_skewed(members, _find_oversized_cells(members, page_volume), ["cell"])
    )
    exploded = project(oversized, "cell", "classes", shingle="explode(shingles)")
    majority = summarize(
        exploded, ["cell", "classes", "shingle"], holders="count(*)"
    ).filter("2 * holders > classes")
    consensus = summarize(majority, ["cell"], consensus="collect_list(shingle)")
    overlap_expr = "bigint(size(array_intersect(shingles, consensus)))"
    with_overlap = with_columns(
        join_skewed(oversized, consensus, ["cell"]), common=overlap_expr
    )
    deviation = f"100 * (size(consensus) - common) + {min_percent} * (size - common)"
    core_flags = project(
        with_overlap,
        "class_id",
        core=f"2 * ({deviation}) <= {100 - min_percent}L * size(consensus)",
    )
    return project(
        members.join(core_flags, "class_id", "left"),
        *_MEMBER_COLUMNS,
        core="core IS TRUE",
    )


def _link_core_members(marked: DataFrame) -> DataFrame:
    core = marked.filter("core")
    totals = summarize(core, ["cell"], root="min(class_id)", total="sum(copies)")
    return project(
        join_skewed(core, totals, ["cell"]), "class_id", "root", links="total - copies"
    ).filter("links > 0")


def _with_pages(marked: DataFrame, min_percent: int, page_volume: int) -> DataFrame:
    """Add each class's ``page`` within its cell (odd for core pages) and the pages to compare it to (``partners``)."""
    row_count = marked.count()
    options = {
        "row_count": row_count,
        "block_rows": balanced_block_rows(marked, row_count),
    }
    totals = running_total(
        marked,
        "volume",
        f"size + {_SET_WEIGHT}",
        ["size", "class_id"],
        ["cell", "core"],
        **options,
    )
    paged = with_columns(totals, page=f"(volume - 1) div {page_volume} * 2 + int(core)")
    pages = summarize(paged, ["cell", "page"], least="min(size)", most="max(size)")
    tiles = pages.join(
        pages.toDF("cell", "other", "other_least", "other_most"), "cell"
    ).filter(
        f"""{min_percent} * least <= 100 * other_most AND {min_percent} * other_least <= 100 * most
            AND (page % 2 = 0 OR other % 2 = 0)"""
    )
    return paged.join(
        summarize(tiles, ["cell", "page"], partners="collect_list(other)"),
        ["cell", "page"],
    )


def _search_tiles(members: DataFrame, min_percent: int, groups: int) -> DataFrame:
    """Return each matched class's linked row count (``links``) and smallest reachable class id per tile."""

    def search_tile(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("page")
        ids, pages, copies = (
            tile[name].to_numpy() for name in ("class_id", "page", "copies")
        )
        sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
        queries, indexed = (np.flatnonzero(pages == page.as_py()) for page in key[1:])
        components = np.arange(len(ids))
        link_counts = np.zeros(len(ids), np.int64)
        for left, right in similar_pairs(sets, queries, indexed, min_percent, groups):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            components = find_min_reachable_nodes(
                components[left], components[right], len(ids)
            )[components]
        roots = ids.copy()
        np.minimum.at(roots, components, ids)
        return pa.table(
            {"class_id": ids, "root": roots[components], "links": link_counts}
        ).filter(link_counts > 0)

    tiled = project(
        with_columns(members, other="explode(partners)"),
        *("cell", "page", "class_id", "copies", "shingles"),
        low="least(page, other)",
        high="greatest(page, other)",
    )
    return tiled.groupBy("cell", "low", "high").applyInArrow(
        search_tile, "class_id bigint, root bigint, links bigint"
    )
