"""In-memory set similarity search within a single task, using an R-tree over count vectors.

A set's count vector is built by hashing its elements into a few buckets and counting each bucket.
The sum of the element-wise minima of two vectors is an upper bound on the sets' intersection size.
The same sum, taken with the upper corner of a bounding box, bounds the overlap with every set in the box.
"""

from collections.abc import Iterator, Sequence

import numpy as np

FAN_OUT = 8
_QUERY_BATCH_SIZE = 32
_BITMAP_WORDS_PER_BATCH = 1 << 18


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold_pct``. ``total_size`` is the sum of both set sizes."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


def build_count_vectors(sets: Sequence[np.ndarray], groups: int) -> np.ndarray:
    """Build one vector per set of hashes, counting its elements in each of ``groups`` buckets."""
    return np.array(
        [np.bincount(hashes % groups, minlength=groups) for hashes in sets], np.int32
    )


class CountTree:
    """A packed R-tree. The children of node ``i`` start at index ``i * FAN_OUT`` of the next level.

    Each node stores only what the similarity bound needs: its bounding box's upper corner and minimum set size.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        sizes = vectors.sum(axis=1)
        self._order = _compute_packing_order(
            np.column_stack([sizes, vectors]), np.arange(len(vectors))
        )
        corners = vectors[self._order]
        min_sizes = sizes[self._order]
        self._levels = [(corners, min_sizes)]
        while len(min_sizes) > FAN_OUT:
            starts = np.arange(0, len(min_sizes), FAN_OUT)
            corners = np.maximum.reduceat(corners, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (corners, min_sizes))

    def search(
        self, queries: np.ndarray, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs whose similarity upper bound is at least ``threshold_pct``."""
        sizes = queries.sum(axis=1)
        query_ids = np.arange(len(queries))
        node_ids = np.zeros(len(queries), np.int64)
        for corners, min_sizes in self._levels:
            children = node_ids[:, None] * FAN_OUT + np.arange(FAN_OUT)
            child_exists = children < len(min_sizes)
            query_ids = np.repeat(query_ids, child_exists.sum(axis=1))
            node_ids = children[child_exists]
            max_overlap = np.minimum(queries[query_ids], corners[node_ids]).sum(axis=1)
            is_candidate = meets_jaccard_threshold(
                max_overlap, sizes[query_ids] + min_sizes[node_ids], threshold_pct
            )
            query_ids = query_ids[is_candidate]
            node_ids = node_ids[is_candidate]
        return query_ids, self._order[node_ids]


def _compute_packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for bulk loading by recursively splitting each bounding box along its widest dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    indices = indices[
        np.argsort(
            vectors[indices, np.ptp(vectors[indices], axis=0).argmax()], kind="stable"
        )
    ]
    subtree_size = FAN_OUT
    while subtree_size * FAN_OUT < len(indices):
        subtree_size *= FAN_OUT
    return np.concatenate(
        [
            _compute_packing_order(vectors, indices[start : start + subtree_size])
            for start in range(0, len(indices), subtree_size)
        ]
    )


def similar_pairs(
    sets: Sequence[np.ndarray],
    query_ids: np.ndarray,
    indexed_ids: np.ndarray,
    threshold_pct: int,
    groups: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar pairs ``i < j`` of ``sets``, with ``i`` in ``query_ids`` and ``j`` in ``indexed_ids``."""
    vectors = build_count_vectors(sets, groups)
    sizes = vectors.sum(axis=1)
    tree = CountTree(vectors[indexed_ids])
    encoded_sets, element_count = _encode_shared_elements(sets)
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        batch = query_ids[start : start + _QUERY_BATCH_SIZE]
        query_idx, candidate_idx = tree.search(vectors[batch], threshold_pct)
        is_ordered = batch[query_idx] < indexed_ids[candidate_idx]
        left = batch[query_idx[is_ordered]]
        right = indexed_ids[candidate_idx[is_ordered]]
        if len(left):
            is_similar = meets_jaccard_threshold(
                _compute_intersection_sizes(encoded_sets, element_count, left, right),
                sizes[left] + sizes[right],
                threshold_pct,
            )
            yield left[is_similar], right[is_similar]


def _encode_shared_elements(sets: Sequence[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Dictionary-encode the elements as zero-based ids, dropping those that appear in only one set."""
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    encoded_sets = np.split(
        element_ids, np.cumsum([len(hashes) for hashes in sets[:-1]], dtype=np.int64)
    )
    return [ids[frequencies[ids] > 1] for ids in encoded_sets], len(frequencies)


def _compute_intersection_sizes(
    sets: list[np.ndarray], element_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes using bitmaps over the elements of the few distinct ``left`` sets."""
    left_elements = np.unique(np.concatenate([sets[i] for i in np.unique(left)]))
    discard_bit = 64 * (len(left_elements) // 64 + 1)
    element_to_bit = np.full(element_count, discard_bit, np.int32)
    element_to_bit[left_elements] = np.arange(len(left_elements))
    set_ids = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    candidate_sets = [sets[i] for i in set_ids]
    membership = np.zeros((len(set_ids), discard_bit + 1), bool)
    membership[
        np.repeat(np.arange(len(set_ids)), [len(ids) for ids in candidate_sets]),
        element_to_bit[np.concatenate(candidate_sets)],
    ] = True
    bitmaps = np.packbits(membership[:, :discard_bit], axis=1).view(np.uint64)
    pairs = np.searchsorted(set_ids, np.stack([left, right], axis=1))
    batches = np.array_split(
        pairs, 1 + len(pairs) * bitmaps.shape[1] // _BITMAP_WORDS_PER_BATCH
    )
    popcounts = [
        np.bitwise_count(bitmaps[batch[:, 0]] & bitmaps[batch[:, 1]])
        for batch in batches
    ]
    return np.concatenate([counts.sum(axis=1, dtype=np.int64) for counts in popcounts])
