"""Alignment groups (spans between shared token boundaries) and token links for two tokenizations of the same texts."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TokenizedBatch:
    """The tokens of a batch of concatenated texts.

    Token ``i`` covers the bytes from ``offsets[i]`` up to ``offsets[i + 1]``, and text ``t`` has the
    tokens from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def find_group_bounds(
    a: TokenizedBatch, b: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each tokenization, the first token index of every group and the end index of the last group.

    Uses divide and conquer, starting with one interval per text. Each interval is split at a shared
    boundary near its midpoint; an interval with no shared boundary inside it is a group. All intervals at
    the same depth are split in one iteration, so long texts cannot hit the recursion limit.
    """
    a_is_bound = np.zeros(len(a.offsets), bool)
    b_is_bound = np.zeros(len(b.offsets), bool)
    a_is_bound[a.bounds] = b_is_bound[b.bounds] = True
    low, high = a.bounds[:-1], a.bounds[1:]
    while (splittable := np.flatnonzero(high - low > 1)).size:
        low, high = low[splittable], high[splittable]
        a_split, b_split = _find_middle_shared_boundary(a.offsets, b.offsets, low, high)
        to_split = np.flatnonzero(a_split)
        middle = a_split[to_split]
        a_is_bound[middle] = b_is_bound[b_split[to_split]] = True
        low = np.stack([low[to_split], middle], axis=1).ravel()
        high = np.stack([middle, high[to_split]], axis=1).ravel()
    return np.flatnonzero(a_is_bound), np.flatnonzero(b_is_bound)


def _find_middle_shared_boundary(
    a_offsets: np.ndarray, b_offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B token indices of a shared boundary inside each interval of A, or zeros if there is none.

    A's offsets are probed from the midpoint outwards in growing batches, and each is looked up in B's
    offsets by binary search.
    """
    a_split, b_split = np.zeros((2, len(low)), np.int64)
    pending, n_probed = np.arange(len(low)), 0
    while pending.size:
        steps = np.arange(n_probed, n_probed + 1 + n_probed // 2)
        deltas = (steps + 1) // 2 * (steps % 2 * 2 - 1)
        probes = np.clip((low + high >> 1) + deltas[:, None], low + 1, high - 1).ravel()
        probe_offsets = a_offsets[probes]
        b_indices = np.searchsorted(b_offsets, probe_offsets)
        hits = np.flatnonzero(b_offsets[b_indices] == probe_offsets)[::-1]
        resolved = pending[hits % len(pending)]
        a_split[resolved], b_split[resolved] = probes[hits], b_indices[hits]
        n_probed += len(steps)
        unresolved = np.flatnonzero(
            (a_split[pending] == 0) & (high - low - 1 > n_probed)
        )
        pending = pending[unresolved]
        low = low[unresolved]
        high = high[unresolved]
    return a_split, b_split


def links(a: TokenizedBatch, b: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of overlapping A and B tokens, in text order. A link starts wherever either token does."""
    start_flags = np.zeros(a.offsets[-1], np.uint8)
    start_flags[a.offsets[:-1]] = 1
    start_flags[b.offsets[:-1]] += 2
    link_flags = start_flags.take(np.flatnonzero(start_flags > 0)).astype(np.int64)
    return np.cumsum(link_flags & 1) - 1, np.cumsum(link_flags >> 1) - 1
