"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS = (1 << 61) - 1
_BASE = 1_000_003
_FIRST_SEARCH_LENGTH = 32


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at ``pattern_at`` in the pattern and ``text_at`` in the text."""

    pattern_at: int
    text_at: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens until none has at least ``min_length`` tokens.

    Ties are broken by earliest position in the pattern, then in the text. Long matches are searched
    first, so most short, frequent sequences are already marked by the time they are considered.
    """
    pattern_marked = [False] * len(pattern)
    text_marked = [False] * len(text)
    tiles = []
    for length in _search_lengths(min_length):
        queue = [
            (-size, p, t)
            for p, t, size in _maximal_matches(
                pattern, text, pattern_marked, text_marked, length
            )
        ]
        heapq.heapify(queue)
        while queue:
            negative_size, p, t = heapq.heappop(queue)
            size = -negative_size
            occluded = [
                pattern_marked[p + i] or text_marked[t + i] for i in range(size)
            ]
            if any(occluded):
                for offset, run_size in _unmarked_runs(occluded, length):
                    heapq.heappush(queue, (-run_size, p + offset, t + offset))
            else:
                pattern_marked[p : p + size] = text_marked[t : t + size] = [True] * size
                tiles.append(Tile(p, t, size))
    return tiles


def _search_lengths(min_length: int) -> Iterator[int]:
    length = _FIRST_SEARCH_LENGTH
    while length > min_length:
        yield length
        length //= 2
    yield min_length


def _unmarked_runs(
    marked: Sequence[bool], min_length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and size of each run of at least ``min_length`` unmarked tokens."""
    start = 0
    for is_marked, run in groupby(marked):
        size = len(list(run))
        if not is_marked and size >= min_length:
            yield start, size
        start += size


def _rolling_hashes(
    tokens: Sequence[int], marked: Sequence[bool], length: int
) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
    leading_power = pow(_BASE, length - 1, _MODULUS)
    for run_start, size in _unmarked_runs(marked, length):
        window_hash = 0
        for last in range(run_start, run_start + size):
            window_hash = (window_hash * _BASE + tokens[last]) % _MODULUS
            if (start := last - length + 1) >= run_start:
                yield start, window_hash
                window_hash -= tokens[start] * leading_power


def _maximal_matches(
    pattern: Sequence[int],
    text: Sequence[int],
    pattern_marked: list[bool],
    text_marked: list[bool],
    length: int,
) -> Iterator[Tile]:
    """Yield all matches of at least ``length`` unmarked tokens that cannot be extended on either side."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and not (pattern_marked[p] or text_marked[t])
        )

    positions_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, pattern_marked, length):
        positions_by_hash[window_hash].append(p)
    for t, window_hash in (
        _rolling_hashes(text, text_marked, length) if positions_by_hash else ()
    ):
        for p in positions_by_hash.get(window_hash, ()):
            if not is_unmarked_match(p - 1, t - 1):
                size = 0
                while is_unmarked_match(p + size, t + size):
                    size += 1
                if size >= length:
                    yield Tile(p, t, size)
