"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox and Rosone (2013), and Cox, Garofalo, Rosone and Sciortino (2016). Suffixes are never
compared directly. Each iteration prepends one symbol to the latest suffix of every string. The new suffix's
rank and its LCP with both neighbours are computed in one sequential scan of the partial BWT, which is stored
on a ``Tape``. A scan keeps one block in memory, plus a few integers per string and per symbol.

Every string ends in a unique sentinel that sorts before all symbols, so no common prefix extends past
the end of a string. Each tape entry packs the symbol preceding its suffix into the low bits, and the LCP
with the previous suffix into the high bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from griya.llm.tapes import Tape

BLOCK_ENTRIES = 1 << 18

_UNBOUNDED = np.iinfo(np.int32).max - 1


@dataclass(frozen=True)
class BwtResult:
    """The BWT (``before``) and LCP array (``shared``), with one row per suffix in sorted order.

    Empty suffixes sort first. ``whole`` holds the row of each full string, which has no preceding symbol.
    """

    before: np.ndarray
    shared: np.ndarray
    whole: np.ndarray

    def rows_of_suffixes(self, count: int) -> np.ndarray:
        """Return the inverse suffix array for the first ``count`` offsets of each string, undefined past its end."""
        proper_suffixes = np.delete(np.arange(len(self.before)), self.whole)
        next_suffix = np.concatenate(
            [self.whole, proper_suffixes[_stable_argsort(self.before[proper_suffixes])]]
        )
        rows = [self.whole]
        while len(rows) < count:
            rows.append(next_suffix[rows[-1]])
        return np.stack(rows, axis=1)


def transform(
    strings: np.ndarray,
    lengths: np.ndarray,
    max_lcp: int,
    tape: Tape,
    block: int = BLOCK_ENTRIES,
) -> BwtResult:
    """Compute the BWT and LCP array of the first ``lengths`` symbols in each row of ``strings``.

    Symbols are non-negative integers, and LCP values are capped at ``max_lcp``. Columns are processed right
    to left. A string is only added once its end is reached, so short strings add no cost to earlier scans.
    """
    prev_symbols = np.pad(strings.T, ((1, 0), (0, 0)))
    symbol_bits = int(strings.max(initial=0)).bit_length()
    entry_type = np.min_scalar_type(max_lcp + 1 << symbol_bits)
    active_ids = prev_lcp = next_lcp = ranks = np.zeros(0, np.int64)
    string_rows = np.zeros(len(strings), np.int64)
    counts = np.zeros(int(strings.max(initial=0)) + 1, np.int64)
    for offset in reversed(range(lengths.max(initial=0) + 1)):
        new_ids = np.flatnonzero(lengths == offset)
        sentinel_count, sentinel_lcp = len(active_ids) + len(new_ids), np.zeros_like(
            new_ids
        )
        rows = np.concatenate(
            [np.arange(len(active_ids), sentinel_count), sentinel_count + ranks]
        )
        active_ids = np.concatenate([new_ids, active_ids])
        prev_lcp, next_lcp = (
            np.minimum(np.concatenate([sentinel_lcp, lcp]), max_lcp) << symbol_bits
            for lcp in (prev_lcp, next_lcp)
        )
        column = prev_symbols[offset, active_ids]
        symbol_order = _stable_argsort(column)
        np.add.at(counts, column, 1)
        scan = _ScanState(rows[symbol_order], column[symbol_order], counts)
        with tape.rewrite() as (reader, writer):
            for entries in _merge_entries(
                _read_blocks(reader, entry_type, block),
                rows,
                prev_lcp | column,
                next_lcp,
                symbol_bits,
            ):
                writer.write(entries.view(np.uint8))
                scan.visit(entries, symbol_bits)
        string_rows[active_ids] = rows
        active_ids, ranks, (prev_lcp, next_lcp) = (
            active_ids[symbol_order],
            scan.ranks,
            scan.common_prefixes(),
        )
    entries = np.frombuffer(tape.take(), entry_type)
    return BwtResult(
        entries & (1 << symbol_bits) - 1, entries >> symbol_bits, string_rows
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 31-bit integers, using a much faster plain sort of packed value-index pairs."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF


def _read_blocks(
    stream: BinaryIO, entry_type: np.dtype, block_size: int
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield ``(entries, is_last)`` for each block of up to ``block_size`` entries in the stream."""
    is_last = False
    while not is_last:
        entries = np.frombuffer(
            stream.read(block_size * entry_type.itemsize), entry_type
        )
        yield entries, (is_last := len(entries) < block_size)


def _merge_entries(
    blocks: Iterator[tuple[np.ndarray, bool]],
    rows: np.ndarray,
    new_entries: np.ndarray,
    next_lcp: np.ndarray,
    symbol_bits: int,
) -> Iterator[np.ndarray]:
    """Yield the blocks with ``new_entries`` inserted at ``rows``, which must be in ascending order.

    An existing entry that follows an insertion has a new predecessor, so its LCP is updated from ``next_lcp``.
    """
    insertion_points = rows - np.arange(len(rows))
    read_count = 0
    inserted_count = 0
    for existing, is_last in blocks:
        inserts = slice(
            inserted_count,
            (
                len(rows)
                if is_last
                else np.searchsorted(insertion_points, read_count + len(existing))
            ),
        )
        positions = rows[inserts] - read_count - inserted_count
        entries = np.empty(len(existing) + len(positions) + 1, existing.dtype)
        is_existing = np.ones(len(existing) + len(positions), bool)
        is_existing[positions] = False
        entries[:-1][is_existing] = existing
        entries[positions + 1] = entries[positions + 1] & (
            1 << symbol_bits
        ) - 1 | next_lcp[inserts].astype(existing.dtype)
        entries[positions] = new_entries[inserts]
        yield entries[:-1]
        read_count = read_count + len(existing)
        inserted_count = inserts.stop


class _ScanState:
    """Rank and LCP state accumulated in one scan for each string's latest entry, given by ``rows`` and ``symbols``.

    Once its symbol is prepended, a suffix sorts after those of all smaller symbols, and of equal symbols
    in earlier rows; ``ranks`` counts both. Its new neighbours come from the nearest occurrence of the same
    symbol on either side, and its LCP with each is one plus the minimum LCP over the range between them.

    Smaller symbols are counted from ``counts``, the symbol frequencies for the whole tape, so the scan only
    inspects entries whose symbol is in ``symbols``, which must be in ascending order.
    """

    def __init__(
        self, rows: np.ndarray, symbols: np.ndarray, counts: np.ndarray
    ) -> None:
        is_first = np.diff(symbols, prepend=-1) > 0
        self.symbols = symbols.astype(np.int64)
        self._symbol_no = np.cumsum(is_first) - 1
        self._distinct = self.symbols[is_first]
        self.ranks = np.cumsum(counts)[symbols] - counts[symbols]
        self._is_sought = np.zeros(len(counts), bool)
        self._is_sought[symbols] = True
        self._rows_ahead = rows + 1
        self._least_above = np.full_like(rows, -1)
        self._least_below = np.full_like(rows, _UNBOUNDED)
        self._has_later = np.zeros(len(rows), bool)

    def visit(self, entries: np.ndarray, symbol_bits: int) -> None:
        """Process the next block. Positions are 1-based; 0 and one past the end represent earlier and later blocks."""
        symbols = entries & (1 << symbol_bits) - 1
        past_end = len(entries) + 1
        position_bits = past_end.bit_length()
        matches = np.flatnonzero(self._is_sought.take(symbols))
        keys = np.concatenate(
            [
                [0],
                np.sort(
                    symbols[matches].astype(np.int64) << position_bits | matches + 1
                ),
                [past_end],
            ]
        )

        positions = np.minimum(np.maximum(self._rows_ahead, 0), past_end)
        symbol_keys = self.symbols << position_bits
        prev_idx = np.searchsorted(keys[1:-1], symbol_keys | positions)
        next_idx = prev_idx + 1 + (positions % past_end > 0)
        prev_pos = keys[prev_idx] - symbol_keys
        next_pos = keys[next_idx] - symbol_keys
        has_prev = prev_pos > 0
        has_next = (next_pos < past_end) & (next_idx <= len(matches))
        boundaries = (
            np.maximum(prev_pos, 0),
            positions,
            np.where(has_next, next_pos, past_end),
        )
        prev_lcp, next_lcp = _range_minima(entries >> symbol_bits, *boundaries)

        self.ranks += (
            prev_idx
            - np.searchsorted(keys[1:-1], self._distinct << position_bits)[
                self._symbol_no
            ]
        )
        self._least_above = np.where(
            has_prev, prev_lcp, np.minimum(self._least_above, prev_lcp)
        )
        self._least_below = np.where(
            self._has_later, self._least_below, np.minimum(self._least_below, next_lcp)
        )
        self._has_later |= has_next
        self._rows_ahead -= len(symbols)

    def common_prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each extended suffix's LCP with its predecessor and its successor. Call after the last block."""
        return self._least_above + 1, (self._least_below + 1) * self._has_later


def _range_minima(values: np.ndarray, *boundaries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the minima of ``values`` over the 1-based ranges ``(start, end]`` between consecutive boundaries.

    Most ranges contain a zero and need no reduction.
    """
    padded = np.full(len(values) + 3, _UNBOUNDED, np.int32)
    padded[1:-2] = values
    zero_counts = np.cumsum(padded == 0, dtype=np.int32)
    for starts, ends in pairwise(boundaries):
        minima = (starts == ends) * _UNBOUNDED
        zero_free = np.flatnonzero(
            (zero_counts[starts] == zero_counts[ends]) & (starts < ends)
        )
        # reduceat also reduces the gaps between ranges, so sort by start to keep those gaps from overlapping.
        zero_free = zero_free[_stable_argsort(starts[zero_free])]
        ranges = np.stack([starts[zero_free], ends[zero_free]], axis=1) + 1
        minima[zero_free] = np.minimum.reduceat(padded, ranges.ravel())[::2]
        yield minima
