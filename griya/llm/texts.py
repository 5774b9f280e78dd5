"""Array representations of a batch of texts: characters, tokens, and 64-bit hashes of tokens and n-grams."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

WHITE_SPACE = " \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_CODE_POINT_BITS = 21


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.view(np.uint64) + _GOLDEN
    bits ^= bits >> 30
    bits *= _FIRST
    bits ^= bits >> 27
    bits *= _SECOND
    bits ^= bits >> 31
    return bits.view(np.int64)


def rolling_hashes(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every window of ``length`` consecutive values, doubling the covered length at each step."""
    hashes, covered = mix64(hashes + seed), 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * _FIRST.view(np.int64) + hashes[step:])
        covered += step
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each item's start offset, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def lowercase_code_point(char: str) -> int:
    """Return the code point of the lowercased character."""
    return ord(char.lower()[0])


class TextBuffer:
    """A batch of concatenated texts, each terminated by a newline."""

    def __init__(self, strings: Sequence[str]) -> None:
        self.strings = strings
        self.joined = "\n".join([*strings, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        self.bounds = lengths_to_offsets([len(string) + 1 for string in strings])

    @classmethod
    def of(cls, chunk: pa.RecordBatch | pa.Table) -> Self:
        """Build a buffer from the ``text`` column. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
        return cls(
            [
                (raw or b"").decode(errors="replace")
                for raw in chunk["text"].cast(pa.binary()).to_pylist()
            ]
        )

    @cached_property
    def _alphabet(self) -> np.ndarray:
        return np.flatnonzero(np.bincount(self.codes))

    def map(self, func: Callable[[str], object], dtype: DTypeLike = bool) -> np.ndarray:
        """Apply ``func`` to every character, calling it only once per distinct character."""
        lookup = np.zeros(self._alphabet.max(initial=0) + 1, dtype)
        lookup[self._alphabet] = [func(chr(code)) for code in self._alphabet]
        return lookup.take(self.codes)

    def tokens(
        self, is_token_char: np.ndarray, is_standalone: np.ndarray | None = None
    ) -> "Tokens":
        """Tokenize into maximal runs of ``is_token_char``. Each ``is_standalone`` character is its own token."""
        is_standalone = (
            np.zeros_like(is_token_char) if is_standalone is None else is_standalone
        )
        in_run = is_token_char & ~is_standalone
        starts = np.flatnonzero(in_run & ~np.roll(in_run, 1) | is_standalone)
        ends = np.flatnonzero(in_run & ~np.roll(in_run, -1) | is_standalone) + 1
        return Tokens(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> "Tokens":
        """Tokenize on ASCII whitespace."""
        return self.tokens(self.map(lambda char: char not in WHITE_SPACE))


@dataclass(frozen=True)
class Tokens:
    """Character spans in a ``TextBuffer``. Text ``i`` has the tokens from ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def sequence_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` tokens that lies within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + length <= self.bounds[self.text_no + 1]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-character ``values`` over each token."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[self.starts]

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash each token from the character codes in ``codes``."""
        return self.totals(self.letter_hashes(codes))

    def letter_hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hash each character's code with its position in the token. Summing these gives token prefix hashes."""
        starts = np.append(0, self.starts)
        positions = np.arange(len(codes)) - np.repeat(
            starts, np.diff(starts, append=len(codes))
        )
        return mix64(positions << _CODE_POINT_BITS | codes)
