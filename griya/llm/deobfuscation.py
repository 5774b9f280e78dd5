"""Noisy-channel restoration of words disguised by leetspeak, spacing and repetition.

A disguised stretch such as ``s.t.u.u.p.1.d`` becomes a lattice, in which each character stands for
itself, for a letter that it resembles, or for nothing, each at a cost. The Viterbi algorithm finds
the reading that is cheapest under these costs and a character language model of the corpus. Plain
words without a repeated letter have only one reading and are passed over.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from griya.llm.chunks import annotate, iter_chunks
from griya.llm.texts import TextBuffer, lengths_to_offsets, lowercase_code_point
from griya.operators.frames import project, summarize

# Signs, and the letters that they are written for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Lookalikes that are mostly punctuation, and so count only before a letter or digit.
_PUNCTUATION = "!|+*"
# Signs that are slipped between letters: dots, dashes, and characters without width.
_SEPARATORS = "._-~*·\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
# White space within a line.
_BLANKS = "\t" + "".join(
    char for char in map(chr, range(0x3001)) if unicodedata.category(char) == "Zs"
)
_GAP_PATTERN = re.compile(f"[{_BLANKS}]+")
_TRIPLED_CHAR_PATTERN = re.compile(r"(.)\1\1")

# The costs of the channel, in nats.
_LOOKALIKE_COST = 0.5
_KEPT_SYMBOL_COST = 3.0
_KEPT_GAP_COST = 3.0
_DROPPED_GAP_COST = 0.5
_DROPPED_DOUBLE_COST = 1.0
# Without another sign of disguise, a doubled letter is nearly always the word's own spelling.
_DROPPED_PLAIN_DOUBLE_COST = 7.0

# The model reads 32 symbols: 0 for a word boundary, a to z, and five classes of other letters.
_ALPHABET_SIZE = 32
_NGRAM_ORDER = 4
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_NGRAM_ORDER - 1)
_SMOOTHING = 10.0
_SPAN_CACHE_SIZE = 1 << 15


def _encode_char(char: str) -> int:
    if not char.isalpha():
        return 0
    code = lowercase_code_point(unicodedata.normalize("NFKC", char)[0])
    return code - ord("a") + 1 if ord("a") <= code <= ord("z") else 27 + code % 5


_LATIN_SYMBOLS = {char: _encode_char(char) for char in map(chr, range(256))}


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context * 32 + symbol]`` is the surprise at a symbol after the last three of its word."""

    costs: np.ndarray

    def restore(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Per row: the ``keep`` columns, the ``restored`` text, and ``n_restored``, the stretches changed.

        A null text gives an empty one. Of equally cheap readings, the more literal one wins.
        """
        return annotate(
            docs, Decoder(self.costs).restore, "restored string, n_restored int", keep
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Count the letter 4-grams of all texts, and smooth them towards ever shorter ones.

    The model has 32 ** 4 entries at any corpus size. Without texts, it finds all symbols equally likely.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER, np.int64)
        for chunk in iter_chunks(batches):
            symbols = TextBuffer.of(chunk).map(_encode_char, np.int32)
            grams, in_word = symbols.copy(), True
            for back in range(1, _NGRAM_ORDER):
                earlier = np.roll(symbols, back) * in_word
                grams = grams + earlier * _ALPHABET_SIZE**back
                in_word = earlier > 0
            np.add.at(counts, grams, 1)
        seen = np.flatnonzero(counts[1:]) + 1
        yield pa.record_batch({"gram": seen, "n": counts[seen]})

    partial = project(docs, text="string(text)").mapInArrow(
        count, "gram bigint, n bigint"
    )
    totals = summarize(partial, ["gram"], n="sum(n)").toArrow()
    counts = np.zeros(_ALPHABET_SIZE**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    chances = np.array(1 / _ALPHABET_SIZE)
    for order in range(1, _NGRAM_ORDER + 1):
        shorter = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        chances = (shorter + _SMOOTHING * chances) / (
            shorter.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return CharacterModel(-np.log(chances).astype(np.float32).ravel())


@dataclass(frozen=True)
class Decoder:
    """Restores texts inside a task, remembering the stretches that it has met."""

    costs: np.ndarray

    @cached_property
    def _decode(self) -> Callable[[str], str]:
        costs = memoryview(self.costs)
        return lru_cache(_SPAN_CACHE_SIZE)(
            lambda stretch: viterbi_decode(build_lattice(stretch), costs)
        )

    def restore(self, texts: TextBuffer) -> tuple[list[str], list[int]]:
        """The restored texts, and the number of stretches changed in each."""
        pieces: list[list[str]] = [[] for _ in texts.strings]
        done = texts.bounds[:-1].tolist()
        for text_no, start, end in _find_obfuscated_spans(texts):
            if (reading := self._decode(texts.joined[start:end])) != texts.joined[
                start:end
            ]:
                pieces[text_no] += [texts.joined[done[text_no] : start], reading]
                done[text_no] = end
        rests = (texts.joined[at : end - 1] for at, end in zip(done, texts.bounds[1:]))
        return ["".join([*own, rest]) for own, rest in zip(pieces, rests)], [
            len(own) // 2 for own in pieces
        ]


def _find_obfuscated_spans(texts: TextBuffer) -> Iterator[tuple[int, int, int]]:
    """The text, start and end of each word with a lookalike, a repeated letter, separators or spaced letters."""
    letter = texts.map(str.isalpha)
    before_word = np.roll(texts.map(str.isalnum), -1)
    sign = texts.map(LOOKALIKES.__contains__) & (
        before_word | ~texts.map(_PUNCTUATION.__contains__)
    )
    doubled = letter & (texts.codes == np.roll(texts.codes, 1))
    pieces = texts.tokens(letter | sign)
    if not len(pieces.starts):
        return iter(())

    single = pieces.ends - pieces.starts == 1
    next_starts = np.roll(pieces.starts, -1)
    blanks_before = lengths_to_offsets(texts.map(_BLANKS.__contains__))
    gap = next_starts - pieces.ends
    separated = texts.map(_SEPARATORS.__contains__)[pieces.ends] & (gap == 1)
    blank_gap = (gap > 0) & (
        blanks_before[next_starts] - blanks_before[pieces.ends] == gap
    )
    joins_next = separated | blank_gap & single & np.roll(single, -1)
    firsts = np.flatnonzero(~np.roll(joins_next, 1))
    lasts = np.flatnonzero(~joins_next)
    starts = pieces.starts[firsts]
    ends = pieces.ends[lasts]

    marks = np.flatnonzero(sign | doubled)
    suspect = (lasts - firsts >= 2) | (lasts > firsts) & separated[firsts]
    suspect[np.searchsorted(starts, marks, "right") - 1] = True
    letters_before = lengths_to_offsets(letter)
    suspect &= letters_before[ends] > letters_before[starts]
    return zip(
        pieces.text_no[firsts[suspect]].tolist(),
        starts[suspect].tolist(),
        ends[suspect].tolist(),
    )


def build_lattice(stretch: str) -> Iterator[list[tuple[str, float]]]:
    """For each character or run of blanks, what it may stand for and at what cost. The literal reading comes first.

    Spaced-out words are parted by wider gaps than their letters, so a wider gap costs nothing to keep.
    """
    gaps = {gap.start(): gap.group() for gap in _GAP_PATTERN.finditer(stretch)}
    narrowest = min(map(len, gaps.values()), default=0)
    is_plain = stretch.isalpha() and not _TRIPLED_CHAR_PATTERN.search(stretch)
    double_cost = _DROPPED_PLAIN_DOUBLE_COST if is_plain else _DROPPED_DOUBLE_COST
    for i, char in enumerate(stretch):
        if char.isalpha():
            arcs = [(char, 0.0)]
            if i > 0 and stretch[i - 1] == char:
                arcs.append(
                    ("", 0.0 if i > 1 and stretch[i - 2] == char else double_cost)
                )
        elif i in gaps:
            arcs = [
                (gaps[i], _KEPT_GAP_COST if len(gaps[i]) == narrowest else 0.0),
                ("", _DROPPED_GAP_COST),
            ]
        elif char in _BLANKS:
            continue
        elif char in _SEPARATORS:
            arcs = [(char, _KEPT_GAP_COST), ("", _DROPPED_GAP_COST)]
        else:
            arcs = [(char, _KEPT_SYMBOL_COST if stretch[i - 1 : i] != char else 0.0)]
            if stretch[i - 1 : i] == char:
                arcs.append(("", _DROPPED_DOUBLE_COST))
        yield arcs + [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES.get(char, "")]


def viterbi_decode(
    arcs_per_char: Iterator[list[tuple[str, float]]], costs: Sequence[float]
) -> str:
    """The Viterbi path through a lattice, whose states are the language model's contexts."""
    best: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
    for arcs in arcs_per_char:
        reached: dict[int, tuple[float, tuple]] = {}
        for written, channel_cost in arcs:
            symbol = _LATIN_SYMBOLS.get(written) or _encode_char(written)
            for context, (cost, path) in best.items():
                following, total = context, cost + channel_cost
                if written and (gram := context * _ALPHABET_SIZE + symbol):
                    following = gram % _NUM_CONTEXTS if symbol else 0
                    total = total + costs[gram]
                if following not in reached or total < reached[following][0]:
                    reached[following] = (total, (written, path))
        best = reached
    last = min(
        best,
        key=lambda context: best[context][0]
        + (costs[context * _ALPHABET_SIZE] if context else 0),
    )
    backwards, path = [], best[last][1]
    while path:
        written, path = path
        backwards.append(written)
    return "".join(reversed(backwards))
