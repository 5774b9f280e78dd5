"""Detect and redact credentials in documents.

Three regex patterns detect the simple cases. A conditional random field (CRF) adds what they miss:
it assigns each token a BIO tag (beginning, inside or outside of a secret) based on the token's shape,
its neighbouring words and the file type.
"""

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from griya.functions.sql import quote_identifier
from griya.llm.chunks import annotate, annotate_with_row_struct
from griya.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from griya.llm.sampling import bounded_sample, passage
from griya.llm.secret_examples import plant
from griya.llm.texts import TextBuffer, Tokens, lowercase_code_point, mix64
from griya.operators.frames import project

SECRET_TYPES = ("assign", "access", "hex", "tagged")
PLACEHOLDER = "[SECRET]"

# Maps each secret type to a regex that captures the secret, and the secret's minimum length.
_PATTERNS = {
    "assign": (
        re.compile(
            rb"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f][0-9a-f]{23,})"), 24),
}
# A passage with a long run of mixed letters and digits may contain a secret, so it cannot be used as benign text.
_CANDIDATE_PATTERN = re.compile(r"(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{10}")
_PASSAGE_CHARS = 60
_MIN_EXAMPLES = 4000
_KNOWN_WORD_COUNT = 20

_FEATURE_BITS = 18
_RANDOM_TOKEN_TRANSITIONS = 3
_LENGTH_BUCKETS = (2, 3, 4, 5, 6, 8, 9, 12, 13, 16, 20, 24, 32)
# The presence of these symbols distinguishes prose, config and code files.
_SYNTAX_BITS = {"=": 1, ":": 2, '"': 4, "'": 4, "{": 8, "}": 8, ";": 8}
_SPACE, _SIGN, _DIGIT, _HEX_LOWER, _LOWER, _HEX_UPPER, _UPPER, _FOREIGN = 0, *(
    1 << bit for bit in range(7)
)


class Span(NamedTuple):
    """A secret's location as zero-based code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class Tagger(NamedTuple):
    """A fitted CRF and its vocabulary of sorted word hashes. All out-of-vocabulary words share one id."""

    field: Crf
    vocabulary: np.ndarray


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector that combines the regex patterns with a fitted tagger."""

    tagger: Tagger

    def scan(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        whole_matches: bool = False,
    ) -> DataFrame:
        """Return each row's ``keep`` columns and ``spans``, sorted by start and then in ``SECRET_TYPES`` order.

        Each pattern yields its leftmost non-overlapping matches. The tagger's spans are added as
        ``tagged`` unless a pattern match covers them. Tagging ties are resolved in favour of
        ``OUTSIDE``. Null or empty texts have no spans, and long texts are scanned in full.

        An ``assign`` span covers the assigned value; with ``whole_matches`` it starts at the key, such as ``token``.
        """
        tagger = self.tagger
        schema = "spans array<struct<kind: string, start: int, end: int>>"
        return annotate(
            docs,
            lambda texts: [_find_spans(tagger, texts, whole_matches)],
            schema,
            keep,
        )

    def redact(
        self,
        docs: DataFrame,
        placeholder: str = PLACEHOLDER,
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret span in ``text`` with ``placeholder``, merging overlapping spans.

        All rows and columns are kept. If ``docs`` has ``length_column``, it is updated to the redacted
        length. Rows without secrets, including those with null text, are unchanged.
        """
        tagger = self.tagger

        def redact_batch(texts: TextBuffer) -> list:
            return [
                [
                    _redact_spans(*pair, placeholder)
                    for pair in zip(texts.strings, _find_spans(tagger, texts))
                ]
            ]

        masked = annotate_with_row_struct(docs, redact_batch, "masked string")
        updates = {"text": "masked", length_column: "length(masked)"}
        return masked.selectExpr(
            *(
                f"coalesce({updates.get(name, 'NULL')}, row.{quote_identifier(name)}) AS {quote_identifier(name)}"
                for name in docs.columns
            )
        )


def fit_scanner(
    docs: DataFrame, max_passages: int = 3000, seed: int = 0
) -> SecretScanner:
    """Fit a scanner on synthetic secrets and benign lookalikes injected into a sample of the corpus.

    The sample has at most ``max_passages`` passages of 60 characters. If the corpus has no text, the
    tagger is trained on only the synthetic values and their contexts.
    """
    passages = project(
        docs.filter("text IS NOT NULL"),
        passage=f"binary({passage('string(text)', _PASSAGE_CHARS)})",
    )
    sampled_rows = bounded_sample(passages, max_passages, "passage").collect()
    return SecretScanner(
        fit_tagger(
            sorted(row.passage.decode(errors="replace") for row in sampled_rows), seed
        )
    )


def fit_tagger(passages: Sequence[str], seed: int = 0) -> Tagger:
    """Fit a tagger on synthetic examples built from all benign ``passages``, reusing them if there are too few."""
    benign_passages = [
        *(
            text
            for text in passages
            if not find_pattern_spans(text) and not _CANDIDATE_PATTERN.search(text)
        ),
        "",
    ]
    rng = random.Random(seed)
    example_count = max(_MIN_EXAMPLES, len(benign_passages))
    examples, secret_spans = zip(
        *(plant(text, rng) for text in islice(cycle(benign_passages), example_count))
    )

    texts = TextBuffer(examples)
    word_hashes, counts = np.unique(_tokenize(texts)[2], return_counts=True)
    vocabulary = word_hashes[counts >= _KNOWN_WORD_COUNT]
    tokens, features = _features(texts, vocabulary)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for offset, span in zip(texts.bounds, secret_spans):
        if span:
            first, end = np.searchsorted(tokens.starts, offset + np.array(span))
            tags[first], tags[first + 1 : end] = BEGIN, INSIDE
    return Tagger(
        fit_crf(features, tags, tokens.bounds, 1 << _FEATURE_BITS, seed), vocabulary
    )


def find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    """Return the spans of regex-matched secrets, or the full matches, grouped by type. Only ``assign`` ignores ASCII case."""
    ascii_bytes = text.encode("ascii", errors="replace")
    return [
        Span(kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(
            ascii_bytes.lower() if kind == "assign" else ascii_bytes
        )
        if len(match[1]) >= min_length
    ]


def _find_spans(
    tagger: Tagger, texts: TextBuffer, whole_matches: bool = False
) -> list[list[Span]]:
    spans = [find_pattern_spans(text, whole_matches) for text in texts.strings]
    # For each character, the maximum end offset of the pattern spans that start at or before it.
    max_end = np.zeros(len(texts.codes), np.int64)
    for offset, text_spans in zip(texts.bounds.tolist(), spans):
        for span in text_spans:
            max_end[offset + span.start] = max(
                max_end[offset + span.start], offset + span.end
            )
    max_end = np.maximum.accumulate(max_end)

    tokens, features = _features(texts, tagger.vocabulary)
    tags = tagger.field.decode(features, tokens.bounds)
    secret_idx = np.flatnonzero(tags != OUTSIDE)
    is_start = (
        (tags[secret_idx] == BEGIN)
        | (np.diff(secret_idx, prepend=-2) > 1)
        | np.isin(secret_idx, tokens.bounds)
    )
    for first, last in zip(secret_idx[is_start], secret_idx[np.roll(is_start, -1)]):
        text_idx = tokens.text_no[first]
        start = tokens.starts[first]
        end = tokens.ends[last]
        if max_end[start] < end:
            spans[text_idx].append(
                Span(
                    "tagged",
                    start - texts.bounds[text_idx],
                    end - texts.bounds[text_idx],
                )
            )
    return [
        sorted(text_spans, key=lambda span: (span.start, SECRET_TYPES.index(span.kind)))
        for text_spans in spans
    ]


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None


def _classify_char(char: str) -> int:
    if not char.isalnum():
        return _SPACE if char.isspace() else _SIGN
    if not char.isascii():
        return _FOREIGN
    if char.isdigit():
        return _DIGIT
    return (
        (_HEX_LOWER if char <= "f" else _LOWER)
        if char.islower()
        else (_HEX_UPPER if char <= "F" else _UPPER)
    )


def _encode_token_shapes(
    tokens: Tokens,
    classes: np.ndarray,
    transitions: np.ndarray,
    is_wordlike: np.ndarray,
) -> np.ndarray:
    """Encode each token's character classes, length bucket, transition rate and word-likeness as one integer.

    Random keys switch case or between letters and digits frequently, while identifiers have runs of lowercase letters.
    """
    lengths = tokens.ends - tokens.starts
    class_mask = np.bitwise_or.reduceat(classes, tokens.starts).astype(np.int64)
    transition_bucket = np.minimum(3, 6 * tokens.totals(transitions) // lengths)
    length_bucket = np.searchsorted(_LENGTH_BUCKETS, lengths, "right")
    return (
        class_mask << 7
        | length_bucket << 3
        | transition_bucket << 1
        | _has_words(tokens, is_wordlike)
    )


def _has_words(tokens: Tokens, is_wordlike: np.ndarray) -> np.ndarray:
    return 4 * tokens.totals(is_wordlike) >= tokens.ends - tokens.starts


def _tokenize(texts: TextBuffer) -> tuple[np.ndarray, Tokens, np.ndarray]:
    """Return the character classes, the tokens (alphanumeric runs or single symbols) and the token hashes."""
    classes = texts.map(_classify_char, np.uint8)
    tokens = texts.tokens(classes > _SIGN, classes == _SIGN)
    return classes, tokens, tokens.hashes(texts.map(lowercase_code_point, np.int64))


def _features(texts: TextBuffer, vocabulary: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """Return the tokens and their hashed feature matrix, with one row per feature template."""
    classes, tokens, word_ids = _tokenize(texts)
    word_ids *= (
        vocabulary.take(np.searchsorted(vocabulary, word_ids), mode="clip") == word_ids
    )
    char_type = texts.map(
        lambda char: char.isalnum() * (1 + char.isupper() + 2 * char.isdigit()),
        np.uint8,
    )
    transitions = (char_type != np.roll(char_type, 1)) & (
        char_type * np.roll(char_type, 1) > 0
    )
    is_wordlike = (
        (char_type == 1) & np.roll(char_type == 1, 1) & np.roll(char_type == 1, 2)
    )
    nonspace_runs = texts.tokens(classes != _SPACE)
    token_idx = np.arange(len(tokens.starts))
    text_start = tokens.bounds[tokens.text_no]
    text_end = tokens.bounds[tokens.text_no + 1]

    def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return values.take(indices, mode="clip") * (
            (text_start <= indices) & (indices < text_end)
        )

    is_symbol = classes[tokens.starts] == _SIGN
    continues_run = (classes[tokens.starts - 1] != _SPACE).astype(np.int64)
    shape = (
        np.where(
            is_symbol,
            word_ids,
            _encode_token_shapes(tokens, classes, transitions, is_wordlike),
        )
        * 2
        + continues_run
    )
    run_shape = _encode_token_shapes(nonspace_runs, classes, transitions, is_wordlike)[
        np.cumsum(1 - continues_run) - 1
    ]
    run_start = np.maximum.accumulate(token_idx * (1 - continues_run))
    prev_word_idx = (
        gather(np.maximum.accumulate((token_idx + 1) * ~is_symbol), token_idx - 1) - 1
    )
    prev2_word_idx = gather(prev_word_idx + 1, prev_word_idx) - 1
    syntax_bits = texts.map(lambda char: _SYNTAX_BITS.get(char, 0), np.uint8)
    file_type = np.bitwise_or.reduceat(syntax_bits, texts.bounds[:-1]).astype(np.int64)[
        tokens.text_no
    ]

    looks_random = (
        tokens.totals(transitions) >= _RANDOM_TOKEN_TRANSITIONS
    ) & ~_has_words(tokens, is_wordlike)
    prev_shape = gather(shape, token_idx - 1)
    next_shape = gather(shape, token_idx + 1)
    templates = [
        (continues_run, is_symbol + 2 * looks_random),
        (shape, is_symbol),
        (word_ids, continues_run),
        (shape, prev_shape),
        (shape, next_shape),
        (prev_shape, continues_run),
        (next_shape, continues_run),
        (run_shape, continues_run),
        (word_ids[run_start], continues_run),
        (gather(word_ids, run_start - 1), continues_run),
        (gather(word_ids, prev_word_idx), is_symbol + 2 * looks_random),
        (gather(word_ids, prev2_word_idx), is_symbol + 2 * looks_random),
        (
            gather(word_ids, prev_word_idx),
            gather(word_ids, token_idx - 1) * 2 + is_symbol,
        ),
        (gather(word_ids, token_idx + 1), continues_run),
        (file_type, run_shape >> 7),
    ]
    features = np.empty((len(templates), len(token_idx)), np.int64)
    for row, (feature_a, feature_b), (coeff_a, coeff_b) in zip(
        features, templates, mix64(np.arange(64)).reshape(-1, 2) | 1
    ):
        row[:] = (feature_a * coeff_a + feature_b * coeff_b + coeff_b).view(
            np.uint64
        ) >> 64 - _FEATURE_BITS
    return tokens, features
