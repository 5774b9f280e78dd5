"""Compression-based language identification.

Each language has a Zstandard dictionary made of raw text in that language. A document is compressed
with every dictionary, and the smallest output determines its language. The document is rejected if
the second-best output is nearly as small, as happens with mixed, unknown or very short texts.
"""

import math
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from griya.llm.chunks import annotate, annotate_with_row_struct
from griya.llm.sampling import bounded_sample, passage
from griya.llm.texts import TextBuffer, lowercase_code_point
from griya.operators.frames import project, summarize
from griya.schema import DataError

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_MARGIN = 0.01

_PASSAGE_CHARS = 400
# Compress in chunks; otherwise a long text would act as its own dictionary.
_PIECE_BYTES = 1024
# Padding makes even the shortest chunk compressible, so it is never stored uncompressed.
_PADDING = bytes(32)
# The margin at which the confidence score reaches about two thirds.
_CONFIDENT_MARGIN = 0.05
_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """Holds a raw-content compression dictionary per language. Ties go to the language listed first."""

    dictionaries: Mapping[str, bytes]

    def identify(
        self,
        docs: DataFrame,
        min_margin: float = MIN_MARGIN,
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns, ``lang_pred``, ``score``, ``margin`` and ``rejected`` for each row.

        ``margin`` is the fraction of bytes the best language saves over the second best, and ``score``
        increases with it from 0 to 1. Rows with a margin below ``min_margin`` are rejected but still get
        a prediction. Text that is null or has no letters is rejected as ``und`` with a score of 0, as is
        all text if the model has no languages. With a single language, the margin is 1.
        """
        return annotate(
            docs, _Classifier(self.dictionaries, min_margin).judge, _SCHEMA, keep
        )

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out the rows that ``identify`` rejects, preserving all columns."""
        classify = _Classifier(self.dictionaries, min_margin).judge
        classified = annotate_with_row_struct(
            docs, lambda texts: classify(texts)[-1:], "rejected boolean"
        )
        return classified.filter("NOT rejected").select("row.*")


def fit_language_model(
    docs: DataFrame, passages_per_language: int = 512
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each dictionary samples at most ``passages_per_language`` passages of 400 characters, each from a
    different text. To bound the model size, more than ``MAX_LANGUAGES`` languages raises ``DataError``.
    """
    typed = project(docs, lang="string(lang)", text="string(text)")
    labelled = typed.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    passages = project(
        labelled, "lang", passage=f"binary({passage('text', _PASSAGE_CHARS)})"
    )
    sample = bounded_sample(passages, passages_per_language, "passage", per=["lang"])
    languages = summarize(
        sample, ["lang"], passages="sort_array(collect_list(passage))"
    ).take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise DataError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    return LanguageModel(
        {
            lang: b"".join(
                _normalize_texts(
                    TextBuffer([raw.decode(errors="replace") for raw in passages])
                )
            )
            for lang, passages in sorted(
                languages, key=lambda row: (-len(row.passages), row.lang)
            )
        }
    )


def _normalize_texts(texts: TextBuffer) -> list[bytes]:
    """Lowercase each text and collapse runs of digits, punctuation and whitespace into a single space."""
    codes = texts.map(
        lambda char: lowercase_code_point(
            char if unicodedata.category(char)[0] in "LM" else " "
        ),
        np.uint32,
    )
    keep_mask = (codes != ord(" ")) | (np.roll(codes, 1) != ord(" "))
    codes[texts.bounds[1:] - 1], keep_mask[texts.bounds[1:] - 1] = ord("\n"), True
    return [
        b" " + line
        for line in codes[keep_mask]
        .tobytes()
        .decode("utf-32-le")
        .encode()
        .split(b"\n")[:-1]
    ]


@dataclass(frozen=True)
class _Classifier:
    dictionaries: Mapping[str, bytes]
    min_margin: float

    @cached_property
    def _encoders(self) -> dict[str, Callable[[bytes], int]]:
        return {
            lang: _make_compressed_size_fn(content)
            for lang, content in self.dictionaries.items()
        }

    def judge(self, texts: TextBuffer) -> list[tuple]:
        """Classify a batch of texts and return the prediction columns for ``LanguageModel.identify``."""
        return list(zip(*map(self._verdict, texts.strings, _normalize_texts(texts))))

    def _verdict(self, text: str, normalized: bytes) -> tuple[str, float, float, bool]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        sizes = {
            lang: compressed_size(normalized)
            for lang, compressed_size in self._encoders.items()
        }
        best_lang, *other_langs = sorted(sizes, key=sizes.get)
        margin = 1 - sizes[best_lang] / sizes[other_langs[0]] if other_langs else 1.0
        return (
            best_lang,
            -math.expm1(-margin / _CONFIDENT_MARGIN),
            margin,
            margin < self.min_margin,
        )


def _make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a text's compressed size with this dictionary, excluding frame overhead."""
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        5, source_size=_PIECE_BYTES, dict_size=1 << 17, min_match=4
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    frame_overhead = len(compress(_PADDING))

    def compressed_size(text: bytes) -> int:
        chunks = (
            text[offset : offset + _PIECE_BYTES]
            for offset in range(0, len(text), _PIECE_BYTES)
        )
        return sum(
            max(1, len(compress(chunk + _PADDING)) - frame_overhead) for chunk in chunks
        )

    return compressed_size
