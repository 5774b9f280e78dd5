"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first deobfuscated by the noisy-channel decoder. A lexicon learned from labelled documents then
gives each word, by its full form or its stem, the probability that it is a toxic term. A logistic regression
computes the score from a document's top terms, their density and the document length.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.llm.chunks import annotate, select_docs_with_id, map_chunks
from griya.llm.deobfuscation import CharacterModel, Decoder, fit_character_model
from griya.llm.sampling import bounded_sample
from griya.llm.texts import (
    TextBuffer,
    Tokens,
    lengths_to_offsets,
    lowercase_code_point,
    mix64,
    rolling_hashes,
)
from griya.operators.frames import join_skewed, project, summarize
from griya.schema import DataError
from griya.sources.scratch import store

# Capped because the lexicon is shipped to every task, at 16 bytes per term.
MAX_LEXICON_TERMS = 5_000_000

_STEM_LENGTHS = (4, 5, 6)
# Priors: the log odds that a term is toxic, and the fraction of documents with a toxic term that are toxic.
_TERM_PRIOR_LOG_ODDS = -8.0
_TERM_PRECISION = 0.9
_MIN_TERM_LOG_ODDS = -3.0
_TOP_TERMS = 3
_NUM_FEATURES = _TOP_TERMS + 3
_RIDGE_PENALTY = 0.1
# Two examples are near duplicates if they share an LSH band and at least this fraction of their MinHashes.
_LIKENESS_BANDS = 16
_BAND_HASHES = 4
_LIKENESS = 2 / 3
_SLOT_MASK = (1 << 20) - 1


@dataclass(frozen=True)
class Lexicon:
    """Hashes of words and stems in ascending order, with the log odds that each is a toxic term."""

    terms: np.ndarray
    log_odds: np.ndarray

    @cached_property
    def _occupied(self) -> np.ndarray:
        """A mask of occupied hash slots, used as a fast prefilter that rejects nearly all words not in the lexicon."""
        slots = np.zeros(_SLOT_MASK + 1, bool)
        slots[self.terms & _SLOT_MASK] = True
        return slots

    def features(
        self, texts: TextBuffer, own_evidence: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return one feature row per text.

        In training, ``own_evidence`` subtracts each text's contribution to its terms' log odds (leave-one-out).
        """
        words, terms = _extract_terms(texts)
        form_idx, word_idx = np.nonzero(self._occupied[terms & _SLOT_MASK])
        term_idx = np.searchsorted(self.terms, terms[form_idx, word_idx]) % max(
            1, len(self.terms)
        )
        in_lexicon = self.terms[term_idx] == terms[form_idx, word_idx]
        own_log_odds = np.broadcast_to(own_evidence, len(texts.strings))[
            words.text_no[word_idx[in_lexicon]]
        ]
        probs = np.zeros(len(words.starts))
        np.maximum.at(
            probs,
            word_idx[in_lexicon],
            _sigmoid(self.log_odds[term_idx[in_lexicon]] - own_log_odds),
        )
        rows = np.zeros((len(texts.strings), _NUM_FEATURES))
        for row, (start, end) in zip(rows, pairwise(words.bounds.tolist())):
            hits = start + np.flatnonzero(probs[start:end])
            top_probs = sorted(
                dict(zip(terms[0, hits], probs[hits])).values(), reverse=True
            )[:_TOP_TERMS]
            density = math.tanh(50 * probs[hits].sum() / (end - start + 50))
            row[: 3 + len(top_probs)] = [
                1.0,
                math.log1p(end - start) / 10,
                density,
                *top_probs,
            ]
        return rows


@dataclass(frozen=True)
class ToxicityModel:
    """The language model that deobfuscates texts, and the classifier that scores them."""

    characters: CharacterModel
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keep`` columns, a ``score`` from 0 to 1, and ``n_restored``, the number of decoded spans.

        A null or empty text scores like any text without toxic terms, and identical texts get identical scores.
        Use ``characters.restore`` to get the deobfuscated texts.
        """
        decoder = Decoder(self.characters.costs)
        lexicon = self.lexicon
        weights = self.weights

        def score_batch(texts: TextBuffer) -> list:
            restored, n_restored = decoder.restore(texts)
            return [
                _sigmoid(
                    (lexicon.features(TextBuffer(restored)) * weights).sum(axis=1)
                ),
                n_restored,
            ]

        return annotate(docs, score_batch, "score double, n_restored int", keep)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 30_000
) -> ToxicityModel:
    """Fit the language model on all ``docs``, and the classifier on those that appear in ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values and unknown ids are ignored, and conflicting
    labels resolve to 1. The classifier trains on a sample of at most ``max_training_rows``, with near duplicates
    removed. With single-class labels it is biased towards that class, and with no labels every score is 0.5.
    The lexicon keeps every likely term; a sample that yields more than ``MAX_LEXICON_TERMS`` raises ``DataError``.
    """
    char_model = fit_character_model(docs)
    doc_labels = summarize(
        labels.filter("int(toxic) IN (0, 1)"), ["doc_id"], toxic="max(int(toxic))"
    )
    sample = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_training_rows,
        "doc_id",
    )
    restored = char_model.restore(
        select_docs_with_id(docs).join(F.broadcast(sample), "doc_id"),
        keep=["doc_id", "toxic"],
    )
    deduplicated = project(restored, "doc_id", "toxic", text="restored").dropDuplicates(
        ["doc_id"]
    )
    examples = _drop_near_duplicates(store(deduplicated))

    base_rate = (
        summarize(examples, [], rate="(count_if(toxic = 1) + 1) / (count(*) + 2)")
        .first()
        .rate
    )
    precision = max(_TERM_PRECISION, (1 + base_rate) / 2)
    evidence = np.log([(1 - precision) / (1 - base_rate), precision / base_rate])
    lexicon = _fit_lexicon(examples, evidence)

    def extract_features(chunk: pa.RecordBatch) -> list:
        return [
            chunk["toxic"],
            list(
                lexicon.features(
                    TextBuffer.of(chunk), evidence[chunk["toxic"].to_numpy()]
                )
            ),
        ]

    training_table = map_chunks(
        examples, extract_features, "toxic int, features array<double>"
    ).toArrow()
    features = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    rows = np.column_stack([features, training_table["toxic"].to_numpy()])
    rows = rows[np.lexsort(rows.T)]
    return ToxicityModel(char_model, lexicon, _fit_logistic(rows[:, :-1], rows[:, -1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _extract_terms(texts: TextBuffer) -> tuple[Tokens, np.ndarray]:
    """Return the word tokens and their hashes: one row for the full words, then one per stem length."""
    words = texts.tokens(texts.map(str.isalpha))
    prefix_sums = lengths_to_offsets(
        words.letter_hashes(texts.map(lowercase_code_point, np.int64))
    )
    start_sums = prefix_sums[words.starts]
    word_hashes = prefix_sums[words.ends] - start_sums
    stem_hashes = [
        np.where(
            words.starts + length <= words.ends,
            prefix_sums.take(words.starts + length, mode="clip") - start_sums + 1,
            word_hashes,
        )
        for length in _STEM_LENGTHS
    ]
    return words, np.stack([word_hashes, *stem_hashes])


def _with_keys(
    examples: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return each example's id and label with the ``keys`` that ``key_fn`` computes from its term hashes."""

    def compute_keys(texts: TextBuffer) -> list:
        words, terms = _extract_terms(texts)
        return [[key_fn(terms[:, start:end]) for start, end in pairwise(words.bounds)]]

    return annotate(
        examples, compute_keys, "keys array<bigint>", keep=["doc_id", "toxic"]
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near duplicates of an earlier example with the same label, using MinHash LSH.

    Otherwise the words of a heavily duplicated text would look toxic.
    """
    multipliers = mix64(np.arange(_LIKENESS_BANDS * _BAND_HASHES)) | 1

    def compute_minhash(terms: np.ndarray) -> np.ndarray:
        shingles = rolling_hashes(terms[0], 5)
        batch_mins = [
            np.outer(multipliers, shingles[i : i + 4096]).min(axis=1)
            for i in range(0, len(shingles), 4096)
        ]
        return np.min(batch_mins, axis=0) if batch_mins else shingles

    signatures = store(_with_keys(examples, compute_minhash).filter("size(keys) > 0"))
    bands = f"transform(sequence(1, size(keys), {_BAND_HASHES}), at -> xxhash64(slice(keys, at, {_BAND_HASHES})))"
    banded = project(signatures, "doc_id", "toxic", band=f"explode({bands})")
    candidates = project(
        banded, "doc_id", first="min(doc_id) OVER (PARTITION BY band, toxic)"
    ).filter("first < doc_id")
    first_signatures = project(signatures, first="doc_id", others="keys")
    pairs = join_skewed(
        candidates.distinct().join(signatures, "doc_id"), first_signatures, ["first"]
    )
    duplicate_ids = store(
        pairs.filter(
            f"size(array_intersect(keys, others)) >= {_LIKENESS} * size(keys)"
        ).select("doc_id")
    )
    return examples.join(F.broadcast(duplicate_ids), "doc_id", "left_anti")


def _fit_lexicon(examples: DataFrame, evidence: np.ndarray) -> Lexicon:
    """Estimate each term's log odds from the documents that contain it.

    ``evidence`` holds the log-likelihood ratios contributed by a non-toxic and a toxic document.
    """
    term_log_odds = summarize(
        project(_with_keys(examples, np.unique), "toxic", key="explode(keys)"),
        ["key"],
        log_odds=f"{_TERM_PRIOR_LOG_ODDS}D + sum(1 - toxic) * {evidence[0]}D + sum(toxic) * {evidence[1]}D",
    )
    terms = (
        term_log_odds.filter(f"log_odds > {_MIN_TERM_LOG_ODDS}")
        .limit(MAX_LEXICON_TERMS + 1)
        .toArrow()
        .sort_by("key")
    )
    if len(terms) > MAX_LEXICON_TERMS:
        raise DataError(
            f"The labelled rows yield over {MAX_LEXICON_TERMS} likely terms; lower max_training_rows."
        )
    return Lexicon(terms["key"].to_numpy(), terms["log_odds"].to_numpy())


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE_PENALTY * weights
        )
    return weights
