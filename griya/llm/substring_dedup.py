"""Cross-document passage deduplication with a count-min sketch prefilter.

The first pass counts word windows in a count-min sketch. Each window is keyed by its anchor (minimizer),
the minimum hash of the shorter n-grams inside it. Identical windows have the same anchor, so the sketch
can only overestimate, and a run of adjacent windows that share an anchor needs only one update.

The second pass fingerprints and groups only the windows that the sketch flags as candidate duplicates.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from griya.llm import count_min
from griya.llm.chunks import select_docs_with_id, build_list_array, map_chunks
from griya.llm.texts import TextBuffer, lengths_to_offsets, mix64, rolling_hashes
from griya.operators.frames import with_columns, summarize
from griya.sources.scratch import store

# The windows of a run must fit in one 64-bit mask.
_MAX_RUN_LENGTH = 64
_WINDOW_CACHE_SIZE = 300_000


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, *, keys_per_counter: float = 0.25
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word ranges.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it lies
    in a duplicate window of ``window_words`` words; all windows are compared against the original input.
    Remaining words are joined by a single space, and ranges are zero-based and end-exclusive.
    ``keys_per_counter`` sizes the sketch and affects only performance.

    Null text is treated as empty. Duplicates within a document are kept, so duplicate rows do not affect
    each other and are all returned. Rows with a null id are dropped.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    docs = select_docs_with_id(docs)
    anchors = store(_extract_anchors(docs, window_words))
    estimates = count_min.build_sketch(anchors, "anchor", keys_per_counter).estimate(
        anchors, "anchor"
    )
    candidates = store(
        summarize(
            estimates.filter("estimate > 1"),
            ["doc_id"],
            rare=f"collect_set(anchor) FILTER (WHERE estimate < {count_min.MAX_COUNT})",
            common=f"collect_set(anchor) FILTER (WHERE estimate = {count_min.MAX_COUNT})",
        )
    )
    duplicates = _find_duplicate_windows(
        _fingerprint_candidate_windows(
            docs.join(candidates, "doc_id").sortWithinPartitions("doc_id"), window_words
        )
    )
    duplicates_by_doc = summarize(
        duplicates, ["doc_id"], repeats="collect_list(struct(first, windows))"
    )
    return _remove_duplicate_windows(
        docs.join(duplicates_by_doc, "doc_id", "left"), window_words
    )


@dataclass(frozen=True)
class _WindowRuns:
    """A chunk's windows, grouped into consecutive runs with the same text and anchor."""

    word_hashes: np.ndarray
    window_starts: np.ndarray
    lengths: np.ndarray
    text_no: np.ndarray
    first_word: np.ndarray
    anchors: np.ndarray


def _build_window_runs(chunk: pa.RecordBatch, window_words: int) -> _WindowRuns:
    texts = TextBuffer.of(chunk)
    words = texts.words()
    hashes = words.hashes(texts.codes)
    covered = max(1, window_words // 3)
    min_hashes = rolling_hashes(hashes, covered)
    n_compared = 1
    while covered < window_words:
        step = min(n_compared, window_words - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
        n_compared = n_compared + step

    starts = words.sequence_starts(window_words)
    anchors = min_hashes[starts]
    text_no = words.text_no[starts]
    window_idx = np.arange(len(starts))
    changed = (anchors != np.roll(anchors, 1)) | (text_no != np.roll(text_no, 1))
    run_starts = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * changed)) % _MAX_RUN_LENGTH
        == 0
    )
    first_word = starts[run_starts] - words.bounds[text_no[run_starts]]
    lengths = np.diff(run_starts, append=len(starts))
    return _WindowRuns(
        hashes,
        starts,
        lengths,
        text_no[run_starts],
        first_word,
        mix64(anchors[run_starts]),
    )


def _extract_anchors(docs: DataFrame, window_words: int) -> DataFrame:
    def extract_chunk_anchors(chunk: pa.RecordBatch) -> list:
        runs = _build_window_runs(chunk, window_words)
        return [chunk["doc_id"].take(runs.text_no), runs.anchors]

    return map_chunks(docs, extract_chunk_anchors, "doc_id bigint, anchor bigint")


def _fingerprint_candidate_windows(
    candidates: DataFrame, window_words: int
) -> DataFrame:
    """Fingerprint the windows of candidate anchors and assign a partition key, ``route``, that co-locates duplicates.

    The sketch guarantees that a ``rare`` anchor has few runs, so these are shuffled whole, by anchor. A
    ``common`` anchor may occur in much of the corpus. To avoid skew, its windows are shuffled individually,
    and only from the first document in which a task sees them; the task's later documents flag them as
    known duplicates in the ``settled`` bitmask. In periodic text, one such window represents all identical
    windows in its run through the ``stands_for`` bitmask.
    """
    first_doc_ids: dict[tuple, int] = {}

    def check_and_mark_seen(doc_ids: np.ndarray, *key_parts: np.ndarray) -> list[bool]:
        if len(first_doc_ids) > _WINDOW_CACHE_SIZE:
            first_doc_ids.clear()
        keys = zip(*(part.tolist() for part in key_parts))
        return [
            first_doc_ids.setdefault(key, doc_id) < doc_id
            for key, doc_id in zip(keys, doc_ids.tolist())
        ]

    def fingerprint_chunk(chunk: pa.RecordBatch) -> list:
        runs = _build_window_runs(chunk, window_words)
        run_idx = np.repeat(np.arange(len(runs.lengths)), runs.lengths)
        pos_in_run = np.arange(len(run_idx)) - lengths_to_offsets(runs.lengths)[run_idx]
        doc_ids = chunk["doc_id"].to_numpy()[runs.text_no][run_idx]
        anchors = runs.anchors[run_idx]
        is_rare, is_common = (
            np.isin(runs.anchors, chunk[name].flatten().to_numpy())[run_idx]
            for name in ("rare", "common")
        )
        fingerprints, checksums = (
            rolling_hashes(runs.word_hashes, window_words, seed)[runs.window_starts]
            for seed in (1, 2)
        )

        is_duplicate = np.zeros(len(run_idx), bool)
        is_duplicate[is_common] = check_and_mark_seen(
            doc_ids[is_common], fingerprints[is_common], checksums[is_common]
        )
        duplicate_masks = _to_bitmasks(
            np.flatnonzero(is_duplicate),
            np.flatnonzero(is_duplicate) - pos_in_run[is_duplicate],
            len(run_idx),
        )
        unseen = np.flatnonzero(is_common & ~is_duplicate)
        _, first_idx, inverse = np.unique(
            fingerprints[unseen] + run_idx[unseen],
            return_index=True,
            return_inverse=True,
        )
        member_masks = (
            _to_bitmasks(unseen, unseen[first_idx][inverse], len(run_idx)) | is_rare
        )

        emitted = np.flatnonzero(member_masks)
        rows = np.flatnonzero(
            (is_rare | is_common) & (pos_in_run == 0) | is_common & (member_masks != 0)
        )
        partition_keys = np.where(
            is_rare, anchors, fingerprints + doc_ids * is_duplicate
        )[rows]
        bounds = np.append(np.searchsorted(emitted, rows), len(emitted))
        return [
            *(
                doc_ids[rows],
                runs.first_word[run_idx[rows]] + pos_in_run[rows],
                partition_keys,
                duplicate_masks[rows],
                member_masks[rows],
            ),
            build_list_array(fingerprints[emitted], bounds),
            build_list_array(checksums[emitted].astype(np.int32), bounds),
        ]

    schema = (
        "doc_id bigint, first int, route bigint, settled bigint, stands_for bigint, "
        "fingerprints array<bigint>, checksums array<int>"
    )
    return map_chunks(candidates, fingerprint_chunk, schema)


def _to_bitmasks(
    window_indices: np.ndarray, base_indices: np.ndarray, n_windows: int
) -> np.ndarray:
    """Return ``n_windows`` bitmasks, with each given window's bit set at its offset in its base window's mask."""
    masks = np.zeros(n_windows, np.int64)
    np.bitwise_or.at(masks, base_indices, 1 << window_indices - base_indices)
    return masks


def _find_duplicate_windows(runs: DataFrame) -> DataFrame:
    """Return the ``windows`` that also occur in a document with a smaller id, as bitmasks relative to ``first``."""
    windows = runs.repartition("route").selectExpr(
        "*", "posexplode_outer(fingerprints) AS (place, fingerprint)"
    )
    with_checksum = with_columns(windows, checksum="checksums[place]").drop(
        "fingerprints", "checksums"
    )
    with_owner = with_columns(
        with_checksum,
        owner="min(doc_id) OVER (PARTITION BY route, fingerprint, checksum)",
    )
    masks = with_columns(
        with_owner,
        bits="settled | if(place >= 0 AND owner < doc_id, shiftleft(stands_for, place), 0)",
    )
    return summarize(
        masks.filter("bits <> 0"), ["route", "doc_id", "first"], windows="bit_or(bits)"
    ).drop("route")


def _remove_duplicate_windows(docs: DataFrame, window_words: int) -> DataFrame:
    def deduplicate_text(raw: bytes | None, duplicates: pa.ListScalar) -> tuple:
        words = (raw or b"").split()
        if not duplicates.is_valid:
            return b" ".join(words).decode(errors="replace"), len(words), 0, []
        starts, masks = (field.to_numpy() for field in duplicates.values.flatten())
        mask_idx, bit_idx = np.nonzero(masks[:, None] >> np.arange(_MAX_RUN_LENGTH) & 1)
        n_started = np.cumsum(
            np.bincount(starts[mask_idx] + bit_idx, minlength=len(words))[: len(words)]
        )
        is_removed = n_started > np.pad(n_started, (window_words, 0))[: len(words)]
        ranges = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).reshape(-1, 2)
        remaining = b" ".join(compress(words, (~is_removed).tolist()))
        return (
            remaining.decode(errors="replace"),
            len(words),
            int(is_removed.sum()),
            list(map(tuple, ranges.tolist())),
        )

    def deduplicate_chunk(chunk: pa.RecordBatch) -> list:
        return list(
            zip(
                *map(
                    deduplicate_text,
                    chunk["text"].cast(pa.binary()).to_pylist(),
                    chunk["repeats"],
                )
            )
        )

    schema = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>"
    return map_chunks(
        docs, lambda chunk: [chunk["doc_id"], *deduplicate_chunk(chunk)], schema
    )
