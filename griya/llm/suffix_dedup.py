"""Exact substring deduplication by suffix sorting: remove every repeated byte string of a given length.

The column-wise construction in ``collection_bwt`` takes one pass per symbol of its longest string, so it
suits many short strings. Texts are therefore split into overlapping segments. A window's anchor
(minimizer) is the minimum hash of the shorter seeds inside it, and a segment is a run of windows with the
same anchor. Identical windows have the same anchor, so each anchor's segments can be sorted independently.

Three optimizations keep collections small without missing duplicates. Segments whose anchor occurs only
once are filtered out. Identical segments are collapsed into one row with a count. Where boilerplate skews
an anchor with many distinct segments, these are split again using longer seeds, up to the full window.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from griya.llm import collection_bwt
from griya.llm.chunks import map_chunks
from griya.llm.tapes import FileTape, MemoryTape, Tape
from griya.llm.texts import lengths_to_offsets, mix64
from griya.operators.frames import join_skewed, project, union_by_name, summarize
from griya.sources import files
from griya.sources.scratch import create_scratch_folder, store

# Segment bytes that a task sorts at a time, and the maximum distinct segments per anchor before re-splitting.
COLLECTION_BYTES = 200_000
SKEW_THRESHOLD = 1_000

# Seed length at each splitting level, as a fraction of the window length.
_SEED_FRACTIONS = (1 / 6, 7 / 8, 1)

# An odd number close to 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The 128-bit key that identifies a text or a segment.
_KEY_COLUMNS = ["high", "low"]


def remove_repeated_bytes(
    docs: DataFrame,
    window_bytes: int = 200,
    *,
    in_memory: bool = False,
    collection_bytes: int = COLLECTION_BYTES,
    crowd: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte window that occurs more than once in the corpus.

    Returns ``doc_id``, the ``kept`` bytes, ``n_bytes``, ``n_removed`` and the ``removed`` byte ranges.

    A byte of the UTF-8 text is removed if it lies in a window of ``window_bytes`` that also occurs at any
    other position, including an overlapping one in the same text. All occurrences are removed, so no
    tie-breaking is needed, and all are compared against the original input. Windows never span texts.
    Ranges are maximal, zero-based and end-exclusive; they may split a character, so ``kept`` is binary.

    Every row, even one with a null id, is treated as a separate text and returned, so duplicate rows
    match each other. Null text is treated as empty, and long texts just produce more segments. Other
    columns are ignored, and empty input gives an empty result.

    The transforms are rewritten about twenty times as sequential files in the shared scratch folder. Pass
    ``in_memory`` if that storage is slow. ``in_memory``, ``collection_bytes`` and ``crowd`` (the skew
    threshold) affect only performance.
    """
    if window_bytes < 1:
        raise ValueError("window_bytes must be positive.")
    spark = docs.sparkSession
    tape_factory = (
        MemoryTape
        if in_memory
        else partial(
            FileTape, files.to_arrow_uri(create_scratch_folder(spark, "tapes"))
        )
    )
    search = _DuplicateSearch(window_bytes, tape_factory, collection_bytes, crowd)
    binary_docs = project(
        docs, doc_id="bigint(doc_id)", text="binary(coalesce(string(text), ''))"
    )
    texts = project(
        binary_docs, "*", high="coalesce(doc_id, 0)", low="xxhash64(text)", copies="1L"
    )
    seed_lengths = sorted(
        {max(1, int(fraction * window_bytes)) for fraction in _SEED_FRACTIONS}
    )
    duplicates = search.repeats(texts.drop("doc_id"), seed_lengths)
    ranges_by_text = store(
        summarize(duplicates, _KEY_COLUMNS, ranges="collect_set(struct(start, end))")
    )
    return _remove_byte_ranges(
        join_skewed(texts, ranges_by_text, _KEY_COLUMNS, "left").select(
            "doc_id", "text", "ranges"
        )
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """A configured duplicate search. Inputs have ``_KEY_COLUMNS``, a binary ``text`` and a ``copies`` count."""

    window: int
    new_tape: Callable[[], Tape]
    collection_bytes: int
    crowd: int

    def repeats(self, texts: DataFrame, seed_lengths: Sequence[int]) -> DataFrame:
        """Return ``_KEY_COLUMNS``, ``start`` and ``end`` of ranges that together cover exactly the duplicate windows."""
        occurrences = store(self._suspect_pieces(texts, seed_lengths[0]))
        keyed = project(
            occurrences, "anchor", "text", "copies", high="piece_high", low="piece_low"
        )
        segments = store(
            summarize(keyed, [*_KEY_COLUMNS, "anchor", "text"], copies="sum(copies)")
        )
        segment_ranges = self._repeats_of_pieces(segments, seed_lengths[1:]).toDF(
            "piece_high", "piece_low", "start", "end"
        )
        occurrence_ranges = join_skewed(
            occurrences, segment_ranges, ["piece_high", "piece_low"]
        )
        return project(
            occurrence_ranges, *_KEY_COLUMNS, start="offset + start", end="offset + end"
        )

    def _suspect_pieces(self, texts: DataFrame, seed_length: int) -> DataFrame:
        """Return the segments whose anchor occurs more than once. Their bytes are extracted only after filtering."""

        def extract_chunk_anchors(chunk: pa.RecordBatch) -> list:
            text_no, starts, ends, anchors, anchor_counts = _split_into_segments(
                chunk["text"].to_pylist(), self.window, seed_length
            )
            high, low, copies = (
                chunk[name].to_numpy()[text_no] for name in (*_KEY_COLUMNS, "copies")
            )
            return [high, low, starts, ends, anchors, anchor_counts * copies]

        runs = store(
            map_chunks(
                texts,
                extract_chunk_anchors,
                "high long, low long, start int, end int, anchor long, seen long",
            )
        )
        repeated_anchors = (
            summarize(runs, ["anchor"], seen="sum(seen)")
            .filter("seen > 1")
            .select("anchor")
        )
        candidates = join_skewed(runs, repeated_anchors, ["anchor"], "left_semi")
        candidates_by_text = store(
            summarize(
                candidates,
                _KEY_COLUMNS,
                pieces="sort_array(collect_set(struct(start, end, anchor)))",
            )
        )
        segment_schema = (
            "offset int, anchor long, piece_high long, piece_low long, text binary"
        )
        return map_chunks(
            join_skewed(texts, candidates_by_text, _KEY_COLUMNS),
            _extract_segments,
            f"high long, low long, copies long, {segment_schema}",
        )

    def _repeats_of_pieces(
        self, segments: DataFrame, longer_seed_lengths: Sequence[int]
    ) -> DataFrame:
        if not longer_seed_lengths:
            return self._sort(segments)
        skewed_anchors = store(
            summarize(segments, ["anchor"], n="count(*)")
            .filter(f"n > {self.crowd}")
            .select("anchor")
        )
        if skewed_anchors.isEmpty():
            return self._sort(segments)
        non_skewed, skewed = (
            join_skewed(segments, skewed_anchors, ["anchor"], how)
            for how in ("left_anti", "left_semi")
        )
        return union_by_name(
            [
                self._sort(non_skewed),
                self.repeats(store(skewed.drop("anchor")), longer_seed_lengths),
            ]
        )

    def _sort(self, segments: DataFrame) -> DataFrame:
        def find_partition_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for collection in _iter_collections(batches, self.collection_bytes):
                strings = collection["text"].to_pylist()
                copies = collection["copies"].to_numpy()
                segment_idx, starts, ends = find_repeated_ranges(
                    strings, copies, self.window, self.new_tape()
                )
                keys = {
                    name: collection[name].to_numpy()[segment_idx]
                    for name in _KEY_COLUMNS
                }
                yield pa.record_batch(
                    keys
                    | {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
                )

        partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
        return store(
            partitioned.mapInArrow(
                find_partition_duplicates, "high long, low long, start int, end int"
            )
        )


def find_repeated_ranges(
    segments: Sequence[bytes], copies: np.ndarray, window_bytes: int, tape: Tape
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, start and end of each run of duplicate windows, counting each segment's ``copies``.

    Several bytes are packed into one machine word per symbol, which divides the number of passes by the
    word size. Each segment yields one string per byte of its first word, so every offset has a suffix.
    Consecutive sorted suffixes start with the same window as long as each shares a prefix of at least
    that length with its predecessor, regardless of the order in which the words are encoded.
    """
    word_size = max(size for size in range(1, 9) if window_bytes % size == 0)
    lengths = np.array([[len(segment)] for segment in segments])
    phases = np.arange(word_size)
    symbols = pc.dictionary_encode(
        _pack_words(b"".join(segments), word_size)
    ).indices.to_numpy()
    starts = lengths_to_offsets(lengths[:, 0])[:-1, None] + phases
    n_symbols = (lengths - phases) // word_size
    strings = symbols.take(
        starts.reshape(-1, 1) + word_size * np.arange(n_symbols.max()), mode="clip"
    )
    window_symbols = window_bytes // word_size
    sorted_suffixes = collection_bwt.transform(
        strings,
        (n_symbols * (n_symbols >= window_symbols)).ravel(),
        window_symbols,
        tape,
    )

    ranks_by_phase = sorted_suffixes.rows_of_suffixes(
        n_symbols.max() - window_symbols + 1
    ).reshape(len(segments), word_size, -1)
    ranks_by_offset = ranks_by_phase.transpose(0, 2, 1).reshape(len(segments), -1)
    has_window = np.arange(ranks_by_offset.shape[1]) + window_bytes <= lengths
    window_ids = np.cumsum(sorted_suffixes.shared < window_symbols)[
        ranks_by_offset[has_window]
    ]
    occurrences = np.bincount(
        window_ids, weights=np.repeat(copies, has_window.sum(axis=1))
    )
    is_duplicate = np.zeros_like(has_window)
    is_duplicate[has_window] = occurrences[window_ids] > 1
    segment_idx, offsets = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    return segment_idx[::2], offsets[::2], offsets[1::2] + window_bytes - 1


def _pack_words(data: bytes, size: int) -> np.ndarray:
    """Pack the ``size`` bytes (at most eight) at each offset into an integer, preserving lexicographic order."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,)) >> 8 * (8 - size)


def _hash_seeds(data: bytes, seed_length: int) -> np.ndarray:
    """Hash the ``seed_length`` bytes at each offset, starting from eight bytes and doubling at each step."""
    covered = min(8, seed_length)
    hashes = _pack_words(data, covered) * _HASH_MULTIPLIER
    while covered < seed_length:
        step = min(covered, seed_length - covered)
        hashes = (hashes ^ hashes >> 32)[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered = covered + step
    return hashes.view(np.int64)


def _split_into_segments(
    texts: Sequence[bytes], window_bytes: int, seed_length: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start and end offsets, anchor, and anchor occurrence count.

    Two windows of a segment can be identical only if the anchor's seed slides out of one window and still
    occurs in the next, as in periodic text. Each such case adds one to the count. No segment has more
    windows than a window has seeds.
    """
    bounds = lengths_to_offsets([len(text) for text in texts])
    seeds_per_window = window_bytes - seed_length + 1
    min_hashes = hashes = _hash_seeds(
        b"".join([*texts, bytes(window_bytes)]), seed_length
    )
    covered = 1
    while covered < seeds_per_window:
        step = min(covered, seeds_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    run_bounds = np.sort(
        np.concatenate(
            [bounds, np.flatnonzero(min_hashes[1:-1] != min_hashes[:-2]) + 1]
        )
    )
    text_no = np.searchsorted(bounds[:-1], run_bounds[:-1], side="right") - 1
    run_ends = np.minimum(run_bounds[1:], bounds[text_no + 1] - window_bytes + 1)
    n_segments = np.maximum(-((run_bounds[:-1] - run_ends) // seeds_per_window), 0)
    run_idx = np.repeat(np.arange(len(n_segments)), n_segments)
    first_windows = run_bounds[run_idx] + seeds_per_window * (
        np.arange(len(run_idx)) - lengths_to_offsets(n_segments)[run_idx]
    )
    last_windows = np.minimum(first_windows + seeds_per_window, run_ends[run_idx]) - 1
    text_starts = bounds[text_no[run_idx]]
    anchor_offsets = np.flatnonzero(hashes[: len(min_hashes)] == min_hashes)
    anchor_counts = (
        1
        + np.searchsorted(anchor_offsets, last_windows)
        - np.searchsorted(anchor_offsets, first_windows)
    )
    return (
        text_no[run_idx],
        first_windows - text_starts,
        last_windows + window_bytes - text_starts,
        mix64(min_hashes[first_windows]),
        anchor_counts,
    )


def _extract_segments(chunk: pa.RecordBatch) -> list:
    texts = chunk["text"].to_pylist()
    text_no = pc.list_parent_indices(chunk["pieces"])
    starts, ends, anchors = chunk["pieces"].flatten().flatten()
    spans = zip(text_no.to_pylist(), starts.to_pylist(), ends.to_pylist())
    segments = [texts[idx][start:end] for idx, start, end in spans]
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, segments)), np.int64)
    parent_columns = (chunk[name].take(text_no) for name in (*_KEY_COLUMNS, "copies"))
    return [*parent_columns, starts, anchors, digests[::2], digests[1::2], segments]


def _iter_collections(
    batches: Iterator[pa.RecordBatch], collection_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch segments sorted by anchor into tables that end at the first anchor change after ``collection_bytes``."""
    buffered: list[pa.RecordBatch] = []
    size, last_anchor = 0, None
    for batch in batches:
        start = 0
        lengths = pc.binary_length(batch["text"]).to_pylist()
        for row, (anchor, length) in enumerate(
            zip(batch["anchor"].to_pylist(), lengths)
        ):
            if size >= collection_bytes and anchor != last_anchor:
                yield pa.Table.from_batches(
                    [*buffered, batch.slice(start, row - start)]
                )
                buffered, start, size = [], row, 0
            size, last_anchor = size + length, anchor
        buffered.append(batch.slice(start))
    if size:
        yield pa.Table.from_batches(buffered)


def _remove_byte_ranges(texts: DataFrame) -> DataFrame:
    def deduplicate_text(text: bytes, ranges: pa.ListScalar) -> tuple:
        if not ranges.is_valid:
            return text, len(text), 0, []
        starts, ends = (np.sort(field.to_numpy()) for field in ranges.values.flatten())
        has_gap = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
        remaining = b"".join(
            text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
        )
        return remaining, len(text), len(text) - len(remaining), list(zip(starts, ends))

    def deduplicate_chunk(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            *zip(*map(deduplicate_text, chunk["text"].to_pylist(), chunk["ranges"])),
        ]

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>"
    return map_chunks(texts, deduplicate_chunk, schema)
