"""Alignment of two tokenizers over a corpus, for model distillation or vocabulary transfer.

Each text is split into groups at the byte offsets where both tokenizers end a token. Two tokens are linked
if their bytes overlap, and the corpus-wide count of each linked id pair determines which id of A best
matches an id of B. Texts are tokenized once, in their input partitions; only pair counts are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from griya.functions.sql import struct
from griya.llm.chunks import iter_chunks, map_chunks
from griya.llm.shared_cuts import TokenizedBatch, find_group_bounds, links
from griya.llm.texts import lengths_to_offsets
from griya.llm.tokenizing import Encoder, Tokenizer
from griya.operators.frames import with_columns, join_lookup, summarize
from griya.sources.scratch import store

# Maximum number of linked id pairs to broadcast, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

# Chunk sizes for encoding text and for aligning ids. Id chunks are sized to fit in the CPU cache.
_TEXT_CHUNK_BYTES = 1 << 20
_ID_CHUNK_BYTES = 1 << 18

_GROUP_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string"


@dataclass(frozen=True)
class _TokenizerMetadata:
    """The tokenizer properties that tasks need after the texts are encoded."""

    column: str
    lengths: np.ndarray
    id_type: np.dtype

    def tokens(self, chunk: pa.RecordBatch) -> TokenizedBatch:
        packed = chunk[self.column].to_pylist()
        ids = np.frombuffer(b"".join(packed), self.id_type).astype(np.int64)
        bounds = lengths_to_offsets(
            [len(row_bytes) // self.id_type.itemsize for row_bytes in packed]
        )
        return TokenizedBatch(ids, lengths_to_offsets(self.lengths[ids]), bounds)


@dataclass(frozen=True)
class Alignment:
    """The alignment of two tokenizations of a corpus.

    ``pair_counts`` has one row per linked ``a_id`` and ``b_id``, with their link count (``links``) and
    whether that count is the highest for the ``b_id`` (``best``). All tied pairs are marked as best.
    """

    pair_counts: DataFrame
    _tokens: DataFrame
    _sides: tuple[_TokenizerMetadata, _TokenizerMetadata]

    def per_document(self, broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each row's ``doc_id``, token, group and link counts, ``groups``, ``n_best`` and ``count_sum``.

        ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``, which ``parse_groups`` converts to arrays.
        ``n_best`` counts the links whose pair is best, and ``count_sum`` sums the corpus-wide pair counts
        of all the row's links. With more than ``broadcast_pairs`` pairs, the counts are joined to the links
        instead of broadcast; the result is the same.
        """
        sides = self._sides
        b_vocab_size = len(self._sides[1].lengths)
        labels = _build_id_labels(max(len(side.lengths) for side in sides))

        def compute_groups(chunk: pa.RecordBatch) -> list:
            return [
                chunk["row"],
                chunk["doc_id"],
                *_build_group_columns(*(side.tokens(chunk) for side in sides), labels),
            ]

        if self.pair_counts.count() > broadcast_pairs:
            doc_groups = _map_tokens(
                self._tokens, compute_groups, f"row long, doc_id long, {_GROUP_SCHEMA}"
            )
            return (
                doc_groups.join(self._support_by_join(), "row", "left")
                .fillna(0, ["n_best", "count_sum"])
                .drop("row")
            )

        pair_table = self.pair_counts.selectExpr(
            f"a_id * {b_vocab_size} + b_id AS pair", "best", "links"
        ).toArrow()
        columns = [column.to_numpy() for column in pair_table.sort_by("pair").columns]
        pair_lookup = self._tokens.sparkSession.sparkContext.broadcast(columns)

        def compute_groups_with_support(chunk: pa.RecordBatch) -> list:
            a, b = (side.tokens(chunk) for side in sides)
            pairs, bounds = _encode_linked_pairs(a, b, b_vocab_size)
            sorted_pairs, *metrics = pair_lookup.value
            encoded = pa.array(pairs).dictionary_encode()
            lookup_idx = np.searchsorted(
                sorted_pairs, encoded.dictionary.to_numpy()
            ).take(encoded.indices.to_numpy())
            totals = (
                np.diff(lengths_to_offsets(metric[lookup_idx])[bounds])
                for metric in metrics
            )
            return [chunk["doc_id"], *_build_group_columns(a, b, labels), *totals]

        return _map_tokens(
            self._tokens,
            compute_groups_with_support,
            f"doc_id long, {_GROUP_SCHEMA}, n_best long, count_sum long",
        )

    def _support_by_join(self) -> DataFrame:
        sides = self._sides
        b_vocab_size = len(self._sides[1].lengths)

        def count_pairs_per_row(chunk: pa.RecordBatch) -> list:
            pairs, bounds = _encode_linked_pairs(
                *(side.tokens(chunk) for side in sides), b_vocab_size
            )
            link_table = pa.table(
                {
                    "row": np.repeat(chunk["row"].to_numpy(), np.diff(bounds)),
                    "pair": pairs,
                }
            )
            count_table = link_table.group_by(
                ["row", "pair"], use_threads=False
            ).aggregate([([], "count_all")])
            rows, pairs, counts = (
                count_table[name].to_numpy() for name in ("row", "pair", "count_all")
            )
            return [rows, *np.divmod(pairs, b_vocab_size), counts]

        row_pair_counts = _map_tokens(
            self._tokens, count_pairs_per_row, "row long, a_id long, b_id long, n long"
        )
        joined = join_lookup(
            row_pair_counts, self.pair_counts, ["a_id", "b_id"], spread_by="row"
        )
        return summarize(
            joined, ["row"], n_best="sum(if(best, n, 0))", count_sum="sum(n * links)"
        )


def align(docs: DataFrame, a: Tokenizer, b: Tokenizer) -> Alignment:
    """Encode each full text, prefixed with a space, with both tokenizers and count links across the corpus.

    A text that is null, empty, or not reproduced exactly by the tokens of both sides gets zero counts and
    empty ``groups``. Every row is counted and returned, including duplicates and rows with a null id.
    Other columns are ignored, and empty input gives empty results. A task's memory use scales with its
    longest text, and the stored ids take about as much space as the texts.
    """
    sides = _TokenizerMetadata("a", a.lengths, a.id_type), _TokenizerMetadata(
        "b", b.lengths, b.id_type
    )
    b_vocab_size = len(b.lengths)
    # Workers reuse broadcast values across tasks, so this dict acts as a per-worker cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache.value.setdefault("encoder", Encoder(a, b))
        for chunk in iter_chunks(batches, size=_TEXT_CHUNK_BYTES):
            encoded = encoder.encode(chunk["text"].to_pylist())
            packed = (
                pa.array([ids.tobytes() for ids in side_ids], pa.binary())
                for side_ids in encoded
            )
            yield pa.record_batch([chunk["doc_id"], *packed], ["doc_id", "a", "b"])

    def count_pairs(chunk: pa.RecordBatch) -> list:
        pairs, _ = _encode_linked_pairs(
            *(side.tokens(chunk) for side in sides), b_vocab_size
        )
        distinct_pairs, counts = pc.value_counts(pa.array(pairs)).flatten()
        return [*np.divmod(distinct_pairs.to_numpy(), b_vocab_size), counts]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(string(text)) AS text")
    encoded = texts.mapInArrow(encode_partition, "doc_id long, a binary, b binary")
    tokens = store(with_columns(encoded, row="monotonically_increasing_id()"))
    partial_counts = _map_tokens(
        tokens, count_pairs, "a_id long, b_id long, links long"
    )
    counts = summarize(partial_counts, ["a_id", "b_id"], links="sum(links)")
    return Alignment(
        store(with_columns(counts, best="links = max(links) OVER (PARTITION BY b_id)")),
        tokens,
        sides,
    )


def parse_groups(groups: str) -> str:
    """Return a SQL expression that parses ``groups`` into an array of structs with ``a_ids`` and ``b_ids`` arrays."""
    a_ids, b_ids = (
        f"cast(split(split_part(part, '|', {side}), ',') AS array<int>)"
        for side in (1, 2)
    )
    return f"transform(array_remove(split({groups}, ';'), ''), part -> {struct(a_ids=a_ids, b_ids=b_ids)})"


def _map_tokens(
    tokens: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    return map_chunks(tokens, func, schema, by="a", size=_ID_CHUNK_BYTES)


def _encode_linked_pairs(
    a: TokenizedBatch, b: TokenizedBatch, b_vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's id pair encoded as one integer, and the bounds of each text's links."""
    a_indices, b_indices = links(a, b)
    return a.ids[a_indices] * b_vocab_size + b.ids[b_indices], np.searchsorted(
        a_indices, a.bounds
    )


def _build_id_labels(vocab_size: int) -> pa.StringArray:
    """Build three labels per id: its decimal form followed by ',', '|' or ';'."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in ",|;"
        ]
    )


def _build_group_columns(
    a: TokenizedBatch, b: TokenizedBatch, labels: pa.StringArray
) -> list:
    """Build the ``_GROUP_SCHEMA`` columns.

    A group with m tokens of A and n tokens of B has m + n - 1 links, since they share no inner boundary.
    """
    a_group_bounds, b_group_bounds = find_group_bounds(a, b)
    n_a = np.diff(a.bounds)
    n_b = np.diff(b.bounds)
    n_groups = np.diff(np.searchsorted(a_group_bounds, a.bounds))
    label_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
    label_indices[
        np.arange(len(a.ids)) + np.repeat(b_group_bounds[:-1], np.diff(a_group_bounds))
    ] = (3 * a.ids)
    label_indices[
        np.arange(len(b.ids)) + np.repeat(a_group_bounds[1:], np.diff(b_group_bounds))
    ] = (3 * b.ids)
    label_indices[a_group_bounds[1:] + b_group_bounds[:-1] - 1] += 1
    label_indices[a_group_bounds[1:] + b_group_bounds[1:] - 1] += 2
    _, offsets, data = labels.take(label_indices).buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[a.bounds + b.bounds]
    serialized = pa.StringArray.from_buffers(len(n_a), pa.py_buffer(text_offsets), data)
    return [n_a, n_b, n_groups, n_a + n_b - n_groups, pc.ascii_rtrim(serialized, ";")]
