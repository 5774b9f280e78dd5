"""Exact top-k inner product search, using branch and bound over vectors in dimension-major layout.

Scores are accumulated one block of dimensions at a time. By Cauchy-Schwarz, the remaining dimensions
can add no more than the product of the two vectors' residual norms. A candidate whose upper bound is
below its query's k-th best score is pruned, and the remaining candidates are compacted.

The corpus stays in place, and the queries are broadcast in batches of bounded size. Each batch scans the
corpus in geometrically growing shards, carrying each query's current k-th best score over to the next
shard. Few vectors beat that threshold, so shuffle size scales with the number of queries rather than tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from griya.llm.chunks import deduplicate_by_id
from griya.operators.frames import (
    with_columns,
    project,
    create_small_df,
    union_by_name,
    summarize,
)
from griya.sources.scratch import store

# Maximum vector elements per corpus chunk searched by a task, and per broadcast query batch (64 MB).
MAX_CHUNK_ELEMENTS = 1 << 21
MAX_QUERY_ELEMENTS = 1 << 23

_PART_GROWTH = 8
_DIMENSION_BLOCKS = 8
_PAIR_BATCH_SIZE = 1 << 18
_QUERY_BATCH_SIZE = 128
# Below this fraction of remaining candidates, a sparse list of pairs is cheaper than the dense matrix.
_SPARSE_FRACTION = 0.05
# Widens bounds by more than their rounding error, relative to the product of the norms.
_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` quantized as ``floor(scale * x)``, for the vectors valid for ``top_k``."""
    return with_columns(
        _filter_valid_vectors(vectors),
        embedding=f"transform(embedding, x -> floor({float(scale)!r}D * double(x)))",
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    stripe_volume: int = MAX_CHUNK_ELEMENTS,
    query_volume: int = MAX_QUERY_ELEMENTS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. If both hold integers, scores are exact integers
    clamped to the 64-bit range; otherwise they are doubles. Ties go to the smaller ``vec_id``.
    With ``exclude_self``, a query never matches the corpus row with the same id.

    Rows with a null id, a null vector, or a null or non-finite element are ignored.
    Shorter vectors are zero-padded, and rows are deduplicated by id, using the embedding's hash to pick one.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    ]
    score_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    typed_dfs = (
        with_columns(
            _filter_valid_vectors(df),
            embedding=f"cast(embedding AS array<{score_type}>)",
        )
        for df in (queries, corpus)
    )
    queries, corpus = (
        store(deduplicate_by_id(df, "vec_id", preferring="xxhash64(embedding)"))
        for df in typed_dfs
    )
    spark = corpus.sparkSession
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    n_batches = max(1, math.ceil(_count_elements(queries) / query_volume))
    n_chunks = math.ceil(_count_elements(corpus) / stripe_volume)

    def search_shard(shard: DataFrame, broadcast_queries: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stripe in _chunk_vectors(batches, stripe_volume):
                yield from _search_stripe(
                    broadcast_queries.value, stripe.sort_by("vec_id"), k, exclude_self
                ).to_batches()

        return shard.mapInArrow(search_partition, schema)

    def search_corpus(query_batch: DataFrame) -> DataFrame:
        best = create_small_df(spark, [], f"{schema}, rank int")
        n_searched = 0
        while n_searched < n_chunks:
            shard_end = max(1, n_searched * _PART_GROWTH)
            shard = corpus.filter(
                f"pmod(xxhash64(vec_id), {n_chunks}) BETWEEN {n_searched} AND {shard_end - 1}"
            )
            kth_best = project(
                best.filter(f"rank = {k}"),
                vec_id="query_id",
                last_id="vec_id",
                last_score="score",
            )
            broadcast_queries = spark.sparkContext.broadcast(
                query_batch.join(kth_best, "vec_id", "left").toArrow()
            )
            rank = (
                "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
            )
            best = store(
                with_columns(
                    union_by_name([best, search_shard(shard, broadcast_queries)]),
                    rank=rank,
                ).filter(f"rank <= {k}")
            )
            n_searched = shard_end
            broadcast_queries.destroy()
        return best.select("query_id", "rank", "vec_id", "score")

    return union_by_name(
        search_corpus(queries.filter(f"pmod(xxhash64(vec_id, 1), {n_batches}) = {i}"))
        for i in range(n_batches)
    )


def _chunk_vectors(
    batches: Iterator[pa.RecordBatch], volume: int
) -> Iterator[pa.Table]:
    """Split a partition's vectors into tables of at most about ``volume`` elements, including padding."""
    for batch in batches:
        chunk_rows = max(
            1,
            volume
            // max(1, pc.max(pc.list_value_length(batch["embedding"])).as_py() or 0),
        )
        yield from (
            pa.table(batch.slice(start, chunk_rows))
            for start in range(0, batch.num_rows, chunk_rows)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    return project(vectors, vec_id="bigint(vec_id)", embedding="embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )


def _count_elements(vectors: DataFrame) -> int:
    return (
        summarize(vectors, [], volume="count(*) * greatest(1, max(size(embedding)))")
        .first()
        .volume
    )


def _to_dimension_major(vectors: pa.Table, width: int) -> np.ndarray:
    """Return a matrix with one row per dimension and one column per vector, truncated or zero-padded to ``width``."""
    embeddings = pc.list_slice(
        vectors["embedding"].combine_chunks(), 0, width, return_fixed_size_list=True
    )
    return np.ascontiguousarray(
        embeddings.flatten().fill_null(0).to_numpy().reshape(-1, width).T
    )


def _search_stripe(
    block: pa.Table, stripe: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """For each query in ``block``, return the top ``k`` vectors in ``stripe`` that beat its current k-th best.

    ``stripe`` is a corpus chunk and must be sorted by id.
    """
    width = max(
        1,
        min(
            pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
            for table in (block, stripe)
        ),
    )
    queries = _to_dimension_major(block, width)
    vectors = _to_dimension_major(stripe, width)
    query_ids = block["vec_id"].to_numpy()
    vec_ids = stripe["vec_id"].to_numpy()
    has_kth = block["last_id"].is_valid().to_numpy()
    kth_id, kth_score = (
        block[name].fill_null(0).to_numpy() for name in ("last_id", "last_score")
    )
    blocked_vectors = _BlockedVectors(vectors)
    results = [
        pa.table(
            {"query_id": query_ids[:0], "vec_id": vec_ids[:0], "score": vectors[0, :0]}
        )
    ]
    for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_slice = slice(start, start + _QUERY_BATCH_SIZE)
        batch_queries = queries[:, query_slice]
        batch_ids = query_ids[query_slice]
        blocked_queries = _BlockedVectors(batch_queries)
        query_idx, vec_idx, scores = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            vectors[0, :0],
        )
        thresholds = np.where(has_kth[query_slice], kth_score[query_slice], -np.inf)
        offset = 0
        while offset < len(vec_ids):
            # Start with small slices, so the pruning thresholds are high before most of the chunk is scanned.
            vec_slice = slice(
                offset,
                offset + min(max(offset, 2 * k), _PAIR_BATCH_SIZE // len(batch_ids)),
            )
            new_query_idx, new_vec_idx = _prune_candidate_pairs(
                blocked_queries, blocked_vectors, vec_slice, thresholds
            )
            is_allowed = (batch_ids[new_query_idx] != vec_ids[new_vec_idx]) | (
                not exclude_self
            )
            new_query_idx = new_query_idx[is_allowed]
            new_vec_idx = new_vec_idx[is_allowed]
            query_idx, vec_idx = np.append(query_idx, new_query_idx), np.append(
                vec_idx, new_vec_idx
            )
            scores = np.append(
                scores,
                _exact_scores(batch_queries, vectors, new_query_idx, new_vec_idx),
            )
            order = np.lexsort((-vec_idx, scores, -query_idx))[::-1]
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            thresholds[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
            query_idx, vec_idx, scores = (
                values[order[rank < k]] for values in (query_idx, vec_idx, scores)
            )
            offset = vec_slice.stop
        row_idx = start + query_idx
        beats_kth = (
            ~has_kth[row_idx]
            | (scores > kth_score[row_idx])
            | (scores == kth_score[row_idx]) & (vec_ids[vec_idx] < kth_id[row_idx])
        )
        results.append(
            pa.table(
                {
                    "query_id": batch_ids[query_idx],
                    "vec_id": vec_ids[vec_idx],
                    "score": scores,
                }
            ).filter(beats_kth)
        )
    return pa.concat_tables(results)


class _BlockedVectors:
    """Vectors split into blocks of dimensions, with each vector's residual norm after every block."""

    def __init__(self, by_dimension: np.ndarray) -> None:
        self.blocks = np.array_split(
            by_dimension.astype(np.float64), min(_DIMENSION_BLOCKS, len(by_dimension))
        )
        squared_norms = np.cumsum(
            [np.square(block).sum(axis=0) for block in reversed(self.blocks)], axis=0
        )[::-1]
        self.remaining = np.sqrt(
            np.vstack([squared_norms[1:], np.zeros_like(squared_norms[0])])
            + _TOLERANCE * squared_norms[0]
        )


def _prune_candidate_pairs(
    queries: _BlockedVectors,
    vectors: _BlockedVectors,
    vec_slice: slice,
    to_beat: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) index pairs in ``vec_slice`` whose upper bound never falls below ``to_beat``."""
    steps = zip(queries.blocks, vectors.blocks, queries.remaining, vectors.remaining)
    margins = -to_beat[:, None]
    for query_block, vector_block, query_residual, vector_residual in steps:
        margins = margins + query_block.T @ vector_block[:, vec_slice]
        is_candidate = margins >= np.outer(-query_residual, vector_residual[vec_slice])
        if np.count_nonzero(is_candidate) < _SPARSE_FRACTION * is_candidate.size:
            break
    query_idx, vec_idx = np.nonzero(is_candidate)
    margins = margins[query_idx, vec_idx]
    vec_idx = vec_idx + vec_slice.start
    for query_block, vector_block, query_residual, vector_residual in steps:
        margins += np.einsum(
            "dp,dp->p", query_block[:, query_idx], vector_block[:, vec_idx]
        )
        is_candidate = margins >= -query_residual[query_idx] * vector_residual[vec_idx]
        query_idx = query_idx[is_candidate]
        vec_idx = vec_idx[is_candidate]
        margins = margins[is_candidate]
    return query_idx, vec_idx


def _exact_scores(
    queries: np.ndarray, vectors: np.ndarray, query: np.ndarray, place: np.ndarray
) -> np.ndarray:
    """Compute the inner product for each pair of query index (``query``) and vector index (``place``).

    Terms are summed in dimension order, so identical vectors always tie.
    """
    unique_idx, place = np.unique(place, return_inverse=True)
    vectors = vectors[:, unique_idx]
    score_bound = math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=0)
        for matrix in (queries, vectors)
    ) * len(queries)
    may_overflow = queries.dtype == np.int64 and score_bound > _LONG.max / 2
    if may_overflow:
        queries, vectors = queries.astype(object), vectors.astype(object)
    scores = sum(
        query_dim[query] * vector_dim[place]
        for query_dim, vector_dim in zip(queries, vectors)
    )
    return (
        np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        if may_overflow
        else scores
    )
