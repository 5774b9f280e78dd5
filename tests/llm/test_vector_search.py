"""Test branch-and-bound vector search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from griya.llm import vector_search
from griya.llm.vector_search import quantize, top_k
from tests.llm.corpora import repartition_with_extra_columns
from tests.support import create_df


def create_vectors_df(spark, rows, element_type):
    return repartition_with_extra_columns(
        create_df(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def brute_force_knn(rows, k):
    valid = {
        i: v
        for i, v in rows
        if None not in (i, v) and all(x is not None and math.isfinite(x) for x in v)
    }
    neighbours = []
    for query_id, query in sorted(valid.items()):
        scores = {
            i: min(sum(a * b for a, b in zip(query, v)), 2**63 - 1)
            for i, v in valid.items()
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[
            : k if query_id % 5 == 0 else 0
        ]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return neighbours


def search(vectors_df, k, **kwargs):
    return sorted(
        map(
            tuple,
            top_k(
                vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, **kwargs
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    "volumes",
    [{}, {"stripe_volume": 5_000, "query_volume": 2_000}],
    ids=["one_stripe", "grid"],
)
def test_integer_search_is_exact_with_ties_and_edge_cases(spark, volumes):
    rng = random.Random(7)
    rows = [
        (i, [rng.randint(-2, 2) for _ in range(19)] if i % 3 else [1] * 19)
        for i in range(-100, 600)
    ]
    rows += [
        (600, None),
        (605, [1, None]),
        (610, []),
        (615, [0] * 19),
        (620, [2, 2]),
        (None, [9] * 19),
        rows[0],
    ]
    rows += [(625, [2**40] * 19), (630, [2**40] * 19), (631, [2**40 + 1] * 19)]
    assert search(
        create_vectors_df(spark, rows, "long"), 7, **volumes
    ) == brute_force_knn(rows, 7)


def test_float_search_matches_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 1 + i % 4) for _ in range(16)]) for i in range(400)]
    rows += [(400, [math.nan] * 16), (401, [math.inf] * 16)]
    np.testing.assert_allclose(
        search(create_vectors_df(spark, rows, "double"), 5), brute_force_knn(rows, 5)
    )


def test_quantized_search_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = quantize(
        create_vectors_df(
            spark, [(0, [0.5, -0.01]), (1, [1.0, 0.25]), (2, [-math.inf, 0.0])], "float"
        ),
        64,
    )
    assert search(vectors_df, 20) == [(0, 1, 1, 32 * 64 - 16)]
    assert search(vectors_df.limit(0), 20) == []


def test_pruning_keeps_exactly_the_pairs_meeting_score_threshold():
    vectors = np.random.default_rng(9).integers(-9, 9, (64, 500))
    scores = vectors[:, :20].T @ vectors
    thresholds = np.sort(scores)[:, -5]
    blocked_vectors = vector_search._BlockedVectors(
        vectors[:, :20]
    ), vector_search._BlockedVectors(vectors)
    candidate_pairs = vector_search._prune_candidate_pairs(
        *blocked_vectors, slice(0, 500), thresholds.astype(float)
    )
    assert np.array_equal(candidate_pairs, np.nonzero(scores >= thresholds[:, None]))


def test_later_stripes_emit_only_candidates_that_improve_top_k(spark, monkeypatch):
    emitted_count = spark.sparkContext.accumulator(0)
    search_stripe = vector_search._search_stripe

    def search_stripe_spy(*args):
        result = search_stripe(*args)
        emitted_count.add(result.num_rows)
        return result

    monkeypatch.setattr(vector_search, "_search_stripe", search_stripe_spy)
    embedding_expr = "transform(sequence(1, 8), i -> if(id % 3 = 0, 50, xxhash64(id, i) % 99)) AS embedding"
    vectors_df = spark.range(6_400, numPartitions=4).selectExpr(
        "id AS vec_id", embedding_expr
    )
    assert (
        top_k(
            vectors_df.filter("vec_id < 50"), vectors_df, 5, stripe_volume=800
        ).count()
        == 250
    )
    assert emitted_count.value < 250 * 64 / 4
