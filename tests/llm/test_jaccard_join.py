"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from griya.llm import jaccard_join
from griya.llm.count_tree import CountTree, build_count_vectors, meets_jaccard_threshold
from griya.llm.jaccard_join import jaccard_components, signatures
from griya.operators.components import connected_components
from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    words,
)
from tests.support import create_df


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_jaccard_join(rows, shingle_length, threshold_percent):
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_length])
            for i in range(max(1, len(tokens) - shingle_length + 1))
        } - {()}

    shingle_sets = [
        (doc_id, build_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    neighbors = [
        [
            other_id
            for j, (other_id, b) in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for i, (_, a) in enumerate(shingle_sets)
    ]
    labels = reference_connected_components(
        dict(shingle_sets),
        [
            (doc_id, other_id)
            for (doc_id, _), neighbor_ids in zip(shingle_sets, neighbors)
            for other_id in neighbor_ids
        ],
    )
    return sorted(
        (
            (doc_id, len(a), labels[doc_id], len(neighbor_ids))
            for (doc_id, a), neighbor_ids in zip(shingle_sets, neighbors)
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t",
        "a",
        "A",
        "a b",
        "a\nB",
        "b a",
        "É x",
        "é x",
        "a a a",
        "a a a a a a",
        "a\xa0b",
    ]
    for num_words, num_variants in [(12, 6), (21, 8), (30, 8), (60, 10), (150, 90)]:
        base_words = words(rng, num_words)
        for _ in range(num_variants):
            edited_words = base_words.copy()
            edited_words[rng.choice([0, -1, rng.randrange(num_words)])] = generate_text(
                rng, rng.randint(0, 1)
            )
            texts.append(" ".join(edited_words))
            base_words = rng.choice([base_words, base_words, edited_words])
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        f"{long_text} more",
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    docs = list(zip(rng.sample(range(-(10**15), 10**15), len(texts)), texts))
    return [*docs, docs[3], docs[20], (None, "a")]


@pytest.mark.parametrize(
    ("length", "percent", "page_volume"), [(3, 90, 6_000), (5, 80, 1 << 19)]
)
def test_join_matches_brute_force(spark, rows, length, percent, page_volume):
    components_df = jaccard_components(
        create_corpus_df(spark, rows), length, percent, page_volume=page_volume
    )
    assert collect_sorted_rows(components_df) == brute_force_jaccard_join(
        rows, length, percent
    )


def test_links_large_near_duplicate_cluster_without_pairwise_search(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a tile was searched")

    monkeypatch.setattr(jaccard_join, "similar_pairs", fail_if_called)
    text = generate_text(random.Random(2), 60)
    components_df = jaccard_components(
        create_corpus_df(spark, ((i, f"{text} {i // 2}") for i in range(600))),
        3,
        90,
        page_volume=6_000,
    )
    assert sorted(map(tuple, components_df.collect())) == [
        (i, 59, 0, 599) for i in range(600)
    ]


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_shared_footer_alone_does_not_create_candidate_pairs(
    spark, monkeypatch, length, percent
):
    rng = random.Random(4)
    footer = generate_text(rng, 140, "bb")
    rows = [(i, f"{generate_text(rng, 60)} {footer}") for i in range(400)]
    rows += [
        (1_000 + i, f"{generate_text(rng, 1)} {text}") for i, text in rows[:30]
    ] + [(-1, footer), (-2, f"so {footer}")]
    cell_sizes = []
    original_with_pages = jaccard_join._with_pages

    def record_cell_sizes(cells_df, *args):
        cell_sizes.extend(
            row["count"] for row in cells_df.groupBy("cell").count().collect()
        )
        return original_with_pages(cells_df, *args)

    monkeypatch.setattr(jaccard_join, "_with_pages", record_cell_sizes)
    components_df = jaccard_components(
        create_corpus_df(spark, rows), length, percent, page_volume=20_000
    )
    assert collect_sorted_rows(components_df) == brute_force_jaccard_join(
        rows, length, percent
    )
    assert cell_sizes == [2] * 31


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_sets_exactly_at_the_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in rng.integers(1, 400, 1_500).tolist():
        elements = rng.integers(-(2**63), 2**63 - 1, union_size)
        symmetric_diff_size = union_size - -(-union_size * percent // 100)
        num_right_only = int(
            rng.choice([0, symmetric_diff_size, rng.integers(symmetric_diff_size + 1)])
        )
        left = elements[: union_size - num_right_only]
        right = elements[symmetric_diff_size - num_right_only :]
        assert set(signatures(left, percent)) & set(signatures(right, percent))


def test_count_tree_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(0)
    points = build_count_vectors(
        [rng.integers(0, 2**40, size) for size in rng.integers(20, 40, 700)], groups=8
    )
    overlap_bound = np.minimum(points[:50, None], points).sum(axis=2)
    expected = np.argwhere(
        meets_jaccard_threshold(
            overlap_bound, points[:50].sum(axis=1)[:, None] + points.sum(axis=1), 80
        )
    )
    assert sorted(zip(*CountTree(points).search(points[:50], 80))) == list(
        map(tuple, expected)
    )
    assert 50 < len(expected) < overlap_bound.size / 20


def test_connected_components_converge_with_small_edge_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 100)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[41], leaf) for leaf in nodes[42:])]
    rng.shuffle(edges)
    components_df = connected_components(
        create_df(spark, edges, "a long, b long"), edges_in_memory=10
    )
    assert dict(components_df.collect()) == reference_connected_components(nodes, edges)


def test_empty_corpus_has_no_components(spark):
    assert jaccard_components(create_corpus_df(spark, [])).collect() == []
