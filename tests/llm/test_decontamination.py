"""Tests for greedy string tiling and benchmark leak detection against brute-force references."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from griya.llm.decontamination import find_leaks, flag_contaminated
from griya.llm.tiling import greedy_string_tiling
from tests.llm.corpora import (
    repartition_with_extra_columns,
    create_corpus_df,
    generate_text,
    collect_sorted_rows,
    words,
)
from tests.support import create_df

TOKENS = st.lists(st.sampled_from([1, 1, 2, -(2**63)]), max_size=45)


def reference_greedy_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []
    while True:
        longest_match = (0, 0, min_length - 1)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = next(
                    i
                    for i, (a, b) in enumerate(
                        zip([*pattern[p:], "p"], [*text[t:], "t"])
                    )
                    if a != b
                )
                longest_match = (
                    (p, t, length) if length > longest_match[2] else longest_match
                )
        p, t, length = longest_match
        if length < min_length:
            return tiles
        pattern[p : p + length], text[t : t + length] = ["p"] * length, ["t"] * length
        tiles.append(longest_match)


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_tiling_marks_longest_match_first(pattern, text, min_length):
    assert greedy_string_tiling(pattern, text, min_length) == reference_greedy_tiles(
        pattern, text, min_length
    )


def compute_coverage(item, text):
    pattern, tokens = (
        [hash(word) for word in string.split()] for string in (item, text)
    )
    return sum(tile.length for tile in greedy_string_tiling(pattern, tokens, 4)) / len(
        pattern
    )


def create_benchmark_df(spark, items):
    return repartition_with_extra_columns(
        create_df(spark, items, "item_id long, text string")
    )


def test_find_leaks_matches_brute_force_tiling(spark):
    rng = random.Random(4)
    shared_prefix = generate_text(rng, 7)
    items = [
        (i, f"{shared_prefix} {generate_text(rng, rng.randint(3, 30))}")
        for i in range(25)
    ]
    rows = []
    for doc_id in range(120):
        item_words = rng.choice(items)[1].split()
        fragments = [
            item_words[start : start + rng.randint(2, 12)]
            for start in rng.choices(range(len(item_words)), k=4)
        ]
        padded = [
            word
            for fragment in fragments
            for word in fragment + words(rng, rng.randint(0, 2))
        ]
        rows.append((doc_id, " ".join([shared_prefix, *padded])))
    coverages = [
        (doc_id, item_id, compute_coverage(item, text))
        for doc_id, text in rows
        for item_id, item in items
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    ).drop("tiles")
    assert collect_sorted_rows(leaks_df) == sorted(
        (leak for leak in coverages if leak[2] >= 0.5), key=repr
    )


def test_flags_injected_leaks_without_false_positives_on_edge_cases(spark):
    rng = random.Random(5)
    a, b, c, d = (generate_text(rng, 8) for _ in range(4))
    item = f"{a} {b}. {c} {d}?"
    null_id_item = generate_text(rng, 10)
    items = [
        (7, item),
        (7, item),
        (9, item),
        (None, null_id_item),
        (10, None),
        (11, ""),
        (12, "too short"),
    ]
    reordered = f"🏠 {d.upper()}, {generate_text(rng, 5, 'bb')} {b}\n{a} - {c}"
    rows = [
        (1, reordered),
        (2, f"{generate_text(rng, 40_000, 'bb')} {item}"),
        (3, f"{a} {b}"),
        (3, f"{a} {b}"),
        (4, null_id_item),
    ]
    rows += [(5, f"{a} {a} {a}"), (6, None), (7, ""), (8, "too short"), (None, item)]
    flagged = (
        flag_contaminated(
            create_corpus_df(spark, rows), create_benchmark_df(spark, items)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:5] for row in flagged] == [
        (1, True, 2, 1.0, 7),
        (2, True, 2, 1.0, 7),
        *[(3, True, 2, 0.5, 7)] * 2,
        (4, True, 1, 1.0, None),
        *((doc_id, False, 0, 0.0, None) for doc_id in (5, 6, 7, 8)),
    ]
    assert [
        re.sub(r"\W+", " ", reordered[tile.start : tile.end].lower())
        for tile in flagged[0].tiles
    ] == [d, b, a, c]


@pytest.mark.parametrize("step", [1, -1], ids=["forwards", "backwards"])
def test_texts_with_duplicate_ids_are_tiled_independently(spark, step):
    rng = random.Random(6)
    a, b, c, other = (generate_text(rng, 8) for _ in range(4))
    rows = [(1, f"{a} {b}"), (1, f"{c} {a} {b}"), (1, other), (2, a), (2, b), (2, c)]
    leaks_df = find_leaks(
        create_corpus_df(spark, rows[::step]),
        create_benchmark_df(spark, [(7, f"{a} {b} {c}"), (8, other)]),
    )
    assert collect_sorted_rows(leaks_df.drop("tiles")) == [(1, 7, 1.0), (1, 8, 1.0)]


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b c d")]), ([(1, "a b c d")], [])],
    ids=["docs", "benchmark"],
)
def test_empty_corpus_or_benchmark_yields_no_leaks(spark, rows, items):
    flagged = flag_contaminated(
        create_corpus_df(spark, rows), create_benchmark_df(spark, items)
    ).collect()
    assert [row.contaminated for row in flagged] == [False] * len(rows)
