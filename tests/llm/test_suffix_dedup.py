"""Tests for the column-wise BWT against a naive suffix sort and byte deduplication against exact window counts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from griya.llm import collection_bwt, queries, suffix_dedup
from griya.llm.suffix_dedup import remove_repeated_bytes
from griya.llm.tapes import FileTape, MemoryTape
from tests.llm.corpora import create_corpus_df, generate_text, collect_sorted_rows

SHORT_BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=14).map(bytes)


def reference_suffix_dedup(rows, window):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[i : i + window]
        for _, text in encoded
        for i in range(len(text) - window + 1)
    )
    for doc_id, text in encoded:
        keep_mask = bytearray(b"\1" * len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                keep_mask[i : i + window] = bytes(window)
        spans = [match.span() for match in re.finditer(b"\0+", keep_mask)]
        yield doc_id, bytes(compress(text, keep_mask)), len(text), keep_mask.count(
            0
        ), spans


def to_padded_matrix(strings):
    width = max(map(len, strings), default=0)
    padded = np.array(
        [list(string.ljust(width)) for string in strings], np.int64
    ).reshape(len(strings), width)
    return padded, np.array([len(string) for string in strings], np.int64)


def run_suffix_dedup(spark, rows, window, **options):
    result = remove_repeated_bytes(
        create_corpus_df(spark, rows), window, **options
    ).collect()
    return sorted(
        (
            (row[0], bytes(row.kept), *row[2:4], list(map(tuple, row.removed)))
            for row in result
        ),
        key=repr,
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(SHORT_BYTE_STRINGS, max_size=7),
    st.sampled_from([1, 3, 300]),
    st.sampled_from([1, 4, 1000]),
)
def test_bwt_matches_naive_suffix_sort(strings, max_lcp, block_size):
    bwt = collection_bwt.transform(
        *to_padded_matrix(strings), max_lcp, MemoryTape(), block_size
    )
    suffixes = sorted(
        (s[i:], -len(s), string_idx, i)
        for string_idx, s in enumerate(strings)
        for i in range(len(s) + 1)
    )
    suffix_ranks = bwt.rows_of_suffixes(15)
    assert [suffix_ranks[string_idx, i] for *_, string_idx, i in suffixes] == list(
        range(len(bwt.before))
    )
    for rank, (suffix, _, string_idx, i) in enumerate(suffixes):
        assert i == 0 or bwt.before[rank] == strings[string_idx][i - 1]
        assert bwt.shared[rank] == (
            rank
            and min(max_lcp, len(os.path.commonprefix([suffix, suffixes[rank - 1][0]])))
        )


def test_bwt_pass_sorts_only_entries_with_symbols_in_current_column(monkeypatch):
    strings = np.arange(2_000).reshape(20, 100)
    search_sizes = []
    original_searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda keys, values: search_sizes.append(len(keys))
        or original_searchsorted(keys, values),
    )
    bwt = collection_bwt.transform(strings + 1, np.full(20, 100), 5, MemoryTape())
    assert bwt.rows_of_suffixes(100).tolist() == (strings + 20).tolist()
    assert max(search_sizes) == 20


def test_file_tape_matches_memory_tape_and_cleans_up(tmp_path):
    strings = [
        generate_text(random.Random(seed % 9), 20).encode() for seed in range(12)
    ]
    in_memory = collection_bwt.transform(*to_padded_matrix(strings), 50, MemoryTape())
    on_disk = collection_bwt.transform(
        *to_padded_matrix(strings), 50, FileTape(tmp_path.as_uri()), block=100
    )
    assert all(
        (actual == expected).all()
        for actual, expected in zip(vars(on_disk).values(), vars(in_memory).values())
    )
    assert not list(tmp_path.iterdir())


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(SHORT_BYTE_STRINGS, min_size=1, max_size=4),
    st.integers(1, 10),
    st.integers(0, 5),
)
def test_segments_cover_each_window_once_and_detect_all_duplicates(
    texts, seed_length, extra_length
):
    window = seed_length + extra_length
    anchor_by_window = {}
    anchor_counts = Counter()
    covered_windows = []
    for text_idx, start, end, anchor, count in zip(
        *suffix_dedup._split_into_segments(texts, window, seed_length)
    ):
        anchor_counts[anchor] += count
        for i in range(start, end - window + 1):
            covered_windows.append((text_idx, i))
            assert (
                anchor_by_window.setdefault(texts[text_idx][i : i + window], anchor)
                == anchor
            )
    assert covered_windows == [
        (text_idx, i)
        for text_idx, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]
    window_counts = Counter(
        texts[text_idx][i : i + window] for text_idx, i in covered_windows
    )
    assert all(
        anchor_counts[anchor_by_window[substring]] > 1
        for substring, count in window_counts.items()
        if count > 1
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    passages = [generate_text(rng, 200)[:size] for size in (199, 200, 201, 700)]
    footer = generate_text(rng, 50)
    repeated_text = generate_text(rng, 40, "cc")
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "=" * 200,
        "-" * 201,
        "tick tock " * 3_000,
        f"{repeated_text}ж {repeated_text}з",
        long_text,
        long_text[9:2_000],
    ]
    texts += [
        f"{delimiter}{passages[i % 4]}{delimiter}"
        for i, delimiter in enumerate("ABCDEFGHIJKLMNOPQRST")
    ]
    texts += [
        f"{generate_text(rng, 40)} {footer} {generate_text(rng, 30)}" for _ in range(40)
    ]
    texts += [long_text[5_000:5_150], long_text[5_150:5_300], generate_text(rng, 60)]
    docs = list(enumerate(texts, start=-3))
    return [
        *docs,
        docs[-1],
        (None, footer),
        (None, generate_text(rng, 60)),
        (5, generate_text(rng, 60)),
    ]


@pytest.mark.parametrize(
    ("window", "tuning"),
    [
        (200, {}),
        (200, {"crowd": 3, "collection_bytes": 30_000}),
        (9, {"in_memory": True, "collection_bytes": 50_000}),
    ],
    ids=["usual", "crowded", "short_windows"],
)
def test_deduplication_matches_reference(spark, rows, window, tuning):
    assert run_suffix_dedup(spark, rows, window, **tuning) == sorted(
        reference_suffix_dedup(rows, window), key=repr
    )


@pytest.mark.parametrize(
    "few",
    [[], [(1, "too short"), (2, "too short"), (3, None)]],
    ids=["empty", "no_windows"],
)
def test_corpus_without_windows_is_unchanged(spark, few):
    assert run_suffix_dedup(spark, few, 200) == list(reference_suffix_dedup(few, 200))


def test_query_matches_reference_on_sample_documents(spark, tiny_dir):
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    reference_rows = reference_suffix_dedup(zip(documents.doc_id, documents.text), 200)
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, deduplicated, size, num_removed, spans in reference_rows
    ]
    assert collect_sorted_rows(
        queries.repeated_byte_strings(spark, tiny_dir)
    ) == sorted(expected, key=repr)
    assert any(row[2] for row in expected)
