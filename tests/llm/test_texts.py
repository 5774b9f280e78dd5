"""Tests for array-backed text buffers against plain Python string operations."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from griya.llm.chunks import CHUNK_BYTES, iter_chunks
from griya.llm.texts import TextBuffer, rolling_hashes

STRINGS = st.lists(
    st.text("ab \t\n\v\x1c\xa0é🏠\0", max_size=20), min_size=1, max_size=6
)


def factorize(values):
    codes = {}
    return [codes.setdefault(value, len(codes)) for value in values]


@given(STRINGS)
def test_words_split_on_ascii_whitespace_only(strings):
    buffer = TextBuffer(strings)
    words = buffer.words()
    actual = [
        (text_idx, buffer.joined[start:end])
        for text_idx, start, end in zip(words.text_no, words.starts, words.ends)
    ]
    assert actual == [
        (text_idx, word.decode())
        for text_idx, string in enumerate(strings)
        for word in string.encode().split()
    ]


@given(STRINGS, st.integers(1, 7))
def test_rolling_hashes_match_iff_ngrams_are_equal(strings, length):
    buffer = TextBuffer(strings)
    tokens = buffer.joined.encode().split()
    hashes = rolling_hashes(buffer.words().hashes(buffer.codes), length)
    assert factorize(hashes) == factorize(
        tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)
    )


def test_invalid_utf8_is_decoded_with_replacement_characters():
    chunk = pa.record_batch({"text": pa.array([b"a\xffb", None]).view(pa.string())})
    assert TextBuffer.of(chunk).strings == ["a\N{REPLACEMENT CHARACTER}b", ""]


def test_chunking_emits_each_row_once_without_splitting():
    lengths = [10, CHUNK_BYTES * 3, 0, *[CHUNK_BYTES // 3] * 7]
    chunks = list(
        iter_chunks(
            [pa.record_batch({"text": [None, *("x" * length for length in lengths)]})]
        )
    )
    assert len(chunks) > 3
    assert [len(text) for chunk in chunks for text in TextBuffer.of(chunk).strings] == [
        0,
        *lengths,
    ]
    assert np.all([chunk.num_rows for chunk in chunks])
