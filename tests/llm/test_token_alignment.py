"""Test token alignment against a reference that encodes full texts and aligns them byte by byte."""

import base64
import hashlib
import os
import random
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from griya.llm import queries
from griya.llm.shared_cuts import TokenizedBatch, find_group_bounds
from griya.llm.token_alignment import align, parse_groups
from griya.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, Encoder, read_tokenizer
from tests.llm.corpora import create_corpus_df, generate_text, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\xa0\u3000\u2003\x85\x1c\x00é中😀.1",
    " ",
    "  ",
    "word",
    "'s",
    "<|endoftext|>",
    "<s>",
    "\ufeff",
]


class ReferenceTokenAligner:
    """Run both tokenizer libraries on full texts. Tokenizer A's token bytes come from its vocabulary's rank file."""

    def __init__(self):
        tokenizer_dir = Path(os.environ[TOKENIZER_DIR_ENV_VAR])
        self.a = tokenizers.Tokenizer.from_file(
            str(tokenizer_dir / queries.TOKENIZER_FILES[0])
        )
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(
            model_file=str(tokenizer_dir / queries.TOKENIZER_FILES[1])
        )
        ranks = map(
            bytes.split,
            (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes().splitlines(),
        )
        self.a_bytes = {
            int(rank): base64.b64decode(token_b64) for token_b64, rank in ranks
        }

    def b_bytes(self, token_id):
        piece = self.b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if piece.startswith("<0x")
            else piece.replace("▁", " ").encode()
        )

    def tokens(self, text):
        a = [
            (i, self.a_bytes[i])
            for i in self.a.encode(f" {text}", add_special_tokens=False).ids
        ]
        b = [(i, self.b_bytes(i)) for i in self.b.encode(text or "")]
        is_lossless = text and all(
            b"".join(piece for _, piece in tokens) == f" {text}".encode()
            for tokens in (a, b)
        )
        return (a, b) if is_lossless else ([], [])

    def align(self, rows):
        doc_alignments = []
        for doc_id, text in rows:
            a, b = self.tokens(text)
            byte_to_token = (
                [index for index, (_, piece) in enumerate(tokens) for _ in piece]
                for tokens in (a, b)
            )
            links = [(a[i][0], b[j][0]) for i, j in set(zip(*byte_to_token))]
            ends = [
                list(accumulate(len(piece) for _, piece in tokens)) for tokens in (a, b)
            ]
            shared_ends = set(ends[0]) & set(ends[1])
            serialized = (
                "".join(f"{i}{',;'[end in shared_ends]}" for (i, _), end in zip(*side))
                for side in zip((a, b), ends)
            )
            groups = ";".join(
                map("|".join, zip(*(side.split(";")[:-1] for side in serialized)))
            )
            doc_alignments.append(
                ((doc_id, len(a), len(b), len(shared_ends), len(links), groups), links)
            )
        counts = Counter(link for _, links in doc_alignments for link in links)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        return counts, [
            (
                *row,
                sum(counts[link] == max_counts[link[1]] for link in links),
                sum(counts[link] for link in links),
            )
            for row, links in doc_alignments
        ]


@pytest.fixture(scope="module")
def plain():
    return ReferenceTokenAligner()


@pytest.fixture(scope="module")
def pair():
    return [read_tokenizer(name) for name in queries.TOKENIZER_FILES]


@pytest.fixture(scope="module")
def encoders(pair):
    full_text_pair = [replace(tokenizer, word_by_word=False) for tokenizer in pair]
    return (
        Encoder(*pair),
        Encoder(*pair, remembered_bytes=200),
        Encoder(*full_text_pair),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "▁"]), max_size=9).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, encoders, texts):
    expected = [
        [[i for i, _ in tokens] for tokens in plain.tokens(text)] for text in texts
    ]
    for encoder in encoders:
        encoded = encoder.encode([text.encode() for text in texts])
        assert [
            [ids.tolist() for ids in encodings] for encodings in zip(*encoded)
        ] == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from(["a", "b", "a", "b", "ab"]), max_size=70))
def test_group_bounds_match_shared_token_boundaries(boundaries):
    boundaries = ["ab", *boundaries, "ab"]
    side_offsets = [
        np.flatnonzero([side in boundary for boundary in boundaries]) for side in "ab"
    ]
    bounds = find_group_bounds(
        *(
            TokenizedBatch(offsets[1:], offsets, np.array([0, 0, len(offsets) - 1]))
            for offsets in side_offsets
        )
    )
    expected = [
        offset for offset, boundary in enumerate(boundaries) if boundary == "ab"
    ]
    assert [
        offsets[starts].tolist() for offsets, starts in zip(side_offsets, bounds)
    ] == [expected, expected]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "a" * 30_001,
        " " * 5_000,
        generate_text(rng, 80_000),
        "see <|endoftext|> and </s> <0x41>",
    ]
    texts += [generate_text(rng, 30, lang) for lang in ("aa", "bb", "cc") * 5]
    texts += ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(30)]
    return [*enumerate(texts), (9, texts[9]), (9, "another text"), (None, "no id")]


@pytest.fixture(scope="module")
def alignment(spark, rows, pair):
    return align(create_corpus_df(spark, rows), *pair)


def test_alignment_matches_reference_with_and_without_broadcast(alignment, plain, rows):
    counts, expected = plain.align(rows)
    assert {row[:2]: row.links for row in alignment.pair_counts.collect()} == counts
    assert collect_sorted_rows(alignment.per_document()) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        alignment.per_document(broadcast_pairs=len(counts) - 1)
    ) == sorted(expected, key=repr)


def test_both_sides_of_group_decode_to_same_bytes(alignment, plain, rows):
    parsed_df = (
        alignment.per_document()
        .where("doc_id IN (0, 10, 30)")
        .selectExpr("doc_id", parse_groups("groups"))
    )
    for doc_id, groups in parsed_df.collect():
        group_bytes = [
            b"".join(plain.a_bytes[i] for i in group.a_ids) for group in groups
        ]
        assert group_bytes == [
            b"".join(map(plain.b_bytes, group.b_ids)) for group in groups
        ]
        assert b"".join(group_bytes).decode()[1:] == (rows[doc_id][1] or "")


@pytest.mark.parametrize("few", [[], [(1, None), (2, "")]], ids=["empty", "no_tokens"])
def test_handles_corpus_without_tokens(spark, pair, few):
    assert collect_sorted_rows(
        align(create_corpus_df(spark, few), *pair).per_document()
    ) == [(i, 0, 0, 0, 0, "", 0, 0) for i, _ in few]


def test_rejects_vocabulary_not_decodable_to_bytes():
    with pytest.raises(ValueError, match="plain bytes"):
        read_tokenizer("word_bpe_49k.json")


def test_query_matches_reference_on_sample_documents(spark, tiny_dir, plain):
    documents = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    _, aligned = plain.align(zip(documents.doc_id, documents.text))
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in aligned
    ]
    assert collect_sorted_rows(queries.tokenizer_alignment(spark, tiny_dir)) == sorted(
        expected, key=repr
    )
