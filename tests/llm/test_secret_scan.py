"""Tests for secret patterns on known examples and the CRF tagger on unseen ones. All credentials are fake."""

import itertools
import random
import string

import numpy as np
import pytest

from griya.llm import secret_scan
from griya.llm.crf import OUTSIDE, TAGS, Crf
from griya.llm.secret_scan import fit_scanner, find_pattern_spans
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import column

HEX = "0123456789abcdef01234567"


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("🏠 API_Key\" =  'Ab+/_.=-9' x", [("assign", 15, 24)]),
        (f"token={HEX}", [("assign", 6, 30), ("hex", 6, 30)]),
        ("passwd=short token=token: abcdefgh", []),
        (
            "secret\t= abcdefgh, \N{LATIN SMALL LETTER LONG S}ecret=abcdefgh, to\N{KELVIN SIGN}en=abcdefgh",
            [],
        ),
        (f"xAKIA{'Z' * 16}y AKIA{'Z' * 15} akia{'z' * 16}", [("access", 1, 21)]),
        (f"{HEX[1:]} {HEX.upper()} g{HEX}0", [("hex", 50, 75)]),
    ],
)
def test_patterns_match_expected_spans(text, spans):
    assert find_pattern_spans(text) == spans


def test_decode_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(19)
    offsets = np.array([0, 0, 1, 6, 12])
    for _ in range(30):
        crf = Crf(rng.normal(0, 3, (9, TAGS)), rng.normal(0, 1, (TAGS, TAGS)))
        features = rng.integers(0, 9, (2, offsets[-1]))
        emission_scores = crf.emissions[features].sum(axis=0)
        expected = []
        for start, end in itertools.pairwise(offsets):
            paths = np.array(
                [
                    (OUTSIDE, *tags, OUTSIDE)
                    for tags in itertools.product(range(TAGS), repeat=end - start)
                ]
            )
            path_scores = crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            path_scores += emission_scores[np.arange(start, end), paths[:, 1:-1]].sum(
                axis=1
            )
            expected += paths[path_scores.argmax(), 1:-1].tolist()
        assert crf.decode(features, offsets).tolist() == expected


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(20)
    sentences = [
        f"{generate_text(rng, 9).capitalize()}, {generate_text(rng, 5)}.\n{generate_text(rng, 9)}."
        for _ in range(300)
    ]
    return fit_scanner(
        create_corpus_df(spark, enumerate([*sentences, None, "", f"token={HEX}"]))
    )


def test_tagger_detects_secrets_missed_by_patterns(spark, scanner):
    rng = random.Random(21)
    secret_formats = [("ghp_", 36, "{}"), ("", 20, "Authorization: Bearer {}")]
    secret_formats += [("", 14, "my password is {}"), ("", 16, "PWD={}")]
    secrets, texts = [], []
    for prefix, length, template in secret_formats * 25:
        secrets.append(
            prefix
            + "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        )
        texts.append(
            f"{generate_text(rng, 30)} {template.format(secrets[-1])} {generate_text(rng, 30)}"
        )
    spans = column(
        scanner.scan(create_corpus_df(spark, enumerate(texts))), "spans", "doc_id"
    )
    detections = [
        [(span.kind, text[span.start : span.end]) for span in doc_spans]
        for text, doc_spans in zip(texts, spans)
    ]
    assert (
        np.mean(
            [
                doc_detections == [("tagged", secret)]
                for doc_detections, secret in zip(detections, secrets)
            ]
        )
        >= 0.95
    )


def test_decode_resolves_ties_to_outside_tag():
    zero_weight_crf = Crf(np.zeros((1, TAGS)), np.zeros((TAGS, TAGS)))
    assert (
        zero_weight_crf.decode(np.zeros((1, 4), int), np.array([0, 4])).tolist()
        == [OUTSIDE] * 4
    )


def test_tagger_trains_on_every_passage_in_large_sample(monkeypatch):
    passages = [f"passage {i}" for i in range(4_500)]
    seen_passages = []
    monkeypatch.setattr(
        secret_scan, "plant", lambda text, _: seen_passages.append(text) or (text, None)
    )
    secret_scan.fit_tagger(passages)
    assert seen_passages == [*passages, ""]


def test_benign_and_edge_case_texts_have_no_spans(spark, scanner):
    rng = random.Random(22)
    texts = [
        None,
        "",
        " ",
        "🏠",
        "=" * 3_000,
        *(generate_text(rng, 200, lang) for lang in ("aa", "bb", "cc")),
    ]
    texts.append("request 123e4567-e89b-12d3-a456-426614174000 from 10.0.0.1")
    texts.append("x = getHttpResponse2Json(utf8Decoder64, base64EncodedValue)")
    texts.append("The password is required since 2026-01-05.")
    rows = [*enumerate(texts), (None, "kalo"), (None, "kalo")]
    scanned_df = scanner.scan(create_corpus_df(spark, rows), keep=["doc_id", "spans"])
    assert [row.spans for row in scanned_df.collect()] == [[]] * len(rows)


def test_redaction_changes_only_secrets(spark, scanner):
    filler = generate_text(random.Random(23), 40_000)
    texts = [
        f'{filler} token = "{HEX}" kalo',
        f"AKIA{'Q7' * 8} mi {HEX}",
        "kalo  mi\n",
        None,
    ]
    docs_df = create_corpus_df(
        spark, ((i, text, -1) for i, text in enumerate(texts)), ", n_chars long"
    )
    redacted_df = scanner.redact(docs_df, length_column="n_chars")
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row[1:3] for row in redacted_df.orderBy("doc_id").collect()] == [
        (f'{filler} token = "[SECRET]" kalo', len(filler) + 24),
        ("[SECRET] mi [SECRET]", 20),
        ("kalo  mi\n", -1),
        (None, -1),
    ]
    assert scanner.scan(docs_df.limit(0)).collect() == []
