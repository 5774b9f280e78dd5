"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import re

import pandas as pd
import pytest

from griya.llm import queries, queries_sql
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def documents(small_dir):
    return pd.read_parquet(f"{small_dir}/documents.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.url_verdicts, queries_sql.LISTED_URL_RULES),
    ],
    ids=[
        "near_duplicate_groups",
        "nearest_vectors",
        "repeated_passages",
        "url_verdicts",
    ],
)
def test_query_matches_reference_sql(spark, tiny_dir, query, statement):
    expected = connect_duckdb(tiny_dir).sql(statement).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, tiny_dir).select(*expected.column_names), expected)


def test_detects_languages_in_held_out_documents(spark, small_dir, documents):
    predictions = (
        queries.document_languages(spark, small_dir).toPandas().merge(documents)
    )
    assert len(predictions) == len(documents)
    assert 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.rejected.mean() < 0.01


def test_detects_toxicity_in_held_out_documents(spark, small_dir):
    scored = queries.toxicity_scores(spark, small_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert scored.score.between(0, 1).all()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.5
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_flags_documents_containing_benchmark_items(spark, small_dir, documents):
    items = pd.read_parquet(f"{small_dir}/benchmark.parquet").text
    flagged = queries.benchmark_leaks(spark, small_dir).toPandas().merge(documents)
    contains_item = flagged.text.map(lambda text: any(item in text for item in items))
    assert contains_item.any() and flagged.contaminated[contains_item].all()
    assert flagged.contaminated[~contains_item].mean() < 0.01


def test_detects_licenses_only_in_documents_that_mention_one(
    spark, small_dir, documents
):
    scanned = queries.document_licenses(spark, small_dir).toPandas().merge(documents)
    assert (scanned.licenses != "").equals(
        scanned.text.str.contains("license|rights reserved", case=False)
    )


def reference_secret_spans(text):
    patterns = [
        (
            "assign",
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (kind, match)
        for kind, regex, min_length in patterns
        for match in re.finditer(regex, text)
        if len(match[1]) >= min_length
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


def test_secret_digest_covers_pattern_spans(spark, small_dir, documents):
    scanned = queries.secret_spans(spark, small_dir).toPandas().merge(documents)
    assert scanned.n_hex.tolist() == scanned.text.str.count("[0-9a-f]{24,}").tolist()
    for row in scanned.itertuples():
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("tagged")
        ]
        assert pattern_spans == reference_secret_spans(row.text)
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )


def test_assignment_span_starts_at_key(spark, tmp_path):
    # The credential is a fake test value.
    texts = ['🏠 Token = "0123456789abcdef01234567"', None]
    pd.DataFrame({"doc_id": [1, 2], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    digests = [
        hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:35,hex:11:35", b"")
    ]
    scanned = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row[1:5] for row in scanned] == [
        (1, 0, 1, digests[0]),
        (0, 0, 0, digests[1]),
    ]


def test_source_mix_preserves_corpus_size(spark, small_dir):
    plan = queries.source_mix(spark, small_dir).toPandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        plan["size"].sum()
    )
    assert plan.taken.sum() == pytest.approx(plan["size"].sum(), rel=0.05)
    assert (plan.taken <= 3 * plan["size"]).all()
