"""Tests for the effect of each corpus pipeline stage. The documents, and the credential in one, are synthetic."""

import random

import corpus_pipeline
from griya.sources.scratch import store
from tests.llm.corpora import create_corpus_df, generate_text
from tests.support import create_df

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    create_corpus_df(spark, document_rows, EXTRA_COLUMNS_DDL).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_drops_or_modifies_only_targeted_documents(spark, tmp_path):
    rng = random.Random(25)
    languages = enumerate(["aa", "bb"] * 30)
    clean_rows = [
        (i, generate_text(rng, 120, lang), lang, rng.choice(["x", "y", None]), None)
        for i, lang in languages
    ]
    benchmark_text = generate_text(rng, 20)
    text_with_secret = (
        f"{generate_text(rng, 50)} password = Zq81mmTw4 {generate_text(rng, 50)}"
    )
    edge_cases = {
        100: None,
        101: "123 456",
        102: clean_rows[0][1],
        103: f"{clean_rows[2][1]} kalo",
        104: f"{generate_text(rng, 50)} {benchmark_text}",
        105: text_with_secret,
        106: generate_text(rng, 30_000),
        None: generate_text(rng, 50),
    }
    rows = [
        *clean_rows,
        clean_rows[4],
        *((i, text, None, "x", 0) for i, text in edge_cases.items()),
    ]
    write_tables(spark, tmp_path, rows, [(1, benchmark_text)])

    input_docs = docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    rows_by_stage = [input_docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = store(stage(spark, docs, str(tmp_path)))
        rows_by_stage.append(docs.collect())

    ids = [{row.doc_id for row in rows} for rows in rows_by_stage]
    assert [before - after for before, after in zip(ids, ids[1:5])] == [
        {100, 101},
        {102, 103, None},
        {104},
        set(),
    ]
    assert len(rows_by_stage[2]) == len(ids[2])
    [redacted] = set(rows_by_stage[4]) - set(rows_by_stage[3])
    assert (redacted.text, redacted.n_chars) == (
        text_with_secret.replace("Zq81mmTw4", "[SECRET]"),
        len(text_with_secret) - 1,
    )
    assert {(row.doc_id, row.text) for row in rows_by_stage[5]} < {
        (row.doc_id, row.text) for row in rows_by_stage[4]
    }
    assert max(row.copy_no for row in rows_by_stage[5]) == 3


def test_handles_null_languages_and_keeps_longest_text_per_id(spark, tmp_path):
    rng = random.Random(26)
    texts = {i: generate_text(rng, 40) for i in range(12)}
    rows = [*texts.items(), (3, generate_text(rng, 9)), (20, None), (21, "12")]
    write_tables(spark, tmp_path, [(*row, None, "x", 0) for row in rows], [])
    assert sorted(
        row[:2] for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == list(texts.items())


def test_empty_input_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
