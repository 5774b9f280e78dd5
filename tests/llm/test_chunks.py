"""Tests that rows round-trip through Arrow unchanged and that their text is serialized only once."""

from griya.llm.chunks import CHUNK_BYTES, annotate_with_row_struct
from tests.llm.corpora import create_corpus_df, collect_sorted_rows
from tests.support import get_physical_plan


def test_annotate_preserves_rows_and_serializes_text_once(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "x" * 3 * CHUNK_BYTES),
        (4, "two words"),
        (4, "two words"),
    ]
    docs = create_corpus_df(spark, rows).coalesce(1)
    annotated = annotate_with_row_struct(
        docs, lambda texts: [list(map(len, texts.strings))], "size int"
    )
    assert collect_sorted_rows(annotated.select("row.*")) == collect_sorted_rows(docs)
    assert all(size == len(row.text or "") for row, size in annotated.collect())
    [arrow_node] = [
        line
        for line in get_physical_plan(annotated)
        .split("== Initial Plan ==")[0]
        .splitlines()
        if "MapInArrow" in line
    ]
    assert "text#" not in arrow_node
