"""Tests for source mix targets on worked examples and for systematic sampling guarantees."""

import math
import random
from collections import Counter

import pytest

from griya.llm.mixing import assign_cyclic_weights, apply_mix_plan, measure, plan_mix
from tests.llm.corpora import create_corpus_df, collect_sorted_rows
from tests.support import create_df


def create_weights_df(spark, weights):
    return create_df(spark, weights.items(), "source string, weight double")


def test_redistributes_excess_from_capped_sources(spark):
    # Weights 1, 2, 3, 1 split 1,000 words into 143, 286, 429 and 143. "é" is capped at 30, which pushes
    # "a" over its cap of 300, so the other two sources split the remaining 670.
    source_sizes = {"Z": 690, "a": 100, "é": 10, None: 200}
    rows = [
        (i, "w\t" * 10, source)
        for i, source in enumerate(
            s for s, n in source_sizes.items() for _ in range(n // 10)
        )
    ]
    sizes_df = measure(
        create_corpus_df(
            spark,
            [*rows, (-1, None, "a"), (-2, " ", None), (None, "w", "a")],
            ", source string",
        )
    )
    plan = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1, 2, 3])).collect()
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert {row.source: row.target for row in plan} == pytest.approx(
        {"Z": 335, "a": 300, "é": 30, None: 335}
    )
    assert len(plan) == len(rows) + 2
    assert {row.copies for row in plan if row.source in ("a", "é") and row.size} == {3}
    assert [row.copies for row in plan if row.doc_id < 0] == [0, 0]


def test_copies_round_sampling_rate_and_totals_are_within_one_document_of_target(spark):
    rng = random.Random(6)
    rows = [
        (i, "w " * int(rng.paretovariate(1.5) * 5), rng.choice("aaabcde"))
        for i in range(3_000)
    ]
    rows += [(-1, "w " * 20_000, "b"), rows[0]]
    docs_df = create_corpus_df(spark, rows, ", source string")
    weights_df = create_weights_df(
        spark, {"a": 1.0, "b": 6.0, "c": 2.5, "d": None, "absent": 9.0}
    )
    plan_df = plan_mix(measure(docs_df), weights_df, share=0.9)
    plan_pdf = plan_df.toPandas()
    assert len(plan_pdf) == len(rows)
    for _, source_plan in plan_pdf.groupby("source"):
        rate = source_plan.target.iloc[0] / source_plan["size"].sum()
        assert set(source_plan.copies) <= {math.floor(rate), math.ceil(rate)}
        assert abs(source_plan.copies.sum() - rate * len(source_plan)) < 1.001
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max()
        )
    assert plan_pdf.groupby("source").target.first().sum() == pytest.approx(
        0.9 * plan_pdf["size"].sum()
    )
    assert plan_pdf.query("source in ('d', 'e')").taken.sum() == 0
    assert collect_sorted_rows(
        plan_mix(measure(docs_df.repartition(7)), weights_df, share=0.9)
    ) == collect_sorted_rows(plan_df)

    sampled_rows = (
        apply_mix_plan(docs_df, plan_df).select("doc_id", "copy_no", "copies").collect()
    )
    assert Counter(row.doc_id for row in sampled_rows) == +Counter(
        plan_pdf.groupby("doc_id").copies.sum().to_dict()
    )
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert {row.copies for row in sampled_rows} == {"clutter"}


def test_plan_matches_sequential_systematic_sampling(spark):
    rng, scale = random.Random(7), 1 << 24
    rows = [
        (i, "w " * rng.randrange(9), rng.choice(["a", "a", "b", None]))
        for i in range(1_500)
    ]
    sizes_df = measure(create_corpus_df(spark, rows, ", source string"))
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1, 2, 3]), seed=5)
    hash_exprs = (
        "xxhash64(5, doc_id) AS lot",
        f"pmod(xxhash64(5, coalesce('0' || source, '1')), {scale}) AS offset",
    )
    hashed_rows = sizes_df.selectExpr("*", *hash_exprs).collect()
    expected = {}
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        source_rows = sorted(
            (row for row in hashed_rows if row.source == source),
            key=lambda row: (row.size, row.lot),
        )
        rate = (
            sum(row.size for row in hashed_rows)
            * weight
            / 6
            / sum(row.size for row in source_rows)
        )
        remainder = source_rows[0].offset
        for row in source_rows:
            expected[row.doc_id], remainder = divmod(
                remainder + round(rate * scale) * (row.size > 0), scale
            )
    assert {row.doc_id: row.copies for row in plan_df.collect()} == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, "", None)]], ids=["empty", "no_words"]
)
def test_corpus_without_words_yields_empty_mix(spark, rows):
    sizes_df = measure(create_corpus_df(spark, rows, ", source string"))
    plan_df = plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1, 2, 3]))
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0.0, 0)] * len(
        rows
    )
