"""Tests for passage deduplication against a brute-force reference and the count-min sketch against exact counts."""

import random

import pytest

from griya.llm import count_min
from griya.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import create_corpus_df, generate_text, collect_sorted_rows


def reference_substring_dedup(rows, window_size):
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        tokens, removed_positions = (text or "").encode().split(), set()
        for start in range(len(tokens) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(tokens[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        deduplicated = b" ".join(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )
        results.append(
            (doc_id, deduplicated.decode(), len(tokens), len(removed_positions))
        )
    return sorted(results, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    passages = [generate_text(rng, size) for size in (49, 50, 51, 200)]
    boilerplate = generate_text(rng, 60)
    repeated_text = generate_text(rng, 70)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        "the " * 400,
        "the\t" * 50,
        f"{repeated_text} {repeated_text}",
        long_text,
        long_text[60_000:],
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(9))} {rng.choice(passages)}\n{generate_text(rng, 3)}"
        for _ in range(20)
    ]
    texts += [
        f"{generate_text(rng, rng.randrange(3))} {boilerplate} {generate_text(rng, 2)}"
        for _ in range(2 * count_min.MAX_COUNT)
    ]
    texts += ["tick tock tack " * 4_000, "tock tack tick " * 900 + "end"]
    texts += [passages[3].upper(), passages[3].replace(" ", "\xa0", 1)]
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    return [*docs, docs[5], docs[10], (None, boilerplate)]


@pytest.mark.parametrize(
    ("length", "load"), [(50, 0.25), (2, 500)], ids=["usual", "overloaded_sketch"]
)
def test_deduplication_matches_reference(spark, rows, length, load):
    result = remove_repeated_passages(
        create_corpus_df(spark, rows), length, keys_per_counter=load
    ).collect()
    assert sorted((row[:4] for row in result), key=repr) == reference_substring_dedup(
        rows, length
    )
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in result
    )


def test_sketch_never_underestimates_and_rarely_flags_unique_keys(spark):
    keys_df = spark.range(40_000, numPartitions=5).selectExpr(
        "xxhash64(if(id < 10000, bigint(sqrt(id)), id)) AS key"
    )
    counts = (
        count_min.build_sketch(keys_df, "key")
        .estimate(keys_df.groupBy("key").count(), "key")
        .toPandas()
    )
    assert (counts.estimate >= counts["count"].clip(upper=count_min.MAX_COUNT)).all()
    assert (counts.estimate[counts["count"] == 1] > 1).mean() < 0.03


@pytest.mark.parametrize(
    "few", [[], [(1, "too short"), (2, None)]], ids=["empty", "no_windows"]
)
def test_corpus_without_windows_is_unchanged(spark, few):
    assert collect_sorted_rows(
        remove_repeated_passages(create_corpus_df(spark, few)).drop("removed")
    ) == reference_substring_dedup(few, 50)
