"""Helpers for building small test corpora of synthetic text in artificial languages."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from griya.operators.frames import with_columns
from tests.support import create_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ran", "tu", "sel", "no", "pe", "vik", "da"),
    "bb": ("sch", "ün", "ber", "ge", "ach", "zu", "ei", "heit", "pf", "ö"),
    "cc": ("жи", "ра", "ток", "не", "ву", "сло", "ми", "да", "пер", "ю"),
}

# Names that operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "anchor",
    "block",
    "cell",
    "copies",
    "copy_no",
    "coverage",
    "host",
    "item",
    "kept_0",
    "key",
    "masked",
    "page",
    "passage",
    "path",
    "rank",
    "rejected",
    "row",
    "rule",
    "scale",
    "score",
    "seed",
    "size",
    "source_key",
    "spans",
    "tokens",
    "toxic",
    "verdict",
    "weight",
    "words",
    "_route",
    "_slot",
    "odd.name",
)


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, num_words, lang))


def repartition_with_extra_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add extra columns to expose name collisions with an operator's own columns."""
    return with_columns(
        df,
        **{
            name: "'clutter'"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        },
    ).repartition(3)


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a corpus DataFrame with ``doc_id``, ``text`` and the columns in ``extra_columns_ddl``."""
    return repartition_with_extra_columns(
        create_df(spark, rows, f"doc_id long, text string{extra_columns_ddl}")
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
