"""Deterministic, bounded-size sampling for model fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.operators.frames import with_columns, first_per_key


def bounded_sample(
    df: DataFrame, max_rows: int, sample_key: str, per: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``max_rows`` rows per group, regardless of input size, order or partitioning.

    Rows are hashed by ``sample_key`` into ``max_rows`` buckets, and the row with the lowest hash in each
    is kept. Each task emits at most one row per bucket, and rows with the same ``sample_key`` count as one.
    """
    bucketed = with_columns(df, _slot=f"pmod(xxhash64({sample_key}), {max_rows})")
    return first_per_key(bucketed, [*per, "_slot"], [f"xxhash64({sample_key})"]).drop(
        "_slot"
    )


def passage(text: str, length: int) -> str:
    """Return a SQL expression for up to ``length`` characters of ``text``, at an offset derived from its hash."""
    return f"substring({text}, 1 + pmod(hash({text}), greatest(1, length({text}) - {length})), {length})"
