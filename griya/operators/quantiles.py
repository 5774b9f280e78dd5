"""Exact quantiles without sorting or collecting a column's values.

Spark's ``percentile`` merges all distinct values of a group in one task. This module instead builds
a fine-grained histogram with each bucket's count, min and max, using map-side aggregation that scales
to any data size or skew. A target rank is resolved when its bucket has one distinct value, which is
typical for prices and areas. Otherwise, the next pass subdivides only that bucket.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from griya.functions.numbers import is_finite
from griya.functions.sql import any_of, array, literal
from griya.operators.frames import with_columns, create_small_df, summarize
from griya.schema import DataError

BUCKETS = 16_384

# Buckets containing target ranks are collected to the driver and broadcast, so their number is capped.
MAX_OPEN_BUCKETS = 200_000

# Accuracy for approximate quantiles: the rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Offset that keeps the logarithm positive even for the smallest positive double.
_LOG_OFFSET = 746


class Quantiles(NamedTuple):
    """The number of finite values in a series, and its quantiles in the requested order."""

    n_values: int
    values: tuple[float, ...]


def exact_quantiles(
    df: DataFrame,
    measures: Mapping[str, str],
    probabilities: Sequence[float],
    buckets: int = BUCKETS,
) -> dict[str, Quantiles]:
    """Compute the quantiles of each named expression over all rows; see ``exact_quantiles_by``."""
    return exact_quantiles_by(df, "0", measures, probabilities, buckets).get(0, {})


def exact_quantiles_by(
    df: DataFrame,
    group_expr: str,
    measures: Mapping[str, str],
    probabilities: Sequence[float],
    buckets: int = BUCKETS,
) -> dict[Hashable, dict[str, Quantiles]]:
    """Compute linearly interpolated quantiles per group and named expression.

    Null, NaN and infinite values are ignored, and a series with no finite values is omitted.
    ``group_expr`` must be non-null and have low cardinality, such as a fold or district.
    """
    values = df.selectExpr(
        f"{group_expr} AS grp",
        f"posexplode({array(f'double({m})' for m in measures.values())}) AS (measure, value)",
    ).filter(is_finite("value"))
    log_bucket = f"if(value = 0, 0, bigint(signum(value) * (ln(abs(value)) + {_LOG_OFFSET}) * {buckets}))"
    bucketed = with_columns(
        values, bucket=log_bucket, skipped="0L", total="bigint(NULL)"
    )
    range_schema = f"grp {values.dtypes[0][1]}, measure int, low double, high double, skipped bigint, total bigint"

    totals: dict[tuple, int] = {}
    value_by_rank: dict[tuple, float] = {}
    while True:
        unresolved = set()
        for bucket in _find_target_buckets(bucketed, probabilities):
            totals[bucket.grp, bucket.measure] = bucket.total
            for rank in _target_ranks(bucket, probabilities):
                if bucket.low == bucket.high or rank == bucket.skipped:
                    value_by_rank[bucket.grp, bucket.measure, rank] = bucket.low
                elif rank == bucket.through - 1:
                    value_by_rank[bucket.grp, bucket.measure, rank] = bucket.high
                else:
                    unresolved.add(bucket)
        if not unresolved:
            break
        ranges = create_small_df(
            df.sparkSession, (bucket.asDict() for bucket in unresolved), range_schema
        )
        in_range = values.join(F.broadcast(ranges), ["grp", "measure"]).filter(
            "value >= low AND value <= high"
        )
        bucketed = with_columns(
            in_range, bucket=f"bigint((value - low) / (high - low) * {buckets})"
        )

    names = list(measures)
    result: dict[Hashable, dict[str, Quantiles]] = {}
    for (key, measure), total in sorted(totals.items()):
        quantiles = []
        for position in (p * (total - 1) for p in probabilities):
            lower = value_by_rank[key, measure, math.floor(position)]
            upper = value_by_rank[key, measure, math.ceil(position)]
            weight = position % 1
            quantiles.append(
                lower if lower == upper else lower * (1 - weight) + upper * weight
            )
        result.setdefault(key, {})[names[measure]] = Quantiles(total, tuple(quantiles))
    return result


def _find_target_buckets(
    bucketed: DataFrame, probabilities: Sequence[float]
) -> list[Row]:
    """Collect at most two buckets per series and probability, each covering ranks in ``[skipped, through)``."""
    histogram = summarize(
        bucketed,
        ["grp", "measure", "skipped", "total", "bucket"],
        n="count(*)",
        low="min(value)",
        high="max(value)",
    )
    window_prefix = "PARTITION BY grp, measure, skipped ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative = with_columns(
        histogram,
        through=f"skipped + sum(n) OVER ({window_prefix} CURRENT ROW)",
        total=f"coalesce(total, sum(n) OVER ({window_prefix} UNBOUNDED FOLLOWING))",
    )
    positions = [f"{literal(float(p))} * (total - 1)" for p in probabilities]
    targets = cumulative.filter(
        any_of(
            f"(through > floor({pos}) AND through - n <= ceil({pos}))"
            for pos in positions
        )
    )
    ranges = targets.selectExpr(
        "grp", "measure", "low", "high", "through - n AS skipped", "through", "total"
    )
    bucket_rows = ranges.take(MAX_OPEN_BUCKETS + 1)
    if len(bucket_rows) > MAX_OPEN_BUCKETS:
        raise DataError(
            "There are too many groups for exact quantiles; use percentile_approx per group."
        )
    return bucket_rows


def _target_ranks(bucket: Row, probabilities: Sequence[float]) -> set[int]:
    """Return the 0-based ranks in this bucket that the requested quantiles need."""
    ranks = {
        round_fn(p * (bucket.total - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }
    return {rank for rank in ranks if bucket.skipped <= rank < bucket.through}
