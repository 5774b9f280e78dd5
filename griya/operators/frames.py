"""Generic DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from griya.functions.sql import quote_identifier

LOOKUP_SALT_BUCKETS = 16
MAX_BROADCAST_KEYS = 1_000_000

# On-disk sizes: the minimum that justifies a task for expensive per-row work, and what Spark itself assigns to a task.
_MIN_BYTES_PER_TASK = 128 * 1024
_OWN_TASK_BYTES = 3 * 1024 * 1024


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few computed rows, such as scores. Missing fields are null."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input DataFrame."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by the named expressions."""
    return rows.selectExpr(
        *kept, *(f"{expression} AS {name}" for name, expression in expressions.items())
    )


def summarize(rows: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Compute the named aggregates for each group. An empty ``by`` returns exactly one row."""
    return rows.groupBy(*by).agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_without_pushdown(rows: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Predicate pushdown moves an ordinary filter below a projection by inlining each column's
    expression once per reference. A generator that emits zero or one row is not pushed down.
    """
    return rows.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def repartition_small_input(rows: DataFrame, *id_cols: str) -> DataFrame:
    """Repartition a small input before expensive per-row work, by unique ``id_cols`` or else round-robin.

    Spark reads a few megabytes in a single task regardless of processing cost. Inputs that are large
    enough to saturate the cluster, or too small to benefit, are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_partitions = estimate_parallelism(rows)
    return (
        rows.repartition(num_partitions, *id_cols)
        if num_partitions > max(1, estimate_size_bytes(rows) // _OWN_TASK_BYTES)
        else rows
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_parallelism(rows: DataFrame) -> int:
    """Estimate how many of the cluster's cores expensive per-row work on a DataFrame can use."""
    return min(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _MIN_BYTES_PER_TASK,
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key in the given order, plus ``aggregates`` over all of the key's rows.

    Uses an aggregate instead of a window to handle skew: partial aggregation keeps one row per key
    in each task before the shuffle, so a hot key costs no more than any other. Grouping by a hash
    first lets the sort compare numbers instead of long keys with common prefixes.
    """
    value_cols = [quote_identifier(name) for name in rows.columns if name not in keys]
    hashed_df = with_columns(rows, _key_hash=f"xxhash64({', '.join(keys)})")
    struct_fields = ", ".join(
        [
            *(f"{sort_expr} AS _order_{i}" for i, sort_expr in enumerate(order)),
            *value_cols,
        ]
    )
    first_rows_df = summarize(
        hashed_df,
        ["_key_hash", *keys],
        _first=f"min(struct({struct_fields}))",
        **aggregates,
    )
    output_cols = [
        name if name in keys else f"_first.{quote_identifier(name)}"
        for name in rows.columns
    ]
    return first_rows_df.selectExpr(*output_cols, *aggregates)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a much smaller ``lookup`` table with one row per key, salting to handle skew.

    The lookup table grows with the data, so Spark decides from its size whether to broadcast it.
    Otherwise, salting on ``spread_by`` distributes each key across several tasks. The salt also forces
    a dedicated shuffle on both sides, which adaptive query execution needs to split a hot key further.
    """
    salted_df = with_columns(
        rows, _salt=f"int(pmod(xxhash64({spread_by}), {LOOKUP_SALT_BUCKETS}))"
    )
    replicated_df = lookup.selectExpr(
        "*", f"explode(sequence(0, {LOOKUP_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def join_skewed(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames of any size, where the join key may be skewed in ``rows`` but not in ``other``.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for the join
    itself. An extra derived join key stops Spark from reusing an earlier aggregate's partitioning.
    """
    keyed_dfs = [
        with_columns(df, _route=f"hash({', '.join(on)}) & 1") for df in (rows, other)
    ]
    return keyed_dfs[0].join(keyed_dfs[1], [*on, "_route"], how).drop("_route")


def broadcast_if_small(
    keys: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Collect a DataFrame of short keys and add a broadcast hint, or return it unchanged if it exceeds ``max_rows``."""
    collected = keys.limit(max_rows + 1).toArrow()
    return (
        F.broadcast(keys.sparkSession.createDataFrame(collected, keys.schema))
        if collected.num_rows <= max_rows
        else keys
    )
