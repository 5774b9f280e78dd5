"""Helpers for building small inputs and for comparing results."""

import datetime
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import array, literal
from griya.operators.frames import create_small_df
from griya.sources.tables import SCHEMAS, read_table


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_nan(value: object) -> object:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that floating-point error cannot reorder them."""
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    rows = [
        tuple(map(_normalize_nan, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(rows, key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right and type(left) is type(right)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame with an input table's schema. Columns omitted from a row are null."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples whose values are in schema order."""
    column_names = [field.split()[0] for field in schema.split(",")]
    return create_small_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def read_crawl_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the page log, snapshot settings and stored listings from ``data_dir``."""
    return [
        read_table(spark, data_dir, name)
        for name in ("page_log", "crawl_snapshots", "portal_listings")
    ]


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def split_by_key_range(df: DataFrame, key: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into contiguous key ranges of similar size. ``key`` must be a non-null integer column."""
    fractions = array(literal(i / num_splits) for i in range(1, num_splits + 1))
    bounds = sorted(
        set(
            df.selectExpr(f"percentile_approx({key}, {fractions}, 100)").first()[0]
            or []
        )
    )[:-1]
    lower_predicates = ["true", *(f"{key} > {bound}" for bound in bounds)]
    upper_predicates = [*(f"{key} <= {bound}" for bound in bounds), "true"]
    return [
        df.filter(f"{lower} AND {upper}")
        for lower, upper in zip(lower_predicates, upper_predicates)
    ]
