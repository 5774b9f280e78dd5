"""Normalise portal and broker feeds, whether typed or all strings, to a common schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from griya.functions.numbers import parse_decimal, finite_or_null
from griya.functions.sql import literal
from griya.operators.frames import project
from griya.schema import (
    BROKER_REGION,
    ID_TYPES,
    LISTING_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    UNRECORDED_REGION,
    DataError,
    id_columns,
)

# Columns that cleaning may set to null. Bit i of the ``given`` bitmask is set if the source had a value in column i.
CHECKED_COLUMNS = tuple(
    name for name in LISTING_COLUMNS if name in (*NUMERIC_COLUMNS, "furnished")
)


def arrival_order(columns: Iterable[str]) -> list[str]:
    """Return sort expressions that put portal rows before broker rows, preserving the order within each feed."""
    return [
        "feed <> 'portal'" if name == "feed" else name for name in id_columns(columns)
    ]


def _is_present(column: str, dtype: str) -> str:
    return (
        f"({column} <> '') IS TRUE"
        if dtype == "string"
        else f"{column} IS NOT NULL AND NOT isnan({column})"
    )


def normalize_feed(
    listings: DataFrame, feed: str, id_cols: Iterable[str] | None = None
) -> DataFrame:
    """Convert one feed to the common schema: ``feed``, its ids, all source columns and ``given``.

    Numeric values become finite doubles or null, and missing columns are filled with null. An id
    column that exists only in the other feed is filled with a constant.
    """
    dtypes = dict(listings.dtypes)
    id_cols = [
        name
        for name in (id_columns(dtypes) if id_cols is None else id_cols)
        if name != "feed"
    ]
    column_exprs = {
        name: f"cast({name if name in dtypes else 0} AS {ID_TYPES[name]})"
        for name in id_cols
    }
    for name in SOURCE_COLUMNS:
        source_expr = name if name in dtypes else "NULL"
        if name not in NUMERIC_COLUMNS:
            column_exprs[name] = f"string({source_expr})"
        else:
            column_exprs[name] = (
                parse_decimal(name)
                if dtypes.get(name) == "string"
                else f"double({source_expr})"
            )
    search_region = (
        f"coalesce({column_exprs['wilayah_scraping']}, {literal(UNRECORDED_REGION)})"
    )
    column_exprs["wilayah_scraping"] = (
        literal(BROKER_REGION) if feed == "broker" else search_region
    )
    presence_bits = [
        f"if({_is_present(c, dtypes[c])}, {1 << i}, 0)"
        for i, c in enumerate(CHECKED_COLUMNS)
        if c in dtypes
    ]
    parsed_df = project(
        listings,
        feed=literal(feed),
        **column_exprs,
        given=" + ".join(presence_bits) or "0",
    )
    cleaned_exprs = {
        name: finite_or_null(name) if name in NUMERIC_COLUMNS else name
        for name in column_exprs
    }
    return project(parsed_df, "feed", **cleaned_exprs, given="given")


def merge_feeds(portal: DataFrame, broker: DataFrame) -> DataFrame:
    """Normalise and union both feeds. Each required column must be present in at least one of them."""
    available_cols = {*portal.columns, *broker.columns}
    if missing_cols := sorted(set(REQUIRED_COLUMNS) - available_cols):
        raise DataError(
            f"Neither source has the required columns {', '.join(missing_cols)}."
        )
    for name, source_df in (("portal", portal), ("broker", broker)):
        if not set(id_columns(source_df.columns)) - {"feed"}:
            raise DataError(
                f"The {name} source needs a column such as row_id that orders its rows."
            )
    id_cols = id_columns(available_cols)
    return normalize_feed(portal, "portal", id_cols).unionByName(
        normalize_feed(broker, "broker", id_cols)
    )
