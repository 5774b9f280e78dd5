"""Deduplicate adverts and identify duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.numbers import finite_or_null
from griya.functions.sql import struct
from griya.functions.text import strip
from griya.operators.feeds import arrival_order
from griya.operators.frames import with_columns, first_per_key, project
from griya.schema import NUMERIC_COLUMNS, id_columns

# Fallback deduplication key for adverts without a URL.
IDENTIFYING_ATTRIBUTES = (
    "judul_listing",
    "alamat_teks",
    "harga",
    "luas_tanah",
    "luas_bangunan",
    "kamar_tidur",
    "kamar_mandi",
    "sumber_data",
)
ADVERT_KEY = ("_url", "_attributes")

_SALT_BUCKETS = 64


def with_advert_key(listings: DataFrame) -> DataFrame:
    """Add the ``ADVERT_KEY`` columns, and trim ``url_listing`` unless it is blank.

    The key is the trimmed URL, falling back to the identifying attributes when the URL is blank.
    Rows without a URL therefore never match rows with one, and do not collapse into one empty key.
    """
    # Adding zero normalises -0.0 to 0.0, so equal numbers have the same representation.
    attributes = struct(
        **{
            c: f"{finite_or_null(c)} + 0.0D" if c in NUMERIC_COLUMNS else c
            for c in IDENTIFYING_ATTRIBUTES
        }
    )
    return with_columns(
        with_columns(listings, _url=f"coalesce({strip('url_listing')}, '')"),
        _attributes=f"if(_url = '', {attributes}, NULL)",
        url_listing="if(_url = '', url_listing, _url)",
    )


def deduplicate_adverts(keyed_listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ids and ``columns`` of each advert's first row, with the advert's row count as ``copies``."""
    selected_df = keyed_listings.select(
        *ADVERT_KEY, *id_columns(keyed_listings.columns), *columns
    )
    return first_per_key(
        selected_df, ADVERT_KEY, arrival_order(selected_df.columns), copies="count(*)"
    ).drop(*ADVERT_KEY)


def find_new_adverts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first row of each advert that is in ``incoming`` but not in ``existing``."""
    deduplicated_df = first_per_key(
        with_advert_key(incoming), ADVERT_KEY, arrival_order(incoming.columns)
    )
    existing_keys_df = project(
        with_advert_key(existing), old_url="_url", old_attributes="_attributes"
    ).distinct()
    same_advert = F.expr("_url = old_url AND _attributes <=> old_attributes")
    return deduplicated_df.join(existing_keys_df, same_advert, "left_anti").drop(
        *ADVERT_KEY
    )


def repeats(keyed_listings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ids and ``columns`` of each duplicate row, with the ids of its advert's first row as ``kept_<id>``.

    The join is salted, and an advert's first row is replicated only to the salt buckets that contain
    its rows. This spreads hot keys across tasks without needlessly replicating rare ones.
    """
    id_cols = id_columns(keyed_listings.columns)
    salted_df = project(
        keyed_listings,
        *ADVERT_KEY,
        *id_cols,
        *columns,
        _salt=f"int(pmod(xxhash64({', '.join(id_cols)}), {_SALT_BUCKETS}))",
    )
    first_rows_df = first_per_key(
        salted_df.drop(*columns),
        ADVERT_KEY,
        arrival_order(id_cols),
        copies="count(*)",
        salts="bit_or(shiftleft(1L, _salt))",
    )
    retained_df = project(
        first_rows_df.filter("copies > 1"),
        **{f"kept_{name}": name for name in id_cols},
        kept_url="_url",
        kept_attributes="_attributes",
        kept_salt=f"explode(filter(sequence(0, {_SALT_BUCKETS - 1}), salt -> bit_get(salts, salt) = 1))",
    )
    same_advert = (
        "_url = kept_url AND _attributes <=> kept_attributes AND _salt = kept_salt"
    )
    is_first = " AND ".join(f"{name} = kept_{name}" for name in id_cols)
    duplicates_df = salted_df.join(
        retained_df, F.expr(f"{same_advert} AND NOT ({is_first})")
    )
    return duplicates_df.select(
        *id_cols, *columns, *(f"kept_{name}" for name in id_cols)
    )
