"""Parse raw advert JSON from a ``payload`` column into typed listing columns.

Parsing objects with duplicate keys requires a session configured by ``griya.session.allow_duplicate_json_keys``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions import advert_fields as fields
from griya.functions.json_values import parse_json, build_variant_schema
from griya.functions.sql import case_when, let, literal, struct
from griya.market import Portal
from griya.operators.frames import with_columns, filter_without_pushdown
from griya.schema import REQUIRED_COLUMNS

_VALIDATED_COLUMNS = ("url_listing", "harga", "luas_tanah", "luas_bangunan")


def _read(objects: DataFrame, paths: Sequence[str], /, **columns: str) -> DataFrame:
    """Parse ``paths`` into ``_advert`` and derive ``columns`` from it. All paths are missing for non-object payloads."""
    return with_columns(
        with_columns(
            objects, _advert=parse_json("payload", build_variant_schema(paths))
        ),
        **columns,
    ).drop("_advert")


def with_price(objects: DataFrame) -> DataFrame:
    """Add ``harga``, the asking price in whole rupiah."""
    return _read(
        objects, fields.PRICE_PATHS, harga=fields.extract_price("_advert", "payload")
    )


def with_areas_and_coordinates(objects: DataFrame) -> DataFrame:
    """Add the land area, building area and coordinates."""
    column_exprs = fields.extract_areas("_advert") | fields.extract_coordinates(
        "_advert"
    )
    return _read(objects, fields.AREA_PATHS + fields.COORDINATE_PATHS, **column_exprs)


def with_counts(objects: DataFrame) -> DataFrame:
    """Add the bedroom, bathroom, floor and parking space counts."""
    return _read(objects, fields.COUNT_PATHS, **fields.extract_counts("_advert"))


def with_facilities(objects: DataFrame) -> DataFrame:
    """Add the security and garden flags."""
    text_df = _read(
        objects, fields.TEXT_PATHS, _text=fields.build_descriptive_text("_advert")
    )
    return with_columns(text_df, **fields.extract_facility_flags("_text")).drop("_text")


def with_address(objects: DataFrame, portal: Portal) -> DataFrame:
    """Add the address as ``alamat_teks`` and its source field as ``address_origin``."""
    candidates = fields.extract_address_candidates("_advert", portal)
    return with_columns(
        _read(objects, fields.ADDRESS_PATHS, _places=struct(**candidates)),
        alamat_teks=f"coalesce({', '.join(f'_places.{origin}' for origin in candidates)})",
        address_origin=case_when(
            {origin: f"_places.{origin} IS NOT NULL" for origin in candidates}
        ),
    ).drop("_places")


def with_rejection_reason(objects: DataFrame, portal: Portal) -> DataFrame:
    """Add the URL, price and areas, plus ``reason``: their first validation failure, or null if valid."""
    url = fields.extract_url("_advert", portal)
    price = fields.extract_price("_advert", "payload")
    parsed_df = _read(
        objects,
        fields.VALIDATED_PATHS,
        url_listing=url,
        harga=price,
        **fields.extract_areas("_advert"),
    )
    return with_columns(
        parsed_df, reason=fields.get_rejection_reason(*_VALIDATED_COLUMNS)
    )


def build_listing_struct(advert: str, raw_json: str, portal: Portal) -> str:
    """Build a struct expression for the 16 listing columns, which is null if the advert is rejected.

    ``advert`` is a struct containing all paths, and ``raw_json`` is the JSON text it was parsed from.
    """
    column_exprs = {
        "judul_listing": fields.title(advert),
        "harga": fields.extract_price(advert, raw_json),
        "furnished": fields.extract_furnishing(advert),
        "alamat_teks": fields.address(advert, portal),
        "url_listing": fields.extract_url(advert, portal),
        "sumber_data": literal(portal.source_tag),
        **fields.extract_areas(advert),
        **fields.extract_coordinates(advert),
        **fields.extract_counts(advert),
        **fields.extract_facility_flags("description"),
    }
    listing_expr = let(
        "description",
        fields.build_descriptive_text(advert),
        struct(**{c: column_exprs[c] for c in REQUIRED_COLUMNS}),
    )
    reason = fields.get_rejection_reason(
        *(f"flat.{name}" for name in _VALIDATED_COLUMNS)
    )
    return let("flat", listing_expr, f"if({reason} IS NULL, flat, NULL)")


def flatten(objects: DataFrame, portal: Portal) -> DataFrame:
    """Replace the payload with the 16 listing columns and drop rejected adverts."""
    parsed_df = _read(
        objects,
        fields.ALL_PATHS,
        _listing=build_listing_struct("_advert", "payload", portal),
    )
    return filter_without_pushdown(parsed_df, "_listing IS NOT NULL").selectExpr(
        "* EXCEPT (payload, _listing)", "_listing.*"
    )
