"""Match listings to districts in a gazetteer of any size.

A single city's districts are inlined in the query plan (``griya.functions.geo``), which does not scale
to a whole country. This module extracts a few candidate phrases from each distinct address and joins
them to a table of district spellings, so the cost does not depend on the number of districts. Map pins
are matched by ``griya.operators.centroids``.
"""

from pyspark.sql import DataFrame

from griya.functions.geo import DISTRICT_PREFIX, distance_km, is_within_city_bounds
from griya.functions.scope import build_city_suffix_pattern
from griya.functions.sql import array, constant, case_when, literal, struct
from griya.functions.text import (
    WORD_CHARACTER,
    WORD_END,
    WORD_START,
    lower_or_empty,
    regex,
    strip,
)
from griya.market import City
from griya.operators.centroids import join_nearest_district
from griya.operators.frames import with_columns, join_skewed, summarize
from griya.schema import COORDINATES, UNKNOWN

# Source of a listing's district: its address, the centroid nearest to its pin, or unknown.
ORIGIN_ADDRESS = "label_alamat"
ORIGIN_PIN = "perkiraan_centroid_GPS"
ORIGIN_UNKNOWN = "tidak_diketahui"

# Free-text matches rank after all matches on a comma-separated address part.
_FALLBACK_MATCH_POSITION = 2**31 - 1
_LABELLED_CENTROID = ("_labelled.lat", "_labelled.lon")


def spellings(districts: DataFrame) -> DataFrame:
    """Map each lowercase ``spelling`` to one ``entry``, preferring primary names, then the lowest ``ord``."""
    exploded_df = districts.selectExpr(
        "*", "posexplode(array(district, alt_spelling)) AS (kind, written)"
    )
    lowercased_df = with_columns(
        exploded_df.filter("written <> ''"), spelling="lower(written)"
    )
    return summarize(
        lowercased_df, ["spelling"], entry="min(struct(kind, ord, district, lat, lon))"
    )


def join_labelled_district(listings: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``kecamatan``, the district explicitly named in ``alamat_teks``, or null if there is none.

    The leftmost comma-separated part that matches a spelling takes precedence. The fallback is any
    spelling that follows the district prefix, with ties broken by gazetteer order. ``listings`` is
    scanned twice, once for the address column only.
    """
    return with_columns(
        _with_gazetteer_entry(listings.drop("kecamatan"), districts),
        kecamatan="_labelled.district",
    ).drop("_labelled")


def join_pin_offset(listings: DataFrame, districts: DataFrame, city: City) -> DataFrame:
    """Add the same columns as ``features.with_pin_offset``, using ``districts`` as the gazetteer for ``city``."""
    offset = f"if({is_within_city_bounds(*COORDINATES, city)}, {distance_km(*COORDINATES, *_LABELLED_CENTROID)}, NULL)"
    return with_columns(
        _with_gazetteer_entry(listings, districts),
        kecamatan="_labelled.district",
        offset_km=offset,
    ).drop("_labelled")


def join_location(listings: DataFrame, districts: DataFrame, city: City) -> DataFrame:
    """Add the same columns as ``features.with_location``, using ``districts`` as the gazetteer for ``city``."""
    nearest_df = join_nearest_district(listings, districts, city).withColumnRenamed(
        "kecamatan", "_nearest"
    )
    return with_resolved_location(
        _with_gazetteer_entry(nearest_df, districts),
        city,
        labelled="_labelled.district",
        centroid=_LABELLED_CENTROID,
        nearest="_nearest",
    ).drop("_labelled", "_nearest", "centroid_km")


def with_resolved_location(
    listings: DataFrame,
    city: City,
    *,
    labelled: str,
    centroid: tuple[str, str],
    nearest: str,
) -> DataFrame:
    """Add the location columns from expressions for the address's district, its centroid and the nearest district."""
    has_pin = is_within_city_bounds(*COORDINATES, city)
    has_label = f"{labelled} IS NOT NULL"
    lat, lon = (
        f"if({has_pin}, {pin_coord}, {centroid_coord})"
        for pin_coord, centroid_coord in zip(COORDINATES, centroid)
    )
    origin_conditions = {
        ORIGIN_ADDRESS: has_label,
        ORIGIN_PIN: f"{nearest} IS NOT NULL",
    }
    return with_columns(
        with_columns(listings, _lat=lat, _lon=lon),
        kecamatan=f"coalesce({labelled}, {nearest}, {literal(UNKNOWN)})",
        asal_kecamatan=case_when(origin_conditions, otherwise=ORIGIN_UNKNOWN),
        jarak_ke_pusat_kota=distance_km("_lat", "_lon", *map(literal, city.center)),
        measured_from=case_when(
            {"pin": has_pin, "centroid": has_label}, otherwise="none"
        ),
    ).drop("_lat", "_lon")


def join_local_address_flag(
    listings: DataFrame, districts: DataFrame, city: City, *, address: str, doubted: str
) -> DataFrame:
    """Add ``_local``: true if the lowercase ``address`` column has a district directly before the city's name.

    Only distinct addresses from rows matching the ``doubted`` predicate are checked. The flag is null
    for addresses that are unchecked or have no match.
    """
    spellings_df = spellings(districts)
    patterns = (
        f"(?s){WORD_START}(?=(.{{{n}}}){build_city_suffix_pattern(city)}{WORD_END})"
        for n in _spelling_lengths(spellings_df) or [0]
    )
    candidates_expr = array(
        f"regexp_extract_all({address}, {regex(pattern)})" for pattern in patterns
    )
    candidates_df = with_columns(
        listings.filter(doubted).select(address).distinct(),
        spelling=f"explode(flatten({candidates_expr}))",
    )
    local_addresses_df = summarize(
        join_skewed(candidates_df, spellings_df, ["spelling"]),
        [address],
        _local="count(*) > 0",
    )
    return join_skewed(listings, local_addresses_df, [address], "left")


def _spelling_lengths(district_spellings: DataFrame) -> list[int]:
    """Collect the sorted, distinct spelling lengths. The result size is bounded by the longest spelling's length."""
    return district_spellings.selectExpr(
        "sort_array(collect_set(length(spelling)))"
    ).first()[0]


def _with_gazetteer_entry(listings: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``_labelled``, the gazetteer entry for the district named in the address."""
    spellings_df = spellings(districts)
    lengths = _spelling_lengths(spellings_df)
    lowercased_df = with_columns(listings, _address=lower_or_empty("alamat_teks"))
    candidates_df = (
        lowercased_df.select("_address")
        .distinct()
        .selectExpr("*", f"inline({_candidate_phrases('_address', lengths)})")
    )
    matches_df = join_skewed(candidates_df, spellings_df, ["spelling"])
    best_matches_df = summarize(
        matches_df, ["_address"], _labelled="min(struct(place, entry)).entry"
    )
    return join_skewed(lowercased_df, best_matches_df, ["_address"], "left").drop(
        "_address"
    )


def _candidate_phrases(address: str, lengths: list[int]) -> str:
    """Build an array expression of each candidate ``spelling`` in an address, with its position as ``place``."""
    stripped_part = (
        f"regexp_replace({strip('part')}, {regex(f'^{DISTRICT_PREFIX}')}, '')"
    )
    part_candidates = f"transform(split({address}, '[,;]'), (part, place) -> {struct(spelling=stripped_part, place='place')})"
    after_prefix_pattern = regex(
        f"(?s){WORD_START}{DISTRICT_PREFIX}(?=(.{{0,{max(lengths, default=0) + 1}}}))"
    )
    at_word_boundary = f"n <= length(tail) AND substring(tail, n + 1, 1) NOT RLIKE {regex(WORD_CHARACTER)}"
    fallback_struct = struct(
        spelling="left(tail, n)", place=str(_FALLBACK_MATCH_POSITION)
    )
    fallback_candidates = f"transform(filter({constant(lengths, 'array<int>')}, n -> {at_word_boundary}), n -> {fallback_struct})"
    return f"concat({part_candidates}, flatten(transform(regexp_extract_all({address}, {after_prefix_pattern}), tail -> {fallback_candidates})))"
