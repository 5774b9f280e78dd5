"""Location, size and condition features. None uses the price, and only gazetteer table joins cause shuffles."""

from pyspark.sql import DataFrame

from griya.functions import geo
from griya.functions.condition import condition
from griya.functions.numbers import safe_divide
from griya.functions.text import lower_or_empty
from griya.market import City
from griya.operators import centroids, gazetteer
from griya.operators.frames import with_columns
from griya.schema import CONDITION, COORDINATES


def _with_label_index(listings: DataFrame, city: City) -> DataFrame:
    lowercased_df = with_columns(listings, _lowered=lower_or_empty("alamat_teks"))
    return with_columns(
        lowercased_df, _labelled=geo.extract_district("_lowered", city)
    ).drop("_lowered")


def with_labelled_district(listings: DataFrame, city: City) -> DataFrame:
    """Add ``kecamatan``, the district explicitly named in the address, or null if there is none."""
    if city.gazetteer is not None:
        return gazetteer.join_labelled_district(listings, city.gazetteer)
    return with_columns(
        _with_label_index(listings, city),
        kecamatan=geo.get_district_name("_labelled", city),
    ).drop("_labelled")


def with_nearest_district(listings: DataFrame, city: City) -> DataFrame:
    """Add the ``kecamatan`` whose centroid is nearest to a valid map pin, and the distance as ``centroid_km``."""
    if city.gazetteer is not None:
        return centroids.join_nearest_district(listings, city.gazetteer, city)
    nearest_df = with_columns(
        listings, _nearest=geo.find_nearest_centroid(*COORDINATES, city)
    )
    enriched_df = with_columns(
        nearest_df,
        kecamatan=geo.get_district_name("_nearest.district", city),
        centroid_km="_nearest.km",
    )
    return enriched_df.drop("_nearest")


def with_pin_offset(listings: DataFrame, city: City) -> DataFrame:
    """Add the ``kecamatan`` named in the address and ``offset_km``, the distance from its centroid to a valid pin."""
    if city.gazetteer is not None:
        return gazetteer.join_pin_offset(listings, city.gazetteer, city)
    offset = geo.distance_km(
        *COORDINATES, *geo.get_district_centroid("_labelled", city)
    )
    return with_columns(
        _with_label_index(listings, city),
        kecamatan=geo.get_district_name("_labelled", city),
        offset_km=f"if({geo.is_within_city_bounds(*COORDINATES, city)}, {offset}, NULL)",
    ).drop("_labelled")


def with_location(listings: DataFrame, city: City) -> DataFrame:
    """Add the district and the distance to the city centre, each with a column recording its source.

    For the district, the address takes precedence over the map pin, because pins often mark only a
    housing estate. The distance uses the pin and falls back to the district's centroid. If both
    sources are missing, no district or distance is imputed.
    """
    if city.gazetteer is not None:
        return gazetteer.join_location(listings, city.gazetteer, city)
    nearest_expr = f"if(_labelled IS NULL, {geo.find_nearest_centroid(*COORDINATES, city)}.district, NULL)"
    located_df = with_columns(_with_label_index(listings, city), _nearest=nearest_expr)
    return gazetteer.with_resolved_location(
        located_df,
        city,
        labelled=geo.get_district_name("_labelled", city),
        centroid=geo.get_district_centroid("_labelled", city),
        nearest=geo.get_district_name("_nearest", city),
    ).drop("_labelled", "_nearest")


def with_size_ratios(listings: DataFrame) -> DataFrame:
    """Add the building-to-land area ratio and the building area per floor."""
    return with_columns(
        listings,
        rasio_bangunan_tanah=safe_divide("luas_bangunan", "luas_tanah"),
        luas_bangunan_per_lantai=safe_divide("luas_bangunan", "lantai"),
    )


def with_condition(listings: DataFrame) -> DataFrame:
    """Replace the raw ``kondisi_properti`` with a standard label, and add its source and evidence."""
    lowercased_df = with_columns(listings, _lowered=lower_or_empty("judul_listing"))
    classified_df = with_columns(
        lowercased_df, _condition=condition("kondisi_properti", "_lowered")
    )
    return with_columns(
        classified_df, **{name: f"_condition.{name}" for name in CONDITION}
    ).drop("_lowered", "_condition")


def with_features(listings: DataFrame, city: City) -> DataFrame:
    """Add the condition, location and size features to normalised listings."""
    return with_size_ratios(with_location(with_condition(listings), city))
