"""Queries that each derive one feature group from the raw listings."""

from pyspark.sql import DataFrame, SparkSession

from griya import surabaya
from griya.market import City
from griya.operators import features, gazetteer
from griya.queries.inputs import read_combined_feeds
from griya.schema import CONDITION, RATIOS
from griya.sources.tables import read_city, read_table


def _read_listings_and_districts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "portal_listings"), read_table(
        spark, data_dir, "districts"
    )


def _read_listings_and_city(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, City]:
    return read_table(spark, data_dir, "portal_listings"), read_city(spark, data_dir)


def classify_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's advertised condition, along with its source and the matched text."""
    return features.with_condition(read_combined_feeds(spark, data_dir)).select(
        "feed", "row_id", *CONDITION
    )


def derive_size_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the building-to-land area ratio and the building area per floor."""
    return features.with_size_ratios(
        read_table(spark, data_dir, "portal_listings")
    ).select("row_id", *RATIOS)


def match_district_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district named in each address, or null. Uses a join if the gazetteer is too large to inline."""
    return features.with_labelled_district(
        *_read_listings_and_city(spark, data_dir)
    ).select("row_id", "kecamatan")


def join_district_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district named in each address, using a join that scales to any gazetteer size."""
    return gazetteer.join_labelled_district(
        *_read_listings_and_districts(spark, data_dir)
    ).select("row_id", "kecamatan")


def join_district_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a gazetteer of any size to get each listing's district, distance to the centre and the source of each."""
    located_df = gazetteer.join_location(
        *_read_listings_and_districts(spark, data_dir), surabaya.CITY
    )
    return located_df.select(
        "row_id", "kecamatan", "asal_kecamatan", "jarak_ke_pusat_kota", "measured_from"
    )


def join_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the district with the nearest centroid, and the distance to it, for each valid coordinate pair."""
    located_df = features.with_nearest_district(
        *_read_listings_and_city(spark, data_dir)
    )
    return located_df.select("row_id", "kecamatan", "centroid_km")


def resolve_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listing's district from its address, falling back to its coordinates, and report the source."""
    located_df = features.with_location(*_read_listings_and_city(spark, data_dir))
    return located_df.select("row_id", "kecamatan", "asal_kecamatan")


def distance_to_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres to the city centre from the coordinates, falling back to the address district's centroid."""
    located_df = features.with_location(*_read_listings_and_city(spark, data_dir))
    return located_df.select("row_id", "jarak_ke_pusat_kota", "measured_from")


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres from each listing to its address district's centroid, to detect incorrect coordinates."""
    located_df = features.with_pin_offset(*_read_listings_and_city(spark, data_dir))
    return located_df.select("row_id", "kecamatan", "offset_km")
