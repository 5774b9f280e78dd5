"""Queries that each apply one cleaning step to the raw listings."""

from pyspark.sql import DataFrame, SparkSession

from griya.operators import cleaning, duplicates, normalize, outliers, scope
from griya.operators.feeds import CHECKED_COLUMNS, arrival_order, merge_feeds
from griya.operators.ranking import number_rows
from griya.queries.inputs import (
    read_combined_feeds,
    create_scratch_workspace,
    read_raw_sources,
)
from griya.schema import (
    COORDINATES,
    COUNTS,
    FACILITIES,
    NUMERIC_COLUMNS,
    PRICE_AND_AREAS,
    SOURCE_COLUMNS,
)
from griya.sources.tables import read_city, read_table
from griya.surabaya import CITY

_IDS = ("feed", "row_id")


def credible_portal_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal rows that meet the minimum price and areas, including duplicates."""
    return outliers.filter_by_minimums(read_table(spark, data_dir, "portal_listings"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union portal and broker listings under a common schema and number them in arrival order."""
    listings_df = merge_feeds(*read_raw_sources(spark, data_dir))
    return number_rows(listings_df, "arrival_no", arrival_order(_IDS)).select(
        *_IDS, "arrival_no", *SOURCE_COLUMNS
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the eleven numeric columns of both feeds to finite doubles; unparseable values become null."""
    return read_combined_feeds(spark, data_dir).select(*_IDS, *NUMERIC_COLUMNS)


def deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate adverts across both feeds, returning the first row and occurrence count of each."""
    keyed_df = duplicates.with_advert_key(read_combined_feeds(spark, data_dir))
    return duplicates.deduplicate_adverts(
        keyed_df, ["url_listing", "judul_listing", "harga"]
    )


def filter_out_of_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings located in a neighbouring town."""
    in_area_df = scope.drop_out_of_area(
        read_combined_feeds(spark, data_dir), read_city(spark, data_dir)
    )
    return in_area_df.select(*_IDS, "judul_listing", "alamat_teks")


def filter_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings whose title mentions an auction or seizure."""
    return scope.drop_auctions(read_combined_feeds(spark, data_dir)).select(
        *_IDS, "judul_listing"
    )


def filter_nonresidential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings whose title indicates a non-residential property, such as a boarding house, shop or hotel."""
    return scope.drop_nonresidential(read_combined_feeds(spark, data_dir)).select(
        *_IDS, "judul_listing"
    )


def nullify_out_of_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and flags with out-of-domain values set to null."""
    return normalize.blank_out_of_domain(read_combined_feeds(spark, data_dir)).select(
        *_IDS, *COUNTS, *FACILITIES
    )


def nullify_implausible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set room and parking counts to null when they are too large for the stated area."""
    validated_df = normalize.nullify_implausible_counts(
        read_combined_feeds(spark, data_dir)
    )
    return validated_df.select(*_IDS, "kamar_tidur", "kamar_mandi", "carport")


def validate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set both coordinates to null unless the point is within the city's bounding box."""
    return normalize.nullify_invalid_pins(
        read_combined_feeds(spark, data_dir), CITY
    ).select(*_IDS, *COORDINATES)


def canonicalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map furnishing values to one of three standard labels, or null."""
    return normalize.standardize_furnishing(
        read_combined_feeds(spark, data_dir)
    ).select(*_IDS, "furnished")


def normalize_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set invalid attribute values to null and standardise furnishing, without dropping rows."""
    return normalize.normalize(read_combined_feeds(spark, data_dir), CITY).select(
        *_IDS, *CHECKED_COLUMNS
    )


def filter_minimum_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings from both feeds that meet the minimum price and areas."""
    return outliers.filter_by_minimums(read_combined_feeds(spark, data_dir)).select(
        *_IDS, *PRICE_AND_AREAS
    )


def log_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact log-scale quartiles, IQR fences and outlier counts for price and areas."""
    listings_df = credible_portal_listings(spark, data_dir)
    return outliers.fence_report(listings_df, outliers.fit_fences(listings_df))


def approx_log_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``log_iqr_fences``, but with approximate quartiles that are always computed in a single pass."""
    listings_df = credible_portal_listings(spark, data_dir)
    return outliers.fence_report(listings_df, outliers.estimate_fences(listings_df))


def filter_log_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal listings that meet the minimums and are within the IQR fences for price and both areas."""
    listings_df = credible_portal_listings(spark, data_dir)
    return outliers.drop_outliers(listings_df, outliers.fit_fences(listings_df)).select(
        "row_id", *PRICE_AND_AREAS
    )


def quarantine_dropped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row dropped during cleaning, with the stage that dropped it, and read the table back."""
    dropped_df = cleaning.get_dropped_rows(
        read_combined_feeds(spark, data_dir),
        read_city(spark, data_dir),
        ["judul_listing"],
    )
    quarantine = create_scratch_workspace(spark).quarantine
    quarantine.publish({"dropped_listings": dropped_df})
    return quarantine.read("dropped_listings")
