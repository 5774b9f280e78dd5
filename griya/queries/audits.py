"""Queries that run the cleaning pipeline and report data quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from griya.operators import audit
from griya.operators.cleaning import clean
from griya.queries.inputs import (
    read_combined_feeds,
    read_cleaned_listings,
    create_scratch_workspace,
)
from griya.sources.tables import read_city
from griya.sources.workspace import DATA


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and removed at each of the nine cleaning stages."""
    return audit.funnel(read_cleaned_listings(spark, data_dir))


def count_nullified_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that normalisation set to null, per column."""
    return audit.nullified_values(read_cleaned_listings(spark, data_dir, ["blanked"]))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in the final rows that training must impute, per column."""
    return audit.missing_values(
        read_cleaned_listings(spark, data_dir, audit.PROFILED_COLUMNS)
    )


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum price and areas in the final rows."""
    return audit.numeric_ranges(read_cleaned_listings(spark, data_dir))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the final rows by district origin, condition, condition origin, search region and source."""
    return audit.category_frequencies(
        read_cleaned_listings(spark, data_dir, audit.COUNTED_CATEGORIES)
    )


def district_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by final row count, including districts with no listings."""
    city = read_city(spark, data_dir)
    return audit.district_coverage(
        read_cleaned_listings(spark, data_dir, ["kecamatan"], city), city
    )


def source_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare broker row counts before and after cleaning."""
    listings_df = read_combined_feeds(spark, data_dir)
    return audit.broker_retention(
        listings_df, clean(listings_df, read_city(spark, data_dir), ["sumber_data"])
    )


def examples_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five final rows for each known condition, with the evidence for their label."""
    return audit.condition_examples(
        read_cleaned_listings(spark, data_dir, audit.EXAMPLE_COLUMNS)
    )


def rejected_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten titles dropped as out of area and all titles dropped as non-residential."""
    return audit.rejected_examples(
        read_cleaned_listings(spark, data_dir, ["judul_listing"])
    )


def audit_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all audits to the Data result table in long format (section, key path, value) and read it back."""
    listings_df = read_combined_feeds(spark, data_dir)
    city = read_city(spark, data_dir)
    results = create_scratch_workspace(spark).results
    results.publish(
        {
            DATA: audit.long_table(
                listings_df, clean(listings_df, city, audit.AUDITED_COLUMNS), city
            )
        }
    )
    return results.read(DATA)
