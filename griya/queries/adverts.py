"""Queries that parse raw advert objects into typed listing columns."""

from pyspark.sql import DataFrame, SparkSession

from griya.operators import admission, adverts
from griya.operators.frames import filter_without_pushdown, repartition_small_input
from griya.queries.inputs import create_scratch_workspace
from griya.schema import COORDINATES, COUNTS, FACILITIES
from griya.session import allow_duplicate_json_keys
from griya.sources.scratch import materialize
from griya.sources.tables import read_table
from griya.surabaya import PORTAL


def _read_listing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(allow_duplicate_json_keys(spark), data_dir, "listing_objects"),
        "object_id",
    )


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each advert's price into whole rupiah from its offer field or Indonesian price text."""
    return adverts.with_price(_read_listing_objects(spark, data_dir)).select(
        "object_id", "harga"
    )


def extract_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert's areas and coordinates as doubles."""
    measures_df = adverts.with_areas_and_coordinates(
        _read_listing_objects(spark, data_dir)
    )
    return measures_df.select("object_id", "luas_tanah", "luas_bangunan", *COORDINATES)


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert's bedroom, bathroom, floor and parking counts as integers."""
    return adverts.with_counts(_read_listing_objects(spark, data_dir)).select(
        "object_id", *COUNTS
    )


def flag_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each advert's text fields mention security or a garden."""
    return adverts.with_facilities(_read_listing_objects(spark, data_dir)).select(
        "object_id", *FACILITIES
    )


def assemble_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one address string per advert, along with its source field."""
    return adverts.with_address(_read_listing_objects(spark, data_dir), PORTAL).select(
        "object_id", "alamat_teks", "address_origin"
    )


def route_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's accepted flag and rejection reason; quarantine rejected adverts with their payload."""
    validated_df = adverts.with_rejection_reason(
        _read_listing_objects(spark, data_dir), PORTAL
    )
    routed_df = materialize(
        validated_df.selectExpr(
            "object_id", "reason", "if(reason IS NULL, NULL, payload) AS payload"
        )
    )
    create_scratch_workspace(spark).quarantine.publish(
        {"rejected_adverts": routed_df.filter("reason IS NOT NULL")}
    )
    return routed_df.selectExpr("object_id", "reason IS NULL AS accepted", "reason")


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted adverts into the 16 typed listing columns."""
    return adverts.flatten(_read_listing_objects(spark, data_dir), PORTAL)


def anti_join_seen_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted adverts whose URL is not already stored for their snapshot."""
    accepted_df = filter_without_pushdown(
        adverts.with_rejection_reason(_read_listing_objects(spark, data_dir), PORTAL),
        "reason IS NULL",
    )
    incoming_df = accepted_df.select("object_id", "snapshot_id", "url_listing", "harga")
    return admission.drop_already_stored(
        incoming_df, read_table(spark, data_dir, "portal_listings")
    )
