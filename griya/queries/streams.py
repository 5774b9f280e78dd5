"""Streaming queries, each backfilled from a full table and restarted between micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from griya.ml.learners import Boosted
from griya.operators.duplicates import IDENTIFYING_ATTRIBUTES
from griya.operators.outliers import fit_fences
from griya.queries.cleaning import credible_portal_listings
from griya.queries.models import saved_boosted_model
from griya.schema import LISTING_COLUMNS
from griya.session import allow_duplicate_json_keys
from griya.sources.scratch import create_scratch_folder
from griya.sources.tables import (
    read_with_inferred_schema,
    read_city,
    read_portal,
    read_table,
)
from griya.streaming import crawl, listings
from griya.streaming.replay import replay


def stream_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listings from streamed pages into their snapshots, enforcing quotas and deduplicating by URL."""
    job = partial(
        crawl.ingest,
        settings=read_table(spark, data_dir, "crawl_snapshots"),
        output_dir=create_scratch_folder(spark, "ingest"),
        earlier=read_with_inferred_schema(spark, data_dir, "portal_listings"),
        portal=read_portal(spark, data_dir),
    )
    ingested_df = replay(
        read_table(allow_duplicate_json_keys(spark), data_dir, "page_log"),
        "fetch_id",
        job,
    )
    return ingested_df.select("snapshot_id", "fetch_id", *LISTING_COLUMNS)


def stream_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, mismatched and blocked pages per hour, with the time of each hour's first blocked page."""
    job = partial(
        crawl.monitor_page_health,
        output_dir=create_scratch_folder(spark, "health"),
        portal=read_portal(spark, data_dir),
    )
    return replay(read_table(spark, data_dir, "page_log").drop("html"), "fetch_id", job)


def stream_deduplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed portal listings, keeping the first occurrence of each."""
    columns = ["snapshot_date", "url_listing", "judul_listing", "harga"]
    job = partial(
        listings.deduplicate,
        output_dir=create_scratch_folder(spark, "sightings"),
        columns=columns,
    )
    input_columns = dict.fromkeys(["row_id", *columns, *IDENTIFYING_ATTRIBUTES])
    return replay(
        read_table(spark, data_dir, "portal_listings").select(*input_columns),
        "row_id",
        job,
    )


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich streamed broker listings, using outlier fences fitted on the portal archive."""
    job = partial(
        listings.clean,
        feed="broker",
        fences=fit_fences(credible_portal_listings(spark, data_dir)),
        output_dir=create_scratch_folder(spark, "clean"),
        city=read_city(spark, data_dir),
    )
    return replay(read_table(spark, data_dir, "broker_listings"), "row_id", job).drop(
        "feed"
    )


def stream_price_scoring(
    spark: SparkSession, data_dir: str, learner: Boosted = Boosted()
) -> DataFrame:
    """Predict prices for streamed broker listings with a boosted model saved before the stream starts."""
    job = partial(
        listings.predict_prices,
        feed="broker",
        model_folder=saved_boosted_model(spark, data_dir, learner),
        output_dir=create_scratch_folder(spark, "prices"),
        city=read_city(spark, data_dir),
    )
    return replay(read_table(spark, data_dir, "broker_listings"), "row_id", job).drop(
        "feed"
    )
