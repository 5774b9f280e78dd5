"""Maintain the latest state of each advert incrementally as snapshots are loaded."""

from pyspark.sql import DataFrame

from griya.operators.frames import with_columns, project, summarize
from griya.operators.market_reports import get_url_observations


def build_listing_states(batch: DataFrame) -> DataFrame:
    """Reduce a batch of dated listings to one row per URL, with its first observation and latest state."""
    observations_df = project(
        get_url_observations(batch),
        "url_listing",
        first_seen="snapshot_date",
        last_seen="snapshot_date",
        row_id="row_id",
        judul_listing="judul_listing",
        first_harga="harga",
        harga="harga",
        first_row_id="row_id",
    )
    return merge_states(observations_df)


def merge_states(states: DataFrame) -> DataFrame:
    """Merge rows with the ``build_listing_states`` schema into one row per URL.

    The merge keeps each advert's earliest and latest observation, so it is idempotent and
    independent of load order. Late-arriving data never overwrites a newer state.
    """
    merged_df = summarize(
        with_columns(states, url_hash="xxhash64(url_listing)"),
        ["url_hash", "url_listing"],
        earliest="min(struct(first_seen, first_row_id, first_harga))",
        latest="max(struct(last_seen, row_id, judul_listing, harga))",
    )
    return merged_df.select("url_listing", "earliest.*", "latest.*").select(
        *states.columns
    )
