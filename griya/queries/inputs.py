"""Input helpers shared across the query modules."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from griya.market import City
from griya.operators.cleaning import clean
from griya.operators.feeds import merge_feeds
from griya.session import run_concurrently
from griya.sources.scratch import get_persistent_folder, create_scratch_folder
from griya.sources.tables import read_with_inferred_schema, read_city, read_table
from griya.sources.workspace import Workspace

_SOURCES = ("portal_listings", "broker_listings")


def create_scratch_workspace(spark: SparkSession) -> Workspace:
    """Create an empty output workspace for a single query run."""
    return Workspace(spark, create_scratch_folder(spark, "output"))


def get_score_cache_dir(spark: SparkSession) -> str:
    """Return the score cache directory shared by all search queries. It persists across runs so reruns can resume."""
    return get_persistent_folder(spark, "scores")


def read_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all portal and broker listings into a common schema."""
    return merge_feeds(*(read_table(spark, data_dir, name) for name in _SOURCES))


def read_raw_sources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the portal and broker tables with inferred schemas, for jobs that validate the source columns."""
    return run_concurrently(
        spark,
        [
            partial(read_with_inferred_schema, spark, data_dir, name)
            for name in _SOURCES
        ],
    )


def read_cleaned_listings(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (),
    city: City | None = None,
) -> DataFrame:
    """Read both feeds and apply ``griya.operators.cleaning.clean``."""
    return clean(
        read_combined_feeds(spark, data_dir),
        city or read_city(spark, data_dir),
        columns,
    )
