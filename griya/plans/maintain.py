"""Idempotent upsert and maintenance jobs for stored tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from griya.ml.metrics import upsert_version
from griya.operators.current_listings import merge_states, build_listing_states
from griya.sources.batches import BatchStore
from griya.sources.store import Expiry, TableStore
from griya.sources.workspace import HISTORY, Workspace

CURRENT_LISTINGS = "listings"
MAX_FILE_ROWS = 1_000_000
RETAINED_VERSIONS = 2

# Compact deltas into the base table once they reach this multiple of its row count.
_COMPACTION_THRESHOLD = 2


def upsert_listings(batch: DataFrame, output_dir: str) -> DataFrame:
    """Upsert dated listings into the current listings table and return that table.

    Uses merge-on-read: each batch is stored as a delta alongside the base table. Deltas are periodically
    compacted into a new base, which bounds write amplification. The merge is idempotent, so an
    interrupted load can safely be retried.
    """
    spark = batch.sparkSession
    store = Workspace(spark, output_dir).current
    base = store.read_if_present(CURRENT_LISTINGS)
    current = build_listing_states(batch)
    if base is not None:
        deltas_dir = f"{store.latest_folder()}/deltas"
        current.write.mode("append").parquet(deltas_dir)
        deltas = spark.read.schema(base.schema).parquet(deltas_dir)
        current = merge_states(base.unionByName(deltas))
        if deltas.count() < _COMPACTION_THRESHOLD * base.count():
            return current
    store.publish({CURRENT_LISTINGS: current})
    return store.read(CURRENT_LISTINGS)


def record_version(
    runs: DataFrame, version: str | None, dataset: DataFrame, output_dir: str
) -> DataFrame:
    """Replace one version's rows in the history table, creating it if needed, and return the table."""
    store = Workspace(runs.sparkSession, output_dir).results
    store.publish(
        {
            HISTORY: upsert_version(
                store.read_if_present(HISTORY), version, runs, dataset
            )
        }
    )
    return store.read(HISTORY)


class MaintenanceResult(NamedTuple):
    """The compacted partition directories (``merged``) and the expired directories (``expired``)."""

    merged: list[str]
    expired: Expiry


def maintain_store(
    spark: SparkSession,
    store_dir: str,
    max_file_rows: int = MAX_FILE_ROWS,
    keep_versions: int = RETAINED_VERSIONS,
) -> MaintenanceResult:
    """Compact a store's small files and expire its superseded versions, leaving current rows unchanged.

    In an append-only store, a date partition of n rows ends up with at most ceil(2n / ``max_file_rows``)
    files, and partitions within that bound are not rewritten. A store of named tables retains the latest
    published version of each. Maintenance writes to the store, so do not run it concurrently with other writers.
    """
    if min(max_file_rows, keep_versions) < 1:
        raise ValueError("max_file_rows and keep_versions must be positive.")
    batch_store = BatchStore(spark, store_dir)
    if batch_store.contents().tables:
        return MaintenanceResult(
            batch_store.compact(max_file_rows), batch_store.expire(keep_versions)
        )
    return MaintenanceResult([], TableStore(spark, store_dir).expire(keep_versions))
