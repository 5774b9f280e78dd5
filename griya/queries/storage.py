"""Queries that write to a store and return its resulting contents."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import literal
from griya.ml import metrics
from griya.operators.cleaning import get_final_rows
from griya.operators.datasets import FeatureGroups, build_dataset_pair
from griya.operators.frames import with_columns, union_by_name
from griya.plans import maintain
from griya.queries.inputs import read_cleaned_listings, create_scratch_workspace
from griya.schema import DATASET_COLUMNS
from griya.sources.scratch import create_scratch_folder
from griya.sources.snapshots import LISTINGS, ROW_KEYS, SnapshotStore
from griya.sources.tables import read_with_inferred_schema, read_table
from griya.sources.workspace import HISTORY, MODEL, read_datasets

# Default feature groups, used when no model is fitted for feature selection.
STANDARD_GROUPS = FeatureGroups(carport=True, ratios=True)


def _split_archive_into_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the portal archive into two batches by row ID hash, so that each batch spans all dates."""
    archive_df = read_table(spark, data_dir, "portal_listings")
    return [
        archive_df.filter(f"xxhash64(row_id) {operator} 0") for operator in ("<", ">=")
    ]


def _compute_run_metrics(predictions_df: DataFrame, version: str | None) -> DataFrame:
    return metrics.score_log(predictions_df.filter(f"run_version = {literal(version)}"))


def sink_append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the portal archive in batches to a date-partitioned store and read it back."""
    store = SnapshotStore(spark, create_scratch_folder(spark, "snapshots"), ROW_KEYS)
    for batch_df in _split_archive_into_batches(spark, data_dir):
        store.append(batch_df)
    return store.read()


def compact_listing_store(
    spark: SparkSession,
    data_dir: str,
    max_file_rows: int = maintain.MAX_FILE_ROWS,
    keep_versions: int = maintain.RETAINED_VERSIONS,
) -> DataFrame:
    """Append the portal archive in eight batches, compacting after every fourth; return each row with its data file."""
    archive_df = read_table(spark, data_dir, "portal_listings")
    store = SnapshotStore(spark, create_scratch_folder(spark, "snapshots"), ROW_KEYS)
    for batch_ids in batched(range(8), 4):
        for batch_id in batch_ids:
            store.append(archive_df.filter(f"pmod(row_id, 8) = {batch_id}"))
        maintain.maintain_store(spark, store.root, max_file_rows, keep_versions)
    stored_df = store.batches.rows_of(
        LISTINGS, store.batches.contents().tables[LISTINGS]
    )
    return with_columns(
        stored_df.drop("place"),
        versions_kept=str(len(list(store.batches.log.versions()))),
    )


def merge_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive in batches and return each listing's latest state and first-seen values."""
    output_dir = create_scratch_workspace(spark).root
    *_, current_df = (
        maintain.upsert_listings(batch_df, output_dir)
        for batch_df in _split_archive_into_batches(spark, data_dir)
    )
    return current_df.drop("first_row_id")


def project_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard engineered dataset: cleaned listings without coordinates, addresses or audit columns."""
    final_df = get_final_rows(read_cleaned_listings(spark, data_dir, DATASET_COLUMNS))
    return build_dataset_pair(final_df, STANDARD_GROUPS).engineered


def sink_paired_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both datasets together using the standard feature groups, then read them back and union them."""
    used_columns = {
        *STANDARD_GROUPS.baseline_columns,
        *STANDARD_GROUPS.engineered_columns,
    }
    columns = [name for name in DATASET_COLUMNS if name in used_columns]
    store = create_scratch_workspace(spark).datasets
    store.publish(
        build_dataset_pair(
            get_final_rows(read_cleaned_listings(spark, data_dir, columns)),
            STANDARD_GROUPS,
        )._asdict()
    )
    stored_datasets = read_datasets(spark, store.root)._asdict()
    combined_df = union_by_name(
        with_columns(df, dataset=literal(name)) for name, df in stored_datasets.items()
    )
    return combined_df.select("dataset", "feed", "row_id", *columns)


def sink_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the oldest version's metrics with the latest version's and return them with the unchanged history."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    oldest_version, latest_version = predictions_df.selectExpr(
        "min(run_version)", "max(run_version)"
    ).first()
    result_store = create_scratch_workspace(spark).results
    result_store.publish(
        {
            HISTORY: read_table(spark, data_dir, "run_history"),
            MODEL: _compute_run_metrics(predictions_df, oldest_version),
        }
    )
    result_store.publish({MODEL: _compute_run_metrics(predictions_df, latest_version)})
    return union_by_name(
        result_store.read(name).selectExpr(
            f"{literal(name)} AS result_table", *metrics.RUN, *metrics.METRICS
        )
        for name in (MODEL, HISTORY)
    )


def upsert_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logged version's metrics, replacing its existing rows, and return the updated run history."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    (latest_version,) = predictions_df.selectExpr("max(run_version)").first()
    workspace = create_scratch_workspace(spark)
    workspace.results.publish({HISTORY: read_table(spark, data_dir, "run_history")})
    engineered_df = read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    return maintain.record_version(
        _compute_run_metrics(predictions_df, latest_version),
        latest_version,
        engineered_df,
        workspace.root,
    )
