"""Queries over the source CSV files archived in the ``listing_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from griya.functions.sql import array, literal
from griya.operators import csv_records
from griya.operators.ranking import number_rows
from griya.plans.land import LandingStore, land_files
from griya.queries.inputs import create_scratch_workspace
from griya.schema import SOURCE_COLUMNS
from griya.sources import csv_folders, deliveries, files
from griya.sources.scratch import materialize, create_scratch_folder
from griya.sources.tables import read_table


def restore_archived_files(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> str:
    """Restore the archived files matching ``condition``, as delivered, to a scratch folder and return its path."""
    folder = create_scratch_folder(spark, "deliveries")
    files.make_folder(spark, f"{folder}/{csv_folders.BROKER_SOURCE}")
    deliveries.restore(
        read_table(spark, data_dir, "listing_files").filter(condition), folder
    )
    return folder


def restore_latest_snapshot(
    spark: SparkSession, data_dir: str, *other_sources: str
) -> str:
    """Restore the snapshot whose name sorts last, plus ``other_sources``, selecting files by source name only."""
    is_snapshot = f"startswith(source_name, {literal(csv_folders.SNAPSHOT_PREFIX)})"
    (latest_name,) = (
        read_table(spark, data_dir, "listing_files")
        .filter(is_snapshot)
        .selectExpr("max(source_name)")
        .first()
    )
    return restore_archived_files(
        spark,
        data_dir,
        f"source_name IN ({', '.join(map(literal, [latest_name, *other_sources]))})",
    )


def scan_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records as strings using each file's header, and quarantine records with too many fields."""
    records_df = materialize(
        csv_folders.read_records(spark, restore_archived_files(spark, data_dir))
    )
    create_scratch_workspace(spark).quarantine.publish(
        {"overlong_records": csv_records.overlong(records_df)}
    )
    return csv_records.filter_well_formed(records_df).select(
        "file_id", "record_no", *SOURCE_COLUMNS
    )


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the portal snapshot whose name sorts last and number its records in delivery order."""
    snapshot = csv_folders.latest_snapshot(
        spark, restore_latest_snapshot(spark, data_dir)
    )
    records_df = materialize(
        csv_records.filter_well_formed(csv_folders.read_records(spark, snapshot.path))
    )
    return number_rows(records_df, "row_no", ["file_id", "record_no"]).selectExpr(
        "file_id",
        "record_no",
        "row_no",
        f"{literal(snapshot.name)} AS source_name",
        *SOURCE_COLUMNS,
    )


def check_table_contract(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each file's missing required columns, whether it is resumable, and its record counts."""
    return csv_records.validate_files(
        read_table(spark, data_dir, "listing_files"), strict
    )


def ingest_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived files in two batches, as a mix of plain, gzip and bzip2, and return the typed records."""
    input_dir = create_scratch_folder(spark, "deliveries")
    store_dir = create_scratch_folder(spark, "landed")
    compression_expr = f"{array(map(literal, deliveries.ENDINGS))}[pmod(file_id, {len(deliveries.ENDINGS)})]"
    for operator in ("<", ">="):
        batch_df = read_table(spark, data_dir, "listing_files").filter(
            f"xxhash64(file_id) {operator} 0"
        )
        deliveries.restore(batch_df, input_dir, compression_expr)
        land_files(spark, input_dir, store_dir)
    return LandingStore(spark, store_dir).records().drop("file_name")
