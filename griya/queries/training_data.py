"""Queries that validate, split, impute and encode the training datasets."""

from pyspark.sql import DataFrame, SparkSession

from griya.ml import encoding
from griya.ml.encoding import ALL_ROWS, LOG_TARGET, Features
from griya.ml.selection import condition_gate
from griya.ml.split import split_rows, filter_valid_prices
from griya.operators.datasets import find_mismatches, compare_datasets
from griya.operators.frames import with_columns, project
from griya.sources.tables import read_with_inferred_schema, read_table
from griya.sources.workspace import read_datasets


def check_dataset_alignment(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return rows that exist in only one of the two datasets or differ in a shared column."""
    return find_mismatches(compare_datasets(read_datasets(spark, data_dir)), strict)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a cross-validation fold from 0 to 4. Test rows get a null fold."""
    return split_rows(
        read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    ).rows.select("row_id", "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded 80/20 train/test split shared by feature selection and all scenarios."""
    return project(
        assign_folds(spark, data_dir),
        "row_id",
        split="if(fold IS NULL, 'test', 'train')",
    )


def feature_coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether property condition has enough coverage to be eligible as a feature."""
    return condition_gate(
        read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in portal listings with the baseline dataset's exact medians."""
    train_df = read_with_inferred_schema(spark, data_dir, "baseline_dataset")
    columns = Features.of(train_df.columns).numeric
    medians = encoding.fit_medians(train_df, columns).get(ALL_ROWS, {})
    impute_exprs = {name: encoding.median_filled(name, medians) for name in columns}
    return project(
        read_table(spark, data_dir, "portal_listings"), "row_id", **impute_exprs
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of all numeric features, with counts of valid and missing values."""
    train_df = read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    return encoding.estimate_medians(train_df, Features.of(train_df.columns).numeric)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categorical features in broker listings with the baseline dataset's modes."""
    train_df = read_with_inferred_schema(spark, data_dir, "baseline_dataset")
    columns = Features.of(train_df.columns).categorical
    modes = encoding.fit_modes(train_df, columns).get(ALL_ROWS, {})
    impute_exprs = {name: encoding.mode_filled(name, modes) for name in columns}
    return project(
        read_table(spark, data_dir, "broker_listings"), "row_id", **impute_exprs
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features of broker listings using the baseline dataset's categories."""
    train_df = read_with_inferred_schema(spark, data_dir, "baseline_dataset")
    encoder = encoding.fit_encoding(
        train_df, Features((), Features.of(train_df.columns).categorical)
    )
    entries_df = encoder.entries(
        read_table(spark, data_dir, "broker_listings"), "row_id"
    )
    return project(
        entries_df, "row_id", "feature_no", "feature", flag="int(feature_value)"
    )


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid price with ln(1 + price), the target that models are trained on."""
    valid_df = filter_valid_prices(
        read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    )
    return project(valid_df, "row_id", "harga", target_log=LOG_TARGET)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the engineered dataset's feature matrix, with each row's log target."""
    valid_df = filter_valid_prices(
        read_with_inferred_schema(spark, data_dir, "engineered_dataset")
    )
    encoder = encoding.fit_encoding(valid_df, Features.of(valid_df.columns))
    entries_df = encoder.entries(
        with_columns(valid_df, target_log=LOG_TARGET), "row_id", "target_log"
    )
    return entries_df.filter("feature_value <> 0").select(
        "row_id", "feature_no", "feature", "feature_value", "target_log"
    )
