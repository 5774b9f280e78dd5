"""Test the holdout split, cross-validation folds, imputation and feature encoding."""

import math
from collections import Counter

import numpy as np
import pytest

from griya.ml import encoding
from griya.ml.encoding import Features, fit_encoding
from griya.ml.split import split_rows
from griya.operators.frames import create_small_df
from griya.queries import training_data
from griya.schema import DataError
from griya.sources.tables import read_with_inferred_schema
from tests.support import create_df


def get_fold_assignments(df, **options):
    return dict(split_rows(df, **options).rows.select("row_id", "fold").collect())


def create_houses_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id * 3 AS row_id", "1e9 + id AS harga")


@pytest.mark.parametrize(
    ("count", "sizes"),
    [
        (3_728, {None: 746, 0: 597, 1: 597, 2: 596, 3: 596, 4: 596}),
        (15, {None: 3, 0: 3, 1: 3, 2: 2, 3: 2, 4: 2}),
        (1, {None: 1}),
        (0, {}),
    ],
)
def test_split_sizes_are_exact(spark, count, sizes):
    assert (
        Counter(get_fold_assignments(create_houses_df(spark, count)).values()) == sizes
    )


def test_split_depends_only_on_seed_and_valid_row_ids(spark):
    houses_df = create_houses_df(spark, 60_000)
    invalid_df = create_df(
        spark, [(-1, 0.0), (-2, math.nan)], "row_id long, harga double"
    )
    modified_df = (
        houses_df.selectExpr("row_id", "harga * 2 AS harga")
        .union(invalid_df)
        .repartition(13)
    )
    folds = get_fold_assignments(houses_df)
    assert get_fold_assignments(modified_df) == folds
    assert get_fold_assignments(houses_df, seed=7) != folds
    for decile in np.array_split([folds[row_id] for row_id in sorted(folds)], 10):
        for fold, count in Counter(decile).items():
            expected_fraction = 0.2 if fold is None else 0.16
            assert abs(count / len(decile) - expected_fraction) < 5 * math.sqrt(
                expected_fraction * (1 - expected_fraction) / len(decile)
            )


def test_holdout_rows_are_exactly_those_without_a_fold(spark, hostile_dir):
    folds = dict(training_data.assign_folds(spark, hostile_dir).collect())
    expected = {
        row_id: "test" if fold is None else "train" for row_id, fold in folds.items()
    }
    assert dict(training_data.holdout_split(spark, hostile_dir).collect()) == expected


def test_feature_types_are_inferred_from_column_names():
    columns = [
        "feed",
        "row_id",
        "kecamatan",
        "judul_listing",
        "harga",
        "lantai",
        "furnished",
        "age",
        "sumber_data",
    ]
    assert Features.of(columns) == Features(
        numeric=("lantai", "age"), categorical=("furnished", "kecamatan")
    )


def test_imputes_from_training_data_and_encodes_unseen_categories_as_zeros(spark):
    schema = "lantai double, carport double, furnished string, kecamatan string"
    values = [(1, "b"), (2, "a"), (3, "b"), (10, "a"), (math.inf, None)]
    train_df = create_small_df(
        spark,
        [{"lantai": floors, "furnished": category} for floors, category in values],
        schema,
    )
    fitted_encoding = fit_encoding(train_df, Features.of(train_df.columns))
    assert fitted_encoding.names == ["lantai", "furnished=a", "furnished=b"]
    test_df = create_df(spark, [(math.nan, 4, None, None), (7, None, "z", "x")], schema)
    encoded_rows = fitted_encoding.with_vector(test_df, "vector").collect()
    assert [row.vector.toArray().tolist() for row in encoded_rows] == [
        [2.5, 1, 0],
        [7, 0, 0],
    ]


def test_feature_vectors_match_long_format_entries(spark, hostile_dir):
    df = read_with_inferred_schema(spark, hostile_dir, "engineered_dataset")
    fitted_encoding = fit_encoding(
        df.orderBy("row_id").limit(30), Features.of(df.columns)
    )
    encoded_rows = fitted_encoding.with_vector(df, "vector").collect()
    expected = {
        (row.row_id, index): value
        for row in encoded_rows
        for index, value in enumerate(row.vector.toArray())
    }
    entries = fitted_encoding.entries(df, "row_id").collect()
    assert {
        (row.row_id, row.feature_no): row.feature_value for row in entries
    } == expected


def test_high_cardinality_column_fails_encoding_but_still_has_a_mode(spark):
    train_df = spark.range(encoding.MAX_INDICATORS + 1).selectExpr(
        "string(id) AS furnished"
    )
    assert encoding.fit_modes(train_df, ["furnished"]) == {
        encoding.ALL_ROWS: {"furnished": "0"}
    }
    with pytest.raises(DataError, match="categories"):
        fit_encoding(train_df, Features.of(train_df.columns))
