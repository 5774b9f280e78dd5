"""Test that approximate queries stay within their error bounds relative to exact results."""

import math

import numpy as np
import pandas as pd
import pytest
from griya.operators import market_reports
from griya.queries import cleaning, features, training_data
from griya.schema import PRICE_AND_AREAS
from tests.support import assert_same_rows


def assert_within_rank_tolerance(estimate, values, probability, tolerance):
    sorted_values = np.sort(values)
    min_rank = max(math.floor((probability - tolerance) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((probability + tolerance) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    assert (
        sorted_values[min_rank - 1] - 1e-12
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-12
    )


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_iqr_fences_are_within_tolerance(spark, data_dir):
    credible_listings = (
        cleaning.credible_portal_listings(spark, data_dir)
        .select(*PRICE_AND_AREAS)
        .toArrow()
    )
    report = cleaning.approx_log_iqr_fences(spark, data_dir).collect()
    assert [row.column_name for row in report] == credible_listings.column_names
    for row in report:
        log_values = np.log1p(credible_listings[row.column_name].to_numpy())
        assert_within_rank_tolerance(row.q1, log_values, 0.25, 0.001)
        assert_within_rank_tolerance(row.q3, log_values, 0.75, 0.001)
        assert (row.n_rows, row.outliers) == (
            len(log_values),
            ((log_values < row.lower_fence) | (log_values > row.upper_fence)).sum(),
        )


def test_approx_medians_are_within_tolerance(spark, data_dir):
    dataset = pd.read_parquet(f"{data_dir}/engineered_dataset.parquet")
    report = training_data.approx_training_medians(spark, data_dir).collect()
    assert len(report) == 11
    for row in report:
        values = dataset[row.feature][np.isfinite(dataset[row.feature])]
        assert (row.n_values, row.n_missing) == (
            len(values),
            len(dataset) - len(values),
        )
        if values.empty:
            assert row.median_value is None
        else:
            assert_within_rank_tolerance(row.median_value, values, 0.5, 0.001)


def test_reach_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    archive_df = spark.range(150_000, numPartitions=1).selectExpr(
        "date_add(date '2026-01-05', int(id / 50000)) AS snapshot_date",
        "'east' AS wilayah_scraping",
        "string(id) AS url_listing",
    )
    expected_df = market_reports.estimate_reach(archive_df).drop("sightings")
    assert_same_rows(
        market_reports.estimate_reach(archive_df.union(archive_df).repartition(7)).drop(
            "sightings"
        ),
        expected_df,
    )
    assert max(row.adverts_to_date for row in expected_df.collect()) == pytest.approx(
        150_000, rel=0.05
    )
