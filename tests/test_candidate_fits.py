"""Test hyperparameter search fits against exhaustive split search, individual candidate fits and MLlib."""

import threading
import time
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from griya.ml.encoding import Encoding
from griya.ml.learners import Boosted
from griya.ml.model import PriceModel, build_training_matrix
from griya.ml.study import Study
from griya.sources.tables import read_with_inferred_schema
from tests.support import get_physical_plan, create_df


@pytest.fixture(scope="module")
def stepped(spark):
    """Build a study of synthetic houses whose low-cardinality features allow an exhaustive split search."""
    rng = np.random.default_rng(0)
    numeric = rng.integers(0, 6, (900, 2)).astype(float)
    categorical = rng.integers(1, 5, (900, 2))
    target = (
        20
        + numeric[:, 0] * (categorical[:, 0] == 2)
        + np.sin(numeric[:, 1])
        + rng.normal(0, 0.3, 900)
    )
    rows = zip(
        range(900),
        np.expm1(target).tolist(),
        *numeric.T.tolist(),
        *categorical.T.astype(str).tolist(),
    )
    schema = "row_id long, harga double, lantai double, carport double, furnished string, kecamatan string"
    return Study(create_df(spark, rows, schema), folds=2)


@pytest.fixture(scope="module")
def fold(stepped):
    rows = stepped.training_rows.collect()
    return SimpleNamespace(
        numbers=np.array([(row.lantai, row.carport) for row in rows]),
        categories=np.array([(int(row.furnished), int(row.kecamatan)) for row in rows]),
        target=np.log1p([row.harga for row in rows]),
        left_out=np.array([row.fold == 0 for row in rows]),
    )


def brute_force_tree(fold, target, node_mask, depth):
    def squared_error(mask):
        return np.var(target[mask & ~fold.left_out]) * np.sum(mask & ~fold.left_out)

    conditions = [column <= value for column in fold.numbers.T for value in range(5)]
    conditions += [
        column == value for column in fold.categories.T for value in range(1, 5)
    ]
    splits = [
        (node_mask & condition, node_mask & ~condition) for condition in conditions
    ]
    splits = [
        split
        for split in splits
        if all((mask & ~fold.left_out).any() for mask in split)
    ]
    if depth == 0 or not splits:
        return node_mask * target[node_mask & ~fold.left_out].mean()
    best_split = min(splits, key=lambda split: sum(map(squared_error, split)))
    return sum(brute_force_tree(fold, target, mask, depth - 1) for mask in best_split)


@pytest.fixture(scope="module")
def dataset(spark, planted_dir):
    return read_with_inferred_schema(spark, planted_dir, "engineered_dataset")


@pytest.fixture(scope="module")
def study(dataset):
    return Study(dataset, folds=2)


def test_boosting_finds_exact_threshold_among_100_distinct_values(spark):
    for threshold in (49, 50, 51):
        houses_df = spark.range(500).selectExpr(
            "id % 100 AS luas_tanah", f"if(id % 100 < {threshold}, 1e9, 2e9) AS harga"
        )
        model = PriceModel.fit(
            Boosted(1, 1), Encoding({"luas_tanah": 50.0}, {}, {}), houses_df
        )
        assert all(
            row.predicted_harga == pytest.approx(row.harga)
            for row in model.predict(houses_df).collect()
        )


def test_estimated_job_count_matches_fit_with_truncated_lineage(spark, stepped):
    learner, sc = Boosted(12, 3), spark.sparkContext
    matrix = build_training_matrix(stepped.training_rows, stepped.fold_encodings()[0])
    assert len(get_physical_plan(matrix).strip().splitlines()) == 1
    sc.setLocalProperty("spark.jobGroup.id", "one fit")
    learner.fit(matrix)
    sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids = sc.statusTracker().getJobIdsForGroup("one fit")
    assert len(job_ids) == pytest.approx(learner.recipe().spark_jobs, abs=4)
