"""Test that multi-partition boosting reproduces MLlib's model without running MLlib's training passes."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from griya.ml import boosting
from griya.ml.encoding import Encoding
from griya.ml.learners import PREDICTION_COL, Boosted
from griya.ml.model import build_training_matrix

ENCODING = Encoding(
    {"luas_tanah": 100.0, "lantai": 1.0, "carport": 1.0},
    {"furnished": "0", "kecamatan": "0"},
    {"furnished": list("012"), "kecamatan": list("01234")},
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a training matrix with nulls, a constant feature and unseen categories.

    It has more rows than MLlib samples when choosing split thresholds.
    """
    houses_df = spark.range(0, 24_000, 1, 3).selectExpr(
        "id",
        "if(id % 11 = 0, NULL, 30 + pmod(hash(id, 1), 9000) / 10) AS luas_tanah",
        "1 + pmod(hash(id, 2), 3) AS lantai",
        "1 AS carport",
        "string(pmod(hash(id, 3), 4)) AS furnished",
        "string(pmod(hash(id, 4), 7)) AS kecamatan",
    )
    price_expr = "1e7 * nvl(luas_tanah, 90) * lantai * exp(sin(2 * int(kecamatan)) + int(furnished) / 5 + sin(id) / 4)"
    return build_training_matrix(
        houses_df.selectExpr("*", f"{price_expr} AS harga"), ENCODING
    )


def collect_predictions(model, matrix):
    return (
        model.transform(matrix)
        .select(PREDICTION_COL)
        .toArrow()[PREDICTION_COL]
        .to_numpy()
    )


@pytest.mark.parametrize("learner", [Boosted(21, 2), Boosted(3, 6, 0.5)])
def test_multi_partition_fit_matches_mllib_without_calling_mllib_fit(
    spark, matrix, monkeypatch, learner
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with monkeypatch.context() as patch:
        patch.setattr(
            GBTRegressor, "fit", lambda *_: pytest.fail("MLlib passed over the rows.")
        )
        patch.setattr(boosting, "_TASK_ROWS", 10_000)
        model = learner.fit(matrix)
    assert set(checkpoint_dir.iterdir()) <= existing_checkpoints
    monkeypatch.setattr(boosting, "suits", lambda *_: False)
    mllib_model = learner.fit(matrix)
    assert (model.treeWeights, model.totalNumNodes) == (
        mllib_model.treeWeights,
        mllib_model.totalNumNodes,
    )
    assert (
        np.abs(
            collect_predictions(model, matrix)
            - collect_predictions(mllib_model, matrix)
        ).max()
        < 1e-9
    )
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray(), abs=1e-4
    )
    errors = [
        gbt.evaluateEachIteration(matrix, "squared") for gbt in (model, mllib_model)
    ]
    assert errors[0] == pytest.approx(errors[1])


def test_constant_labels_produce_trees_without_splits(matrix):
    model = Boosted(2, 3).fit(matrix.selectExpr("_features", "double(20.1) AS _label"))
    assert model.totalNumNodes == 2
    assert collect_predictions(model, matrix) == pytest.approx(20.1)


@pytest.mark.parametrize("shares", [{"row_share": 0.8}, {"feature_share": 0.8}])
def test_subsampling_falls_back_to_mllib(matrix, monkeypatch, shares):
    monkeypatch.setattr(
        boosting, "boost", lambda *_: pytest.fail("The sample was ignored.")
    )
    assert Boosted(1, 1, **shares).fit(matrix).getNumTrees == 1
