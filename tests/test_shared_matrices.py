"""Test that models trained on the same rows and features materialize their feature matrix once."""

import pytest

from griya.ml import model
from griya.ml.encoding import Features
from griya.ml.learners import Boosted, Forest
from griya.ml.model import PriceModel
from griya.ml.study import Study, Trial
from tests.support import assert_same_rows

FLOOR_FEATURES = Features(("lantai",), ())


@pytest.fixture(scope="module")
def study(spark):
    columns = (
        "id AS row_id",
        "id % 3 AS lantai",
        "id % 5 AS carport",
        "exp(20 + id % 3 + sin(id % 5)) AS harga",
    )
    return Study(spark.range(200).selectExpr(*columns), folds=2)


@pytest.fixture
def written(monkeypatch):
    matrices = []
    original_materialize = model.materialize

    def materialize_spy(df):
        matrices.append(df)
        return original_materialize(df)

    monkeypatch.setattr(model, "materialize", materialize_spy)
    return matrices


def test_learners_with_the_same_features_share_a_matrix(study, written):
    trials = [
        Trial(learner, features)
        for learner in (Forest(2, 2), Boosted(2, 2))
        for features in (FLOOR_FEATURES, study.features)
    ]
    models = study.fit(trials)
    assert len(written) == 2
    for trial, fitted_model in zip(trials, models, strict=True):
        assert (fitted_model.learner, tuple(fitted_model.encoding.names)) == (
            trial.learner,
            trial.features.numeric,
        )
        standalone_model = PriceModel.fit(
            trial.learner, fitted_model.encoding, study.training_rows
        )
        assert_same_rows(
            fitted_model.predict(study.test_rows),
            standalone_model.predict(study.test_rows),
        )
