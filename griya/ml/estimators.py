"""MLlib estimators that wrap imputation, encoding and the learners for ``Pipeline`` and ``CrossValidator``.

An unfitted pipeline can be saved and loaded. A fitted pipeline contains only standard MLlib stages, so
``PipelineModel.load`` can read it without this library installed.
"""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from griya.ml.encoding import LOG_TARGET, Features, fit_encoding, build_projection_stage
from griya.ml.learners import LABEL_COL, FEATURES_COL, Boosted, Learner
from griya.ml.model import LEARNERS_BY_NAME, build_rupiah_stage
from griya.ml.split import filter_valid_prices
from griya.sources.scratch import materialize


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits exact medians, modes and categories; the fitted stage adds the feature vector.

    Columns with no values in the training data are omitted, and unseen categories are encoded as all zeros.
    """

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "filled with their median",
        TypeConverters.toListString,
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "filled with their mode, then one-hot",
        TypeConverters.toListString,
    )

    def __init__(self, features: Features = Features((), ())) -> None:
        super().__init__()
        self._set(
            numericCols=list(features.numeric),
            categoricalCols=list(features.categorical),
        )

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        column_groups = (
            tuple(self.getOrDefault(param))
            for param in (self.numericCols, self.categoricalCols)
        )
        encoding = fit_encoding(dataset, Features(*column_groups))
        cleanup_stage = build_projection_stage(
            f"* EXCEPT ({', '.join(encoding.work_columns)})"
        )
        return PipelineModel(
            [*encoding.stages(dataset.sparkSession, FEATURES_COL), cleanup_stage]
        )


class PriceRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a learner to the log prices of encoded rows; the fitted stage adds ``predicted_harga`` in rupiah.

    Rows without a positive, finite price are excluded from training. In a parameter grid, use
    ``describe`` to build the values of the ``learner`` parameter.
    """

    learner = Param(
        Params._dummy(),
        "learner",
        "the learner's name and settings, as JSON",
        TypeConverters.toString,
    )

    def __init__(self, learner: Learner = Boosted()) -> None:
        super().__init__()
        self._set(learner=self.describe(learner))

    @staticmethod
    def describe(learner: Learner) -> str:
        """Serialize a learner to JSON for the ``learner`` parameter."""
        return json.dumps([learner.name, asdict(learner)])

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        learner_name, params = json.loads(self.getOrDefault(self.learner))
        train_df = materialize(
            filter_valid_prices(dataset).selectExpr(
                FEATURES_COL, f"{LOG_TARGET} AS {LABEL_COL}"
            )
        )
        return PipelineModel(
            [
                LEARNERS_BY_NAME[learner_name](**params).fit(train_df),
                build_rupiah_stage(),
            ]
        )


def price_pipeline(features: Features, learner: Learner = Boosted()) -> Pipeline:
    """Build an unfitted pipeline that maps dataset columns to ``predicted_harga``."""
    return Pipeline(stages=[FeatureEncoder(features), PriceRegressor(learner)])
