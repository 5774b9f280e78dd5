"""A fitted price model that bundles imputation, encoding and a tree ensemble."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from griya.ml.encoding import LOG_TARGET, Encoding, build_projection_stage
from griya.ml.learners import LABEL_COL, LEARNERS, PREDICTION_COL, FEATURES_COL, Learner
from griya.operators.frames import create_small_df
from griya.operators.outliers import Fences
from griya.sources import files
from griya.sources.scratch import materialize
from griya.sources.store import VersionedFolder

LEARNERS_BY_NAME = {learner_cls.name: learner_cls for learner_cls in LEARNERS}


def build_training_matrix(rows: DataFrame, encoding: Encoding, *kept: str) -> DataFrame:
    """Build the training DataFrame: the ``kept`` columns, feature vectors and log-price labels.

    A fit runs hundreds of Spark jobs, and each would send the input's lineage to every task, even
    if the input were cached. A reliable checkpoint truncates that lineage.
    """
    return materialize(
        encoding.with_vector(rows, FEATURES_COL).selectExpr(
            *kept, FEATURES_COL, f"{LOG_TARGET} AS {LABEL_COL}"
        )
    )


def build_rupiah_stage(intermediate_cols: Sequence[str] = ()) -> Transformer:
    """Build the final stage, which adds ``predicted_harga`` in rupiah and drops the intermediate columns."""
    drop_cols = ", ".join([*intermediate_cols, FEATURES_COL, PREDICTION_COL])
    return build_projection_stage(
        f"* EXCEPT ({drop_cols})", predicted_harga=f"expm1({PREDICTION_COL})"
    )


@dataclass(frozen=True)
class PriceModel:
    """Predicts ln(1 + price) from dataset columns and converts the result to rupiah.

    ``fences`` optionally records the outlier bounds applied to the training data.
    """

    learner: Learner
    encoding: Encoding
    trees: GBTRegressionModel | RandomForestRegressionModel
    fences: Fences | None = None

    @classmethod
    def fit(
        cls,
        learner: Learner,
        encoding: Encoding,
        rows: DataFrame,
        train_df: DataFrame | None = None,
    ) -> "PriceModel":
        """Fit ``learner`` on the same rows that ``encoding`` was fitted on.

        Pass the result of ``build_training_matrix`` as ``train_df`` to reuse it across fits.
        """
        return cls(
            learner,
            encoding,
            learner.fit(
                build_training_matrix(rows, encoding) if train_df is None else train_df
            ),
        )

    def pipeline(self, spark: SparkSession) -> PipelineModel:
        """Return the model as standard MLlib stages, which run in any Spark application without this library."""
        return PipelineModel(
            [
                *self.encoding.stages(spark, FEATURES_COL),
                self.trees,
                build_rupiah_stage(self.encoding.work_columns),
            ]
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_harga``. Only the feature columns are read; the price column is not required."""
        return self.pipeline(rows.sparkSession).transform(rows.drop("predicted_harga"))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by importance, measured as each feature's fraction of the total impurity reduction."""
        feature_importances = zip(
            self.encoding.names,
            self.trees.featureImportances.toArray().tolist(),
            strict=True,
        )
        ranked = sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
        rows = (
            {"feature": feature, "importance": importance, "importance_rank": rank}
            for rank, (feature, importance) in enumerate(ranked, start=1)
        )
        return create_small_df(
            spark, rows, "feature string, importance double, importance_rank int"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as a new version in ``folder``. Partially written versions are never loaded.

        ``PipelineModel.load`` can read the version's ``pipeline`` folder; ``get_pipeline_path`` returns its path.
        """
        metadata = {
            "model": self.learner.name,
            "learner": asdict(self.learner),
            "encoding": asdict(self.encoding),
            "fences": self.fences and asdict(self.fences),
        }
        with VersionedFolder(spark, folder).new_version() as version_path:
            self.pipeline(spark).save(f"{version_path}/pipeline")
            files.write_text(
                spark, f"{version_path}/model.json", json.dumps(metadata, indent=2)
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PriceModel":
        """Load the latest model version from ``folder``. The training data is not needed."""
        version_path = VersionedFolder(spark, folder).latest_folder()
        metadata = json.loads(files.read_text(spark, f"{version_path}/model.json"))
        learner = LEARNERS_BY_NAME[metadata["model"]](**metadata["learner"])
        *_, trees, _ = PipelineModel.load(f"{version_path}/pipeline").stages
        fences = Fences(**metadata["fences"]) if metadata.get("fences") else None
        return cls(learner, Encoding(**metadata["encoding"]), trees, fences)


def get_pipeline_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the MLlib ``PipelineModel`` for the latest model version in ``folder``."""
    return f"{VersionedFolder(spark, folder).latest_folder()}/pipeline"
