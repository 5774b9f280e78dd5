"""Cross-validate, fit and test multiple models on a shared dataset split."""

import logging
import math
import statistics
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from griya.functions.sql import quote_identifier
from griya.ml.encoding import (
    ALL_ROWS,
    LOG_TARGET,
    Encoding,
    Features,
    fit_encoding,
    fit_encodings,
)
from griya.ml.learners import Learner
from griya.ml.model import PriceModel, build_training_matrix
from griya.ml.split import FOLDS, split_rows
from griya.schema import DataError, id_columns
from griya.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from griya.sources.scratch import materialize

log = logging.getLogger(__name__)

T = TypeVar("T")

# Each tree level scans every partition, so partitions should be large enough to amortize task overhead.
PARTITION_ROWS = 100_000

# In-flight rows needed to saturate one core. At least two fits run concurrently to overlap idle time.
_ROWS_PER_CORE = 3 * PARTITION_ROWS


class Trial(NamedTuple):
    """A learner and the feature set to train it on."""

    learner: Learner
    features: Features


class FoldErrors(NamedTuple):
    """The mean squared error of ln(1 + price) on each fold."""

    by_fold: tuple[float, ...]

    @property
    def mean(self) -> float:
        """The unweighted mean across folds."""
        return statistics.fmean(self.by_fold)

    @property
    def deviation(self) -> float:
        """The sample standard deviation across folds."""
        return statistics.stdev(self.by_fold)


class Study:
    """Checkpoints a dataset split and fits MLlib models on its full training set.

    Partitioning and row order depend only on the row ids and row count. This makes MLlib's internal
    sampling, and therefore each model, independent of the input layout and the cluster. Test rows
    are never used in training and are accessed through ``test_rows``.
    """

    def __init__(
        self,
        dataset: DataFrame,
        folds: int = FOLDS,
        partition_rows: int = PARTITION_ROWS,
    ) -> None:
        self.spark = dataset.sparkSession
        self.features = Features.of(dataset.columns)
        id_cols = id_columns(dataset.columns)
        columns = [
            *id_cols,
            "harga",
            *self.features.numeric,
            *self.features.categorical,
        ]
        split = split_rows(dataset.select(*map(quote_identifier, columns)), folds)
        if split.n_train == 0:
            raise DataError(
                "There are too few listings with a usable price to train on."
            )
        log.info("Holding out %d rows and training on %d.", split.n_test, split.n_train)
        partitioned_df = split.rows.repartition(
            math.ceil(split.n_train / partition_rows), *id_cols
        )
        self.split = replace(
            split, rows=materialize(partitioned_df.sortWithinPartitions(*id_cols))
        )
        self.training_rows = self.split.rows.filter("fold IS NOT NULL")
        self.test_rows = self.split.rows.filter("fold IS NULL")
        self._encodings: dict[int, Encoding] = {}

    def side_by_side(self, fit_tasks: Iterable[Callable[[], T]]) -> list[T]:
        """Run fits with enough concurrency to saturate the cores and return their results in order.

        MLlib caches several copies of the training data for each fit's hundreds of passes. Higher
        concurrency would only spill those caches to disk, so fewer fits run at once on large datasets.
        """
        target_concurrency = math.ceil(
            self.spark.sparkContext.defaultParallelism
            * _ROWS_PER_CORE
            / self.split.n_train
        )
        return run_concurrently(
            self.spark,
            fit_tasks,
            min(max(2, target_concurrency), MAX_CONCURRENT_ACTIONS),
        )

    def fit(self, trials: Sequence[Trial]) -> list[PriceModel]:
        """Fit the trials concurrently on all training rows. Trials with the same features share a matrix."""
        if ALL_ROWS not in self._encodings:
            self._encodings[ALL_ROWS] = fit_encoding(self.training_rows, self.features)
        encodings = {
            features: self._encodings[ALL_ROWS].restricted_to(features)
            for _, features in trials
        }
        matrix_tasks = [
            partial(build_training_matrix, self.training_rows, encoding)
            for encoding in encodings.values()
        ]
        matrices = dict(zip(encodings, run_concurrently(self.spark, matrix_tasks)))
        fit_tasks = [
            partial(
                PriceModel.fit,
                learner,
                encodings[features],
                self.training_rows,
                matrices[features],
            )
            for learner, features in trials
        ]
        return self.side_by_side(fit_tasks)

    def fit_on_all_features(self, learner: Learner) -> PriceModel:
        """Fit one learner on all training rows and all of the dataset's features."""
        return self.fit([Trial(learner, self.features)])[0]

    def cross_validate(self, learner: Learner) -> FoldErrors:
        """Run k-fold cross-validation for one learner and return the error on each fold."""

        def evaluate_fold(fold: int, encoding: Encoding) -> float:
            model = PriceModel.fit(
                learner, encoding, self.training_rows.filter(f"fold <> {fold}")
            )
            predictions = model.predict(self.training_rows.filter(f"fold = {fold}"))
            return predictions.selectExpr(
                f"avg(pow(log1p(predicted_harga) - {LOG_TARGET}, 2))"
            ).first()[0]

        fold_tasks = [
            partial(evaluate_fold, *fold_args)
            for fold_args in enumerate(self.fold_encodings())
        ]
        return FoldErrors(tuple(self.side_by_side(fold_tasks)))

    def fold_encodings(self) -> list[Encoding]:
        """Return each fold's out-of-fold encoding. The same passes also fit the full training set's encoding."""
        if self.split.n_train < self.split.folds:
            raise DataError(
                f"{self.split.n_train} training rows cannot fill {self.split.folds} folds."
            )
        if 0 not in self._encodings:
            held_out_folds = range(ALL_ROWS, self.split.folds)
            fold_training_df = self.training_rows.selectExpr(
                "*",
                f"explode(sequence({held_out_folds[0]}, {held_out_folds[-1]})) AS _left_out",
            ).filter("fold <> _left_out")
            self._encodings.update(
                fit_encodings(
                    fold_training_df, self.features, "_left_out", held_out_folds
                )
            )
        return [self._encodings[fold] for fold in range(self.split.folds)]
