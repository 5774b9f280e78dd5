"""Random forest and gradient boosting learners, their search spaces, and their MLlib parameter mappings."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import ClassVar

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from griya.ml import boosting
from griya.ml.pruning import PruningParams, evaluate_pruning, prune_small_splits
from griya.ml.split import SEED

FEATURES_COL = "_features"
LABEL_COL = "_label"
PREDICTION_COL = "_prediction"

# Schema of both learners' hyperparameter columns in result tables.
PARAMETER_SCHEMA = (
    "n_trees int, max_depth int, min_split_rows int, min_leaf_rows int, "
    "learning_rate double, row_share double, feature_share double"
)

# Maximum depth that MLlib supports; used in place of unlimited depth.
MAX_TREE_DEPTH = 30

# Beyond this depth, caching each row's node ID is faster than sending the trees to every task.
_SHALLOW_TREE_DEPTH = 10

# A forest grows many nodes at once, so its memory per task is capped; boosting can afford finer bins.
_SPLIT_STATISTICS_MB = 64
_FOREST_BINS = 32
_BOOSTED_BINS = 128

# Split statistics are updated by random access, which is much faster when they fit in the CPU cache.
# Up to this depth, the statistics for a whole tree level fit.
_CACHED_STATISTICS_MB = 2
_CACHED_DEPTH = 8

# Jobs that MLlib runs to count the rows and bin the features, and its checkpoint interval in trees.
_SETUP_JOBS = 4
_TREES_PER_CHECKPOINT = 10

_COMMON_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": LABEL_COL,
    "predictionCol": PREDICTION_COL,
    "seed": SEED,
}


@dataclass(frozen=True)
class Recipe:
    """All hyperparameters that determine a fit. Trees are boosted if ``learning_rate`` is set, otherwise bagged."""

    n_trees: int
    max_depth: int
    bins: int
    seed: int
    min_split_rows: int = 2
    min_leaf_rows: int = 1
    learning_rate: float | None = None
    row_share: float = 1.0
    feature_share: float = 1.0

    @property
    def family(self) -> "Recipe":
        """Grouping key for candidates that can share a fit. A forest's bootstrap samples depend on ``n_trees``."""
        return (
            replace(self, n_trees=0)
            if self.learning_rate
            else replace(self, max_depth=0, min_split_rows=0)
        )

    @property
    def spark_jobs(self) -> int:
        """Estimated Spark job count: one per level of each boosted tree, or one per level of the whole forest.

        A forest needs more jobs when a level's nodes exceed the memory budget for one pass.
        """
        if self.learning_rate:
            return (
                _SETUP_JOBS
                + self.n_trees * self.max_depth
                + self.n_trees // _TREES_PER_CHECKPOINT
            )
        return _SETUP_JOBS + self.max_depth

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the total node count across all trees."""
        return 2 * self.n_trees * min(2**self.max_depth, n_rows)


def _statistics_mb(depth: int, train_df: DataFrame) -> int:
    """Return a forest's memory budget per pass in MB. It affects the number of passes but not the fitted trees.

    Small passes only help if their work outweighs the job overhead, which rules out deep trees and a single partition.
    """
    use_small_passes = depth <= _CACHED_DEPTH and train_df.rdd.getNumPartitions() > 1
    return _CACHED_STATISTICS_MB if use_small_passes else _SPLIT_STATISTICS_MB


@dataclass(frozen=True)
class Forest:
    """Bagged regression trees in which every feature is a candidate at each split."""

    n_trees: int = 100
    max_depth: int | None = 10
    min_split_rows: int = 2
    min_leaf_rows: int = 1

    name: ClassVar[str] = "forest"

    # Hyperparameter values sampled by the coarse search.
    space: ClassVar[dict[str, tuple]] = {
        "n_trees": (100, 150, 200, 250),
        "max_depth": (10, 15, 20, None),
        "min_split_rows": (2, 5, 10),
        "min_leaf_rows": (1, 2, 4),
    }

    def recipe(self) -> Recipe:
        """Return the effective hyperparameters for tuning. Equivalent forests have the same recipe."""
        depth = min(self.max_depth or MAX_TREE_DEPTH, MAX_TREE_DEPTH)
        min_split_rows = max(self.min_split_rows, 2 * self.min_leaf_rows)
        return Recipe(
            self.n_trees, depth, _FOREST_BINS, SEED, min_split_rows, self.min_leaf_rows
        )

    def fit(self, train_df: DataFrame) -> RandomForestRegressionModel:
        """Fit the forest. MLlib has no minimum split size, so ``min_split_rows`` is enforced by post-pruning."""
        depth = self.recipe().max_depth
        forest = RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="all",
            maxBins=_FOREST_BINS,
            maxMemoryInMB=_statistics_mb(depth, train_df),
            cacheNodeIds=depth > _SHALLOW_TREE_DEPTH,
            **_COMMON_PARAMS,
        ).fit(train_df)
        needs_pruning = self.min_split_rows > 2 * self.min_leaf_rows
        return (
            prune_small_splits(train_df.sparkSession, forest, self.min_split_rows)
            if needs_pruning
            else forest
        )

    @staticmethod
    def covering(candidates: Sequence["Forest"]) -> "Forest":
        """Return a forest that can be pruned to any candidate: the greatest depth and the smallest split size."""
        return replace(
            candidates[0],
            max_depth=max(candidate.recipe().max_depth for candidate in candidates),
            min_split_rows=2,
        )

    @staticmethod
    def validation_errors(
        candidates: Sequence["Forest"], train_df: DataFrame, left_out: DataFrame
    ) -> list[float]:
        """Return each candidate's MSE on the validation set ``left_out`` by pruning a single fitted forest."""
        pruning_params = [
            PruningParams(candidate.recipe().max_depth, candidate.min_split_rows)
            for candidate in candidates
        ]
        return evaluate_pruning(
            Forest.covering(candidates).fit(train_df), pruning_params, left_out
        )


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted regression trees with squared loss."""

    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 1.0
    feature_share: float = 1.0

    name: ClassVar[str] = "boosted"

    # Hyperparameter values sampled by the coarse search.
    space: ClassVar[dict[str, tuple]] = {
        "n_trees": (150, 200, 250, 300),
        "max_depth": (4, 6, 8),
        "learning_rate": (0.02, 0.05, 0.1),
        "row_share": (0.8, 0.9, 1.0),
        "feature_share": (0.8, 1.0),
    }

    def recipe(self) -> Recipe:
        """Return the effective hyperparameters for tuning."""
        return Recipe(**asdict(self), bins=_BOOSTED_BINS, seed=SEED)

    def fit(self, train_df: DataFrame) -> GBTRegressionModel:
        """Fit the ensemble. MLlib fits trees to twice the residual, so the step size is half the learning rate."""
        estimator = GBTRegressor(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=(
                "all" if self.feature_share == 1 else str(self.feature_share)
            ),
            lossType="squared",
            maxBins=_BOOSTED_BINS,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            **_COMMON_PARAMS,
        )
        return (
            boosting.boost(estimator, train_df)
            if boosting.suits(estimator, train_df)
            else estimator.fit(train_df)
        )

    @staticmethod
    def covering(candidates: Sequence["Boosted"]) -> "Boosted":
        """Return the candidate with the most trees; every other candidate is a prefix of it."""
        return max(candidates, key=lambda candidate: candidate.n_trees)

    @staticmethod
    def validation_errors(
        candidates: Sequence["Boosted"], train_df: DataFrame, left_out: DataFrame
    ) -> list[float]:
        """Return each candidate's MSE on the validation set ``left_out`` from prefixes of a single fitted ensemble."""
        errors = (
            Boosted.covering(candidates)
            .fit(train_df)
            .evaluateEachIteration(left_out, "squared")
        )
        return [errors[candidate.n_trees - 1] for candidate in candidates]


Learner = Forest | Boosted
LEARNERS = (Forest, Boosted)
