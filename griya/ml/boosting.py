"""Histogram-based gradient boosting for large datasets, with histograms aggregated over blocks of binned rows.

MLlib scans every feature of every row at each level of each tree. This module packs the one-hot indicators of a
categorical column into one bin index and uses histogram subtraction: only the smaller of two sibling nodes is
aggregated, and the other is derived from their parent. It uses MLlib's split thresholds and returns a standard
MLlib model. Ties in gain go to the first candidate split.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from griya.ml import histograms
from griya.ml.encoding import INDICATOR_PREFIX
from griya.ml.histograms import Splits
from griya.operators.frames import create_small_df
from griya.sources import files
from griya.sources.scratch import create_scratch_folder, get_shared_folder

# Limit the size of the histograms that a task returns and of the dense batches that it reads.
_MAX_TREE_DEPTH = 8
_MAX_FEATURES = 500

# Rows per task needed to justify the scheduling overhead, and Arrow batches per block.
_TASK_ROWS = 200_000
_BATCHES_PER_BLOCK = 5

# Relative tolerance for tied gains; smaller differences come from floating-point summation order.
_GAIN_TOLERANCE = 1e-9

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _SplitCandidate(NamedTuple):
    """A split that routes bins ``low`` to ``high`` of a column to the left child. Indicators have no threshold."""

    feature: int
    column: int
    low: int
    high: int
    threshold: float | None


class _TreeLevel(NamedTuple):
    """Per-node target statistics (count, sum, sum of squares), chosen candidate index (-1 if unsplit) and gain."""

    totals: np.ndarray
    chosen: np.ndarray
    gains: np.ndarray


def suits(estimator: GBTRegressor, train_df: DataFrame) -> bool:
    """Return whether ``boost`` should handle this fit. Single-partition and subsampled fits are left to MLlib."""
    ml_attr = train_df.schema[estimator.getFeaturesCol()].metadata.get("ml_attr", {})
    attrs_by_type = ml_attr.get("attrs", {})
    return (
        estimator.getSubsamplingRate() == 1
        and estimator.getFeatureSubsetStrategy() == "all"
        and 1 <= estimator.getMaxDepth() <= _MAX_TREE_DEPTH
        and 1 <= ml_attr.get("num_attrs", 0) <= _MAX_FEATURES
        and "nominal" not in attrs_by_type
        and all(
            attr.get("name", "").startswith(INDICATOR_PREFIX)
            for attr in attrs_by_type.get("binary", ())
        )
        and train_df.rdd.getNumPartitions() > 1
    )


def boost(estimator: GBTRegressor, train_df: DataFrame) -> GBTRegressionModel:
    """Train the equivalent of ``estimator.fit(train_df)`` with squared loss. Requires ``suits`` to be true."""
    spark = train_df.sparkSession
    n_rows, n_features, thresholds = _find_thresholds(estimator, train_df)
    groups = _indicator_groups(estimator, train_df)
    candidates = _build_split_candidates(thresholds, groups)
    if not candidates:
        return estimator.fit(train_df)
    bins_per_column = [len(values) + 1 for values in (*thresholds.values(), *groups)]
    n_partitions = min(spark.sparkContext.defaultParallelism, -(-n_rows // _TASK_ROWS))
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    get_shared_folder(spark)
    blocks = _build_blocks(
        estimator,
        train_df,
        thresholds,
        groups,
        np.min_scalar_type(max(bins_per_column)),
        n_partitions,
    )
    nodes, cached_rdds, checkpointed_rdds = [], [], []
    try:
        for tree_id, weight in enumerate(weights):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if (tree_id + 1) % estimator.getCheckpointInterval() == 0:
                blocks.checkpoint()
            levels, path = _grow_tree(
                blocks, bins_per_column, candidates, estimator.getMaxDepth()
            )
            nodes += (
                {"treeID": tree_id, "nodeData": node}
                for node in _to_mllib_nodes(levels, candidates)
            )
            if blocks.isCheckpointed():
                checkpointed_rdds.append(blocks)
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            while len(checkpointed_rdds) > 1:
                files.remove_checkpoint(spark, checkpointed_rdds.pop(0))
            # The first tree is fitted to the labels, and each later one to twice the residuals.
            count, total, _ = levels[-1].totals.T
            scale, step = (2.0, 2.0) if tree_id == 0 else (1.0, 2 * weight)
            blocks = blocks.map(
                partial(
                    histograms.update_residuals,
                    path,
                    scale,
                    step * total / np.maximum(count, 1),
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        for rdd in checkpointed_rdds:
            files.remove_checkpoint(spark, rdd)
    return _build_mllib_model(spark, estimator, n_features, weights, nodes)


def _find_thresholds(
    estimator: GBTRegressor, train_df: DataFrame
) -> tuple[int, int, dict[int, list[float]]]:
    """Return the row count, the feature count and MLlib's candidate thresholds for each continuous feature."""
    jvm = train_df.sparkSession._jvm

    def get_scala_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.{name}$"), "MODULE$")

    estimator._transfer_params_to_java()
    java_estimator = estimator._java_obj
    features_field = train_df._jdf.schema().apply(estimator.getFeaturesCol())
    instances = get_scala_object("ml.util.DatasetUtils").extractInstances(
        java_estimator, train_df._jdf, jvm.scala.Option.empty()
    )
    categorical = get_scala_object("ml.util.MetadataUtils").getCategoricalFeatures(
        features_field
    )
    strategy = java_estimator.getOldBoostingStrategy(
        categorical, get_scala_object("mllib.tree.configuration.Algo").Regression()
    )
    metadata = get_scala_object("ml.tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, strategy.treeStrategy(), 1, "all"
    )
    splits = get_scala_object("ml.tree.impl.RandomForest").findSplits(
        instances, metadata, estimator.getSeed()
    )
    continuous = filter(metadata.isContinuous, range(metadata.numFeatures()))
    return (
        metadata.numExamples(),
        metadata.numFeatures(),
        {i: [split.threshold() for split in splits[i]] for i in continuous},
    )


def _indicator_groups(estimator: GBTRegressor, train_df: DataFrame) -> list[list[int]]:
    """Group one-hot feature indices by categorical column. Each row has at most one indicator set per group."""
    groups = defaultdict(list)
    for attr in (
        train_df.schema[estimator.getFeaturesCol()]
        .metadata["ml_attr"]
        .get("attrs", {})
        .get("binary", ())
    ):
        groups[attr["name"].rpartition("_")[0]].append(attr["idx"])
    return list(groups.values())


def _build_split_candidates(
    thresholds: dict[int, list[float]], groups: Sequence[Sequence[int]]
) -> list[_SplitCandidate]:
    """Return all candidate splits, sorted by feature and threshold."""
    candidates = [
        _SplitCandidate(feature, column, 0, bin_index, threshold)
        for column, (feature, bin_edges) in enumerate(thresholds.items())
        for bin_index, threshold in enumerate(bin_edges)
    ]
    for column, group in enumerate(groups, start=len(thresholds)):
        candidates += (
            _SplitCandidate(feature, column, bin_index, bin_index, None)
            for bin_index, feature in enumerate(group, start=1)
        )
    return sorted(candidates)


def _build_blocks(
    estimator: GBTRegressor,
    train_df: DataFrame,
    thresholds: dict[int, list[float]],
    groups: Sequence[Sequence[int]],
    bin_dtype: np.dtype,
    n_partitions: int,
) -> RDD:
    """Convert the rows to blocks of bin indices and labels, distributed evenly over ``n_partitions``."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            values = batch[0].flatten().to_numpy().reshape(len(batch), -1)
            bins = [
                np.searchsorted(bin_edges, values[:, feature])
                for feature, bin_edges in thresholds.items()
            ]
            bins += [
                (values[:, group] * np.arange(1, len(group) + 1)).max(axis=1)
                for group in groups
            ]
            buffers = (
                np.array(bins).astype(bin_dtype).tobytes(),
                batch[1].to_numpy().tobytes(),
            )
            yield pa.record_batch(
                [[buffer] for buffer in buffers], names=["codes", "labels"]
            )

    def concat_batches(
        batches: Iterator[tuple[bytes, bytes]],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        n_columns = len(thresholds) + len(groups)
        for chunk in batched(batches, _BATCHES_PER_BLOCK):
            bins = np.hstack(
                [
                    np.frombuffer(bins, bin_dtype).reshape(n_columns, -1)
                    for bins, _ in chunk
                ]
            )
            yield bins, np.concatenate([np.frombuffer(labels) for _, labels in chunk])

    dense_df = train_df.select(
        vector_to_array(estimator.getFeaturesCol()),
        train_df[estimator.getLabelCol()].cast("double"),
    )
    return (
        dense_df.mapInArrow(bin_batches, "codes binary, labels binary")
        .repartition(n_partitions)
        .rdd.mapPartitions(concat_batches)
    )


def _grow_tree(
    blocks: RDD,
    bins_per_column: Sequence[int],
    candidates: Sequence[_SplitCandidate],
    depth: int,
) -> tuple[list[_TreeLevel], list[Splits]]:
    """Grow a tree with one pass over the data per level. An unsplit node routes all its rows to its left child."""
    columns, lows, highs = np.array([(c.column, c.low, c.high) for c in candidates]).T
    offsets = np.cumsum([0, *bins_per_column])[columns]
    levels, path = [], []
    nodes_to_aggregate = np.array([0])
    level_hists = None
    for _ in range(depth):
        aggregated_hists = blocks.mapPartitions(
            partial(
                histograms.compute_node_histograms,
                tuple(path),
                nodes_to_aggregate,
                bins_per_column,
            )
        ).reduce(np.add)
        if level_hists is None:
            level_hists = aggregated_hists
        else:
            level_hists = np.repeat(level_hists - aggregated_hists, 2, axis=0)
            level_hists[nodes_to_aggregate] = aggregated_hists
            level_hists[level_hists[:, :, 0] == 0] = 0
        prefix_sums = np.pad(level_hists.cumsum(axis=1), ((0, 0), (1, 0), (0, 0)))
        totals = prefix_sums[:, bins_per_column[0]]
        left_totals = (
            prefix_sums[:, offsets + highs + 1] - prefix_sums[:, offsets + lows]
        )
        best_splits, gains = _find_best_splits(totals, left_totals)
        if levels:
            best_splits[np.repeat(levels[-1].chosen < 0, 2)] = -1
        is_split = best_splits >= 0
        node_indices = np.arange(len(best_splits))
        levels.append(_TreeLevel(totals, best_splits, gains))
        low = np.where(is_split, lows[best_splits], 0)
        high = np.where(is_split, highs[best_splits], max(bins_per_column))
        path.append((columns[best_splits], low, high))
        left_child_totals = np.where(
            is_split[:, None], left_totals[node_indices, best_splits], totals
        )
        nodes_to_aggregate = 2 * node_indices + (
            2 * left_child_totals[:, 0] > totals[:, 0]
        )
    leaf_totals = np.stack(
        [left_child_totals, totals - left_child_totals], axis=1
    ).reshape(-1, 3)
    return [
        *levels,
        _TreeLevel(
            leaf_totals, np.full(len(leaf_totals), -1), np.zeros(len(leaf_totals))
        ),
    ], path


def _find_best_splits(
    totals: np.ndarray, left_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best candidate index by variance reduction (-1 if none reduces it) and its gain."""
    count, total = totals[:, :1], totals[:, 1:2]
    n_left = left_totals[:, :, 0]
    n_right = count - left_totals[:, :, 0]
    mean_diff = left_totals[:, :, 1] / np.maximum(n_left, 1) - (
        total - left_totals[:, :, 1]
    ) / np.maximum(n_right, 1)
    gains = n_left * n_right * (mean_diff / np.maximum(count, 1)) ** 2
    best_gains = gains.max(axis=1)
    best_splits = (gains >= best_gains[:, None] * (1 - _GAIN_TOLERANCE)).argmax(axis=1)
    has_gain = best_gains > np.finfo(float).eps * np.abs(totals[:, 2]) / np.maximum(
        totals[:, 0], 1
    )
    return np.where(has_gain, best_splits, -1), best_gains


def _to_mllib_nodes(
    levels: Sequence[_TreeLevel], candidates: Sequence[_SplitCandidate]
) -> list[dict[str, object]]:
    """Convert a tree to a preorder list of nodes in MLlib's persistence format."""
    nodes: list[dict[str, object]] = []

    def add_subtree(depth: int, node_index: int) -> int:
        level = levels[depth]
        count, total, sum_squares = stats = level.totals[node_index].tolist()
        node = {
            "id": len(nodes),
            "prediction": total / count,
            "impurity": max(0.0, (sum_squares - total * total / count) / count),
            "impurityStats": stats,
            "rawCount": int(count),
            "gain": -1.0,
            "leftChild": -1,
            "rightChild": -1,
            "split": {
                "featureIndex": -1,
                "leftCategoriesOrThreshold": [],
                "numCategories": -1,
            },
        }
        nodes.append(node)
        if level.chosen[node_index] >= 0:
            feature, *_, threshold = candidates[level.chosen[node_index]]
            split_value, n_categories = (
                (1.0, 2) if threshold is None else (threshold, -1)
            )
            node["split"] = {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": [split_value],
                "numCategories": n_categories,
            }
            node["gain"] = float(level.gains[node_index])
            node["leftChild"], node["rightChild"] = add_subtree(
                depth + 1, 2 * node_index
            ), add_subtree(depth + 1, 2 * node_index + 1)
        return node["id"]

    add_subtree(0, 0)
    return nodes


def _build_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    n_features: int,
    weights: Sequence[float],
    nodes: Sequence[dict],
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""

    def build_metadata(
        class_name: str, params: dict[str, object], **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    model_path = create_scratch_folder(spark, "boosted")
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=n_features, numTrees=len(weights)
    )
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": estimator.getMaxDepth()}
    )
    tree_rows = (
        {"treeID": tree_id, "metadata": tree_metadata, "weights": weight}
        for tree_id, weight in enumerate(weights)
    )
    create_small_df(spark, [{"value": model_metadata}], "value string").write.text(
        f"{model_path}/metadata"
    )
    create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    ).write.parquet(f"{model_path}/treesMetadata")
    create_small_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{model_path}/data")
    return GBTRegressionModel.load(model_path)
