"""Derive smaller random forests by pruning a fitted one.

When every feature is a candidate at each split, a node's split depends only on its rows. A forest
with a lower maximum depth or a larger minimum split size is therefore a pruned version of a larger
forest trained on the same bootstrap samples, and does not need to be fitted separately.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.operators.frames import summarize
from griya.sources.scratch import create_scratch_folder


class PruningParams(NamedTuple):
    """A node keeps its split if its depth is less than ``max_depth`` and it has at least ``min_split_rows`` rows."""

    max_depth: int
    min_split_rows: int


def evaluate_pruning(
    forest: RandomForestRegressionModel,
    pruning_params: Sequence[PruningParams],
    validation_df: DataFrame,
) -> list[float]:
    """Return the forest's MSE on ``validation_df`` for each pruning configuration, in a single pass.

    A row's leaf in the unpruned tree determines which node it reaches under every configuration.
    """
    label_col = forest.getLabelCol()
    prediction_cols = [f"cut_{i}" for i in range(len(pruning_params))]
    leaf_predictions_df = _leaf_predictions(
        _save_temp_forest(validation_df.sparkSession, forest)[1],
        pruning_params,
        prediction_cols,
    )
    scored_df = forest.transform(validation_df, {forest.leafCol: "leaves"}).withColumn(
        "row", F.monotonically_increasing_id()
    )
    row_leaves_df = scored_df.select(
        "row", label_col, F.posexplode(vector_to_array("leaves")).alias("tree", "leaf")
    )
    tree_predictions_df = row_leaves_df.withColumn("leaf", F.expr("int(leaf)")).join(
        leaf_predictions_df, ["tree", "leaf"]
    )
    predictions_df = summarize(
        tree_predictions_df,
        ["row", label_col],
        **{name: f"avg({name})" for name in prediction_cols},
    )
    return list(
        predictions_df.selectExpr(
            *(f"avg(pow({name} - {label_col}, 2))" for name in prediction_cols)
        ).first()
    )


def _leaf_predictions(
    nodes_df: DataFrame,
    pruning_params: Sequence[PruningParams],
    prediction_cols: Sequence[str],
) -> DataFrame:
    """Return each pruning configuration's prediction per ``tree`` and ``leaf``. Leaves are numbered left to right."""
    max_depths, min_split_rows = np.array(pruning_params).T

    def predict_leaves(tree: pa.Table) -> pa.Table:
        preorder_nodes = tree.sort_by("id")
        left, right, row_counts, predictions = (
            preorder_nodes[name].to_numpy()
            for name in ("leftChild", "rightChild", "rawCount", "prediction")
        )
        terminal_nodes = np.zeros((len(left), len(max_depths)), np.int64)
        level_nodes, depth = np.array([0]), 0
        while (parents := level_nodes[left[level_nodes] >= 0]).size:
            keep_split = (
                (terminal_nodes[parents] == parents[:, None])
                & (depth < max_depths)
                & (row_counts[parents, None] >= min_split_rows)
            )
            for children in (left[parents], right[parents]):
                terminal_nodes[children] = np.where(
                    keep_split, children[:, None], terminal_nodes[parents]
                )
            level_nodes = np.concatenate([left[parents], right[parents]])
            depth = depth + 1
        leaf_predictions = predictions[terminal_nodes[left < 0]]
        key_columns = {
            "tree": tree["treeID"][: len(leaf_predictions)],
            "leaf": np.arange(len(leaf_predictions), dtype=np.int32),
        }
        return pa.table(key_columns | dict(zip(prediction_cols, leaf_predictions.T)))

    fields = (
        f"nodeData.{name}"
        for name in ("id", "leftChild", "rightChild", "rawCount", "prediction")
    )
    schema = ", ".join(
        ["tree int", "leaf int", *(f"{name} double" for name in prediction_cols)]
    )
    return (
        nodes_df.select("treeID", *fields)
        .groupBy("treeID")
        .applyInArrow(predict_leaves, schema)
    )


def prune_small_splits(
    spark: SparkSession, forest: RandomForestRegressionModel, min_split_rows: int
) -> RandomForestRegressionModel:
    """Return a copy of the forest in which nodes with fewer than ``min_split_rows`` rows become leaves."""
    model_path, nodes_df = _save_temp_forest(spark, forest)
    pruned_path = f"{model_path}-pruned"
    spark.read.text(f"{model_path}/metadata").write.text(f"{pruned_path}/metadata")
    spark.read.parquet(f"{model_path}/treesMetadata").write.parquet(
        f"{pruned_path}/treesMetadata"
    )
    node = F.col("nodeData")
    leaf = node.withField("leftChild", F.lit(-1)).withField("rightChild", F.lit(-1))
    nodes_df.withColumn(
        "nodeData", F.when(node.rawCount < min_split_rows, leaf).otherwise(node)
    ).write.parquet(f"{pruned_path}/data")
    return RandomForestRegressionModel.load(pruned_path)


def _save_temp_forest(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> tuple[str, DataFrame]:
    """Save the forest to a scratch folder and return its path and a DataFrame of the saved nodes."""
    model_path = f"{create_scratch_folder(spark, 'forest')}/grown"
    forest.save(model_path)
    return model_path, spark.read.parquet(f"{model_path}/data")
