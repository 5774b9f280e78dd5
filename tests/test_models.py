"""Tests for fitted models: held-out accuracy, save/load round trips and consistency with refits from scratch."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel

from griya.ml import learners
from griya.ml.encoding import Features, fit_encoding
from griya.ml.estimators import price_pipeline
from griya.ml.learners import Boosted, Forest
from griya.ml.model import PriceModel, get_pipeline_path
from griya.ml.study import Study
from griya.operators.feeds import normalize_feed
from griya.operators.frames import with_columns
from griya.plans.score import price_listings
from griya.schema import DataError
from griya.sources.tables import read_with_inferred_schema, read_city, read_table
from tests.support import assert_same_rows, create_df

LEARNER = Boosted(n_trees=3, max_depth=4)
FAST_LEARNERS = {
    "boosted": Boosted(n_trees=8, max_depth=6),
    "forest": Forest(n_trees=20, max_depth=8),
}


@pytest.fixture(scope="module")
def dataset(spark, planted_dir):
    return read_with_inferred_schema(spark, planted_dir, "engineered_dataset")


@pytest.fixture(scope="module")
def study(dataset):
    return Study(dataset, folds=2)


@pytest.fixture(scope="module")
def model(study):
    return study.fit_on_all_features(LEARNER)


@pytest.fixture(scope="module")
def training_prices(study):
    return np.array([row.harga for row in study.training_rows.collect()])


def compute_msle(predictions):
    return np.mean(
        (np.log1p(predictions.predicted_harga) - np.log1p(predictions.harga)) ** 2
    )


def test_multi_partition_fit_is_independent_of_cluster_parallelism(
    dataset, monkeypatch, configure
):
    predictions = []
    for cores in (2, 48):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        configure({"spark.sql.shuffle.partitions": str(cores)})
        partitioned_study = Study(dataset, partition_rows=300)
        assert partitioned_study.training_rows.rdd.getNumPartitions() == 4
        predictions.append(
            partitioned_study.fit_on_all_features(Forest(5, 4))
            .predict(dataset)
            .toArrow()
        )
    assert_same_rows(*predictions)


def test_multi_partition_shallow_forest_uses_less_memory_and_builds_same_trees(
    dataset, study, monkeypatch
):
    partitioned_study = Study(dataset, partition_rows=600)
    low_memory_forest = partitioned_study.fit_on_all_features(Forest(10, 8)).trees
    assert low_memory_forest.getMaxMemoryInMB() == 2
    assert (
        learners._statistics_mb(9, partitioned_study.training_rows)
        == learners._statistics_mb(8, study.training_rows)
        == 64
    )
    monkeypatch.setattr(learners, "_CACHED_STATISTICS_MB", 64)
    high_memory_forest = partitioned_study.fit_on_all_features(Forest(10, 8)).trees
    assert high_memory_forest.getMaxMemoryInMB() == 64
    assert (
        low_memory_forest.toDebugString.splitlines()[1:]
        == high_memory_forest.toDebugString.splitlines()[1:]
    )


def test_fit_is_independent_of_test_set_and_input_partitioning(dataset, study, model):
    is_test = f"row_id IN {tuple(row.row_id for row in study.test_rows.collect())}"
    perturbed_df = with_columns(
        dataset,
        harga=f"if({is_test}, 1, harga)",
        carport=f"if({is_test}, 99, carport)",
        kecamatan=f"if({is_test}, 'elsewhere', kecamatan)",
    )
    refitted = Study(perturbed_df.repartition(5)).fit_on_all_features(LEARNER)
    assert refitted.encoding == model.encoding
    assert_same_rows(refitted.predict(dataset), model.predict(dataset))


@pytest.mark.parametrize(
    "learner",
    [LEARNER, Forest(n_trees=2, max_depth=None, min_leaf_rows=40)],
    ids=["boosted", "forest"],
)
def test_reloaded_model_predictions_match_original(spark, study, tmp_path, learner):
    with pytest.raises(FileNotFoundError):
        PriceModel.load(spark, str(tmp_path))
    original = study.fit_on_all_features(learner)
    original.save(spark, str(tmp_path))
    reloaded = PriceModel.load(spark, str(tmp_path))
    assert reloaded.learner == learner
    assert_same_rows(
        reloaded.predict(study.test_rows), original.predict(study.test_rows)
    )


def test_saved_pipeline_matches_model_using_only_builtin_stages(
    spark, study, model, tmp_path
):
    model.save(spark, str(tmp_path))
    loaded = PipelineModel.load(get_pipeline_path(spark, str(tmp_path)))
    assert all(
        type(stage).__module__.startswith("pyspark.ml.") for stage in loaded.stages
    )
    edge_case_df = with_columns(
        study.test_rows,
        kecamatan="if(row_id % 2 = 0, 'unseen', NULL)",
        luas_tanah="double('nan')",
    )
    for df in (study.test_rows, edge_case_df):
        assert_same_rows(loaded.transform(df), model.predict(df))
    assert loaded.transform(edge_case_df).columns == [
        *edge_case_df.columns,
        "predicted_harga",
    ]


def test_pipeline_save_load_round_trip_before_and_after_fit(study, model, tmp_path):
    price_pipeline(study.features, LEARNER).save(str(tmp_path / "unfitted"))
    Pipeline.load(str(tmp_path / "unfitted")).fit(study.training_rows).save(
        str(tmp_path / "fitted")
    )
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    assert_same_rows(loaded.transform(study.test_rows), model.predict(study.test_rows))


def test_categorical_values_allow_special_characters_and_placeholders(spark):
    names = ["__THIS__", "it's", "${x}", "\\"]
    houses = create_df(
        spark,
        ((name, 10.0**i) for i, name in enumerate(names, 8)),
        "kecamatan string, harga double",
    )
    predictions = (
        price_pipeline(Features((), ("kecamatan",)), Boosted(1, 3))
        .fit(houses)
        .transform(houses)
    )
    assert all(
        row.predicted_harga == pytest.approx(row.harga) for row in predictions.collect()
    )


def test_scoring_does_not_require_label_and_ignores_extra_columns(
    spark, hostile_dir, model
):
    raw_df = read_table(spark, hostile_dir, "broker_listings")
    city = read_city(spark, hostile_dir)
    predictions = price_listings(normalize_feed(raw_df, "broker"), model, city)
    assert_same_rows(
        price_listings(
            normalize_feed(with_columns(raw_df.drop("harga"), extra="1"), "broker"),
            model,
            city,
        ),
        predictions,
    )
    prices = [row.predicted_harga for row in predictions.collect()]
    assert len(prices) == raw_df.count()
    assert all(0 < price < math.inf for price in prices)


@pytest.mark.parametrize(
    "learner", [LEARNER, Forest(n_trees=3, max_depth=4)], ids=["boosted", "forest"]
)
def test_cross_validation_matches_refitting_each_fold_from_scratch(study, learner):
    for fold, error in enumerate(study.cross_validate(learner).by_fold):
        train_df = study.training_rows.where(f"fold <> {fold}")
        fold_model = PriceModel.fit(
            learner, fit_encoding(train_df, study.features), train_df
        )
        assert error == pytest.approx(
            compute_msle(
                fold_model.predict(
                    study.training_rows.where(f"fold = {fold}")
                ).toPandas()
            )
        )


def test_constant_label_gives_zero_feature_importance(spark):
    constant_df = spark.range(20).selectExpr(
        "id AS row_id", "1e9 AS harga", "1.0D AS lantai"
    )
    constant_model = Study(constant_df).fit_on_all_features(LEARNER)
    assert [tuple(row) for row in constant_model.importances(spark).collect()] == [
        ("lantai", 0.0, 1)
    ]


def test_study_raises_on_too_few_rows(dataset):
    with pytest.raises(DataError, match="too few"):
        Study(dataset.limit(1))
    small_study = Study(dataset.orderBy("row_id").limit(4))
    with pytest.raises(DataError, match="cannot fill 5 folds"):
        small_study.cross_validate(LEARNER)
