"""Tests for model training, persistence, selection and tuning on synthetic data with a known linear signal."""

import json
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendcast.columns import FUTURE_CLASS, FUTURE_VALUE, TEST, TRAIN, VALIDATE
from spendcast.models import forests, insights, logistic
from spendcast.models.encoding import FEATURES, Encoding, fit_scales
from spendcast.models.families import Candidate
from spendcast.models.logistic import Penalty, evaluate_penalty_grid
from spendcast.models.named import ModelChoice
from spendcast.models.store import ModelNotFoundError, ModelStore
from spendcast.models.tasks import CLASSIFICATION, REGRESSION
from spendcast.models.training import LABEL, TrainingSet
from spendcast.operators.concurrency import run_concurrently, together
from spendcast.operators.training_rows import filter_by_splits
from spendcast.plans import tables
from tests.samples import to_spark_df, make_linear_dataset
from tests.support import assert_same_rows, assert_tables_match, to_pandas

STUMPS = Candidate("forest", {"trees": 3, "max_depth": 1})


@pytest.fixture(scope="module")
def table(spark):
    return to_spark_df(spark, make_linear_dataset()).coalesce(2)


@pytest.fixture(scope="module")
def training(table):
    return TrainingSet.of(filter_by_splits(table, TRAIN), REGRESSION)


@pytest.fixture(scope="module")
def linear(training):
    return training.fit(Candidate("linear"))


def test_linear_model_recovers_signal_with_unseen_categories(table, linear):
    assert linear.measure(filter_by_splits(table, TEST))["rmse"] < 1e-4


def test_custom_estimator_can_be_fitted_saved_and_loaded(table, warehouse):
    train_df = filter_by_splits(table, TRAIN)
    training_set = TrainingSet.of(
        train_df,
        REGRESSION,
        Encoding.fit_selected(train_df, ["x1", "x2", "segment=west"]),
    )
    model = training_set.keeping(["x1", "segment=west"]).fit_estimator(
        DecisionTreeRegressor(maxDepth=3)
    )
    store = ModelStore.of(warehouse)
    assert store.save(model, "tree") == "tree"
    assert store.ids() == ["tree"]
    assert store.load("tree").encoding == model.encoding
    assert_same_rows(store.load("tree").predict(table), model.predict(table))
    with pytest.raises(FileExistsError):
        store.save(model, "tree")
    with pytest.raises(ModelNotFoundError):
        store.load("bush")
    with pytest.raises(ValueError):
        store.save(model, "../tree")


def test_seeded_fit_is_independent_of_partitioning(table, training):
    repartitioned = TrainingSet.of(
        filter_by_splits(table, TRAIN).repartition(5, "x2"),
        REGRESSION,
        training.encoding,
    )
    assert_same_rows(
        repartitioned.fit(STUMPS).predict(table), training.fit(STUMPS).predict(table)
    )


@pytest.mark.parametrize(
    "candidate", [STUMPS, Candidate("logistic")], ids=["forest", "logistic"]
)
def test_classifier_trained_on_only_negatives_predicts_zero(table, candidate):
    negatives_df = filter_by_splits(table, TRAIN).where(col(FUTURE_CLASS) == 0)
    scored_df = (
        TrainingSet.of(negatives_df, CLASSIFICATION).fit(candidate).predict(table)
    )
    assert scored_df.agg(F.max("return_probability")).first()[0] == 0


def test_max_leaves_caps_max_depth():
    candidate = Candidate("boosted_leafwise", {"max_depth": 10, "max_leaves": 63})
    assert (
        candidate.estimator(REGRESSION, 100).getMaxDepth()
        == candidate.all_params["max_depth"]
        == 5
    )


@pytest.mark.parametrize(
    "attempt",
    [
        lambda table: Candidate("perceptron"),
        lambda table: Candidate("forest", {"learning_rate": 0.1}),
        lambda table: Candidate("linear").estimator(CLASSIFICATION, 10),
        lambda table: Candidate("logistic", {"penalty": "l3"}).estimator(
            CLASSIFICATION, 10
        ),
        lambda table: TrainingSet.of(filter_by_splits(table, "train"), REGRESSION),
        lambda table: ModelChoice("perceptron"),
        lambda table: ModelChoice("logistic"),
        lambda table: ModelChoice("forest", target_column="value"),
        lambda table: ModelChoice("forest", selection="chi2"),
    ],
)
def test_invalid_arguments_raise(table, attempt):
    with pytest.raises(ValueError):
        attempt(table)


def test_concurrent_tasks_preserve_order_and_propagate_errors(spark):
    assert together(spark, lambda: time.sleep(0.1) or "slow", lambda: "fast") == [
        "slow",
        "fast",
    ]
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1, lambda: 1 / 0)
    assert list(
        run_concurrently(spark, str, range(9), parallelism=1, deadline=0, at_least=2)
    ) == ["0", "1"]


def test_newton_and_mllib_solvers_agree_on_penalty_grid(spark):
    noisy_df = to_spark_df(spark, make_linear_dataset(noise=8.0)).drop("segment")
    grid = [Penalty("l1", 0.1), Penalty("elasticnet", 1)]
    mllib_results = evaluate_penalty_grid(noisy_df, grid, max_newton_features=0)
    assert_tables_match(
        evaluate_penalty_grid(noisy_df, grid).toArrow(),
        mllib_results.toArrow(),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("max_newton_features", [0, 256], ids=["wide", "narrow"])
def test_logistic_non_convergence_raises_for_both_solvers(
    table, monkeypatch, max_newton_features
):
    monkeypatch.setattr(logistic, "MAX_PASSES", 2)
    monkeypatch.setattr(logistic, "MAX_MLLIB_PASSES", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        evaluate_penalty_grid(table, [Penalty("l2", 1)], max_newton_features)


def test_importance_and_partial_dependence_recover_known_effects(table, linear):
    validation_df = filter_by_splits(table, VALIDATE)
    importance = to_pandas(
        insights.permutation_importance(linear, validation_df).sort("importance_rank")
    )
    assert list(importance.feature[:2]) == ["x1", "x2"]
    assert list(importance.importance) == pytest.approx([0.6, 0.4, 0, 0, 0], abs=0.05)
    curves = to_pandas(
        insights.partial_dependence_curves(linear, validation_df)
    ).groupby("feature")
    for feature, slope in {"x1": 3, "x2": -2, "noise": 0}.items():
        curve = curves.get_group(feature)
        assert np.polyfit(curve.feature_value, curve.mean_prediction, 1)[
            0
        ] == pytest.approx(slope, abs=1e-4)


def test_numeric_features_are_scaled_in_a_single_expression(table, capsys):
    Encoding.fit(table, for_trees=True).transform(table).explain()
    assert capsys.readouterr().out.count("abs(") == 1


@pytest.mark.parametrize(
    ("depth", "rows", "sizes"),
    [(7, 10**9, [9]), (20, 10**4, [9]), (20, 10**6, [2, 2, 2, 2, 1])],
)
def test_only_deep_forests_on_large_data_are_split_into_subforests(depth, rows, sizes):
    forest = Candidate("forest", {"trees": 9, "max_depth": depth}).estimator(
        REGRESSION, rows
    )
    assert forests.get_subforest_sizes(forest, rows) == sizes


@pytest.mark.parametrize(
    "task", [REGRESSION, CLASSIFICATION], ids=lambda task: task.mode
)
def test_merged_subforests_predict_mean_of_all_trees(
    table, warehouse, monkeypatch, task
):
    training_set = TrainingSet.of(filter_by_splits(table, TRAIN), task)
    original_fit = forests._grown_nodes
    subforests = []
    monkeypatch.setattr(forests, "MAX_NODES_AT_ONCE", 64)
    monkeypatch.setattr(
        forests,
        "_grown_nodes",
        lambda forest, vectors: subforests.append(forest)
        or original_fit(forest, vectors),
    )
    model = training_set.fit(Candidate("forest", {"trees": 3, "max_depth": 4}))
    assert [subforest.getNumTrees() for subforest in subforests] == [2, 1]

    def get_predictions(fitted_model):
        return (
            to_pandas(fitted_model.predict(table))
            .sort_values("customer_id")[task.output]
            .to_numpy()
        )

    vectors = training_set.vectors.select(FEATURES, LABEL).withMetadata(FEATURES, {})
    weighted_sum = sum(
        subforest.getNumTrees()
        * get_predictions(replace(model, fitted=subforest.fit(vectors)))
        for subforest in subforests
    )
    np.testing.assert_allclose(get_predictions(model), weighted_sum / 3, atol=1e-12)
    store = ModelStore.of(warehouse)
    assert_same_rows(store.load(store.save(model)).predict(table), model.predict(table))


@pytest.mark.parametrize(("room", "at_once"), [(2, 1), (7, 2), (100, 3)])
def test_subforest_parallelism_is_limited_by_actual_node_count(
    table, monkeypatch, room, at_once
):
    vectors = TrainingSet.of(filter_by_splits(table, TRAIN), REGRESSION).vectors
    original_run = forests.run_concurrently
    requested_parallelism = []
    stumps = Candidate(
        "forest", {"max_depth": 1, "features_per_split": "all"}
    ).estimator(REGRESSION, 1)
    stumps = stumps.setFeaturesCol(FEATURES).setLabelCol(LABEL)
    sequential_forest = forests.StoredForest.grow(stumps, vectors, [1, 1, 1])
    monkeypatch.setattr(forests, "MAX_NODES_AT_ONCE", room)
    monkeypatch.setattr(
        forests,
        "run_concurrently",
        lambda *args: requested_parallelism.append(args[-1]) or original_run(*args),
    )
    assert_same_rows(
        forests.StoredForest.grow(stumps, vectors, [1, 1, 1], at_once=3).nodes,
        sequential_forest.nodes,
    )
    assert requested_parallelism == [at_once]


def test_scaling_statistics_are_computed_once_for_all_families(table, monkeypatch):
    calls = []
    monkeypatch.setattr(
        "spendcast.models.encoding.fit_scales",
        lambda *args: calls.append(1) or fit_scales(*args),
    )
    training_sets = TrainingSet.by_family(
        filter_by_splits(table, TRAIN), CLASSIFICATION, ["logistic", "forest"]
    )
    assert (
        len(calls),
        training_sets["logistic"].encoding.width,
        training_sets["forest"].encoding.width,
    ) == (1, 7, 5)


def test_least_squares_does_not_shuffle_or_materialise_training_data(
    spark, configure, capsys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    dataset = (
        make_linear_dataset(noise=2.0)
        .drop(columns=["segment", "noise"])
        .assign(twin=lambda df: 2 * df.x1)
    )
    train_df = to_spark_df(spark, dataset).coalesce(3)
    training_set = TrainingSet.by_family(train_df, REGRESSION, ["linear"])["linear"]
    training_set.vectors.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "x1" in plan

    predictions = to_pandas(training_set.fit(Candidate("linear")).predict(train_df))
    design_matrix = np.column_stack(
        [np.ones(len(predictions)), predictions.x1, predictions.x2]
    )
    expected = (
        design_matrix @ np.linalg.lstsq(design_matrix, predictions[FUTURE_VALUE])[0]
    )
    np.testing.assert_allclose(predictions.predicted_value, expected, atol=1e-6)
