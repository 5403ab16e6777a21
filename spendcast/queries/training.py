"""Queries that train, tune and explain models on the training windows."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spendcast.columns import (
    FUTURE_CLASS,
    FUTURE_VALUE,
    RETURN_PROBABILITY,
    SPLIT,
    TEST,
    TRAIN,
    VALIDATE,
    WINDOW_KEY,
)
from spendcast.models import insights, least_squares
from spendcast.models.families import L1_RATIOS, Candidate
from spendcast.models.logistic import (
    Penalty,
    evaluate_penalty_grid,
    with_optimal_probability,
)
from spendcast.models.named import ModelChoice
from spendcast.models.tasks import CLASSIFICATION, REGRESSION, Task
from spendcast.models.training import Model, TrainingSet, fit_model
from spendcast.operators.class_metrics import DECISION_THRESHOLD
from spendcast.operators.concurrency import run_concurrently
from spendcast.operators.frames import union_by_name
from spendcast.operators.training_rows import filter_by_splits
from spendcast.plans import training
from spendcast.queries.inputs import QUICK_TUNING_SETTINGS
from spendcast.settings import Settings
from spendcast.sources.datasets import read_table
from spendcast.sources.warehouse import Warehouse

BOOSTING_PRESETS = {
    "depthwise": Candidate("boosted_depthwise"),
    "leafwise": Candidate("boosted_leafwise"),
}
EXPLAINABILITY_FOREST = Candidate("forest", {"trees": 40, "max_depth": 6})
PENALTY_GRID = [
    Penalty(penalty_type, strength)
    for penalty_type in L1_RATIOS
    for strength in (0.1, 1, 10)
]


def _read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_windows")


def _fit_on_train_split(df: DataFrame, task: Task, candidate: Candidate) -> Model:
    return fit_model(filter_by_splits(df, TRAIN), task, candidate)


def _score_split(model: Model, df: DataFrame, split: str = VALIDATE) -> DataFrame:
    scored_df = model.predict(filter_by_splits(df, split))
    return scored_df.select(*WINDOW_KEY, model.task.target, model.task.output)


def _with_predicted_class(scored_df: DataFrame) -> DataFrame:
    is_returning = col(RETURN_PROBABILITY) > DECISION_THRESHOLD
    return scored_df.withColumn("predicted_class", is_returning.cast("long"))


def _score_presets(
    df: DataFrame, task: Task, presets: Mapping[str, Candidate]
) -> DataFrame:
    training_sets = TrainingSet.by_family(
        filter_by_splits(df, TRAIN),
        task,
        [candidate.family for candidate in presets.values()],
    )

    def fit_and_score(preset: str) -> DataFrame:
        model = training_sets[presets[preset].family].fit(presets[preset])
        return _score_split(model, df).select(lit(preset).alias("preset"), "*")

    parallelism = min(
        training_set.fits_at_once() for training_set in training_sets.values()
    )
    return union_by_name(
        run_concurrently(df.sparkSession, fit_and_score, presets, parallelism)
    )


def _auto_train_and_score(df: DataFrame, mode: str) -> DataFrame:
    model = training.train_model(
        df, Warehouse.scratch(df.sparkSession), Settings(), mode
    ).model
    return _score_split(model, df, TEST).withColumn("model_family", lit(model.family))


def _run_tuning(df: DataFrame, target_column: str) -> DataFrame:
    warehouse = Warehouse.scratch(df.sparkSession)
    path = warehouse.file_path("search.json")
    replace(QUICK_TUNING_SETTINGS, target_column=target_column).save(
        warehouse.spark, path
    )
    return training.tune_from_file(df, warehouse, path).report


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares coefficients for the numeric features, with and without an intercept."""
    return least_squares.linear_coefficients(_read_training_table(spark, data_dir))


def feature_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a linear model's errors by feature count, adding the highest-ranked features first."""
    return least_squares.feature_count_curve(_read_training_table(spark, data_dir))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability on the validation split with L2-regularized logistic regression."""
    df = _read_training_table(spark, data_dir)
    scored_df = with_optimal_probability(
        filter_by_splits(df, VALIDATE), filter_by_splits(df, TRAIN), Penalty("l2", 1)
    )
    return scored_df.select(*WINDOW_KEY, FUTURE_CLASS, RETURN_PROBABILITY)


def logistic_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search three penalty types at three strengths, validating each fit after convergence."""
    return evaluate_penalty_grid(_read_training_table(spark, data_dir), PENALTY_GRID)


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict future value on the validation split with a random forest."""
    df = _read_training_table(spark, data_dir)
    return _score_split(_fit_on_train_split(df, REGRESSION, Candidate("forest")), df)


def forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether customers in the validation split return, using a random forest."""
    df = _read_training_table(spark, data_dir)
    return _with_predicted_class(
        _score_split(_fit_on_train_split(df, CLASSIFICATION, Candidate("forest")), df)
    )


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict future value on the validation split with two gradient boosting presets."""
    return _score_presets(
        _read_training_table(spark, data_dir), REGRESSION, BOOSTING_PRESETS
    )


def boosted_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether customers in the validation split return, using two gradient boosting presets."""
    return _with_predicted_class(
        _score_presets(
            _read_training_table(spark, data_dir), CLASSIFICATION, BOOSTING_PRESETS
        )
    )


def auto_train_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict future value on the test split using the model family with the lowest validation error."""
    return _auto_train_and_score(_read_training_table(spark, data_dir), "regression")


def auto_train_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability on the test split using the model family with the best validation ROC AUC."""
    return _auto_train_and_score(
        _read_training_table(spark, data_dir), "classification"
    )


def auto_train_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every regression auto-training trial, with the test RMSE of the best model."""
    df = _read_training_table(spark, data_dir)
    result = training.train_model(df, Warehouse.scratch(spark), Settings())
    is_best = col("place") == 1
    test_rmse = lit(result.model.measure(filter_by_splits(df, TEST))["rmse"]).cast(
        "double"
    )
    return result.report.select(
        "trial",
        "model_family",
        "params",
        "train_rows",
        *(col("figures")[metric].alias(metric) for metric in ("rmse", "mae", "r2")),
        is_best.alias("is_best"),
        when(is_best, test_rmse).alias("test_rmse"),
    )


def train_named_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model on the top ten features by F-statistic, then score the held-out splits."""
    df = _read_training_table(spark, data_dir)
    spec = ModelChoice("linear", selection="f_regression", n_features=10)
    model = training.train_named_model(
        df, Warehouse.scratch(spark), spec, Settings()
    ).model
    return model.predict(filter_by_splits(df, VALIDATE, TEST)).select(
        *WINDOW_KEY, SPLIT, FUTURE_VALUE, model.task.output
    )


def tune_regression_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tree regressors and feature counts to minimize error, and return the trials."""
    return _run_tuning(_read_training_table(spark, data_dir), FUTURE_VALUE)


def tune_classification_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tree classifiers and feature counts to maximize F1 score, and return the trials."""
    return _run_tuning(_read_training_table(spark, data_dir), FUTURE_CLASS)


def two_stage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict return probability, conditional value and their product on the validation split."""
    df = _read_training_table(spark, data_dir)
    _, model = training.train_two_stage(df, Warehouse.scratch(spark))
    return model.predict(filter_by_splits(df, VALIDATE)).select(
        *WINDOW_KEY,
        FUTURE_VALUE,
        RETURN_PROBABILITY,
        "value_if_returning",
        "expected_value",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance for a random forest regressor on the validation split."""
    df = _read_training_table(spark, data_dir)
    model = _fit_on_train_split(df, REGRESSION, EXPLAINABILITY_FOREST)
    return insights.permutation_importance(model, filter_by_splits(df, VALIDATE))


def what_if_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of predicted value on each feature over the scoring rows."""
    model = _fit_on_train_split(
        _read_training_table(spark, data_dir), REGRESSION, EXPLAINABILITY_FOREST
    )
    return insights.partial_dependence_curves(
        model, read_table(spark, data_dir, "scoring_windows")
    )
