"""Queries that evaluate models on holdout scores and backtest them against the transaction log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first, zeroifnull

from spendcast.operators import (
    backtest,
    class_metrics,
    error_metrics,
    rank_metrics,
    sketches,
)
from spendcast.plans.evaluation import log_evaluation
from spendcast.queries.inputs import SHOP_SETTINGS, service_predictions
from spendcast.sources.datasets import read_table
from spendcast.sources.warehouse import Warehouse

# Timestamp of the first nightly run after the last date in the standard tables.
RUN_TIME = datetime(2025, 4, 1, 1)


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_log")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking and error metrics and append them to the evaluation log."""
    return log_evaluation(
        _read_holdout_scores(spark, data_dir), Warehouse.scratch(spark), RUN_TIME
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's Spearman correlation and normalised Gini without a sort."""
    return sketches.approx_ranking_metrics(_read_holdout_scores(spark, data_dir))


def approx_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score thresholds for each model's top customer tiers."""
    return sketches.approx_thresholds(_read_holdout_scores(spark, data_dir))


def prediction_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean predicted and actual value by prediction decile."""
    return rank_metrics.prediction_bins(_read_holdout_scores(spark, data_dir))


def value_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains curve: the share of actual value in the top N% of predictions."""
    return rank_metrics.gains_curve(_read_holdout_scores(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE, MAPE, RMSE, R-squared and RMSLE."""
    return error_metrics.regression_metrics(_read_holdout_scores(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each model's errors with 30 equal-width bins."""
    return error_metrics.error_histogram(_read_holdout_scores(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted values for rows with an actual value below 300."""
    return error_metrics.predicted_vs_actual(_read_holdout_scores(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by RMSE, using only the windows scored by every model."""
    return error_metrics.compare_models(_read_holdout_scores(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's returning-customer classification metrics at a probability threshold of 0.5."""
    return class_metrics.classification_metrics(_read_holdout_scores(spark, data_dir))


def classifier_objectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, precision-recall AUC and log loss."""
    return class_metrics.classifier_objectives(_read_holdout_scores(spark, data_dir))


def realized_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's actual spend in each period predicted by the external service."""
    windows_df = read_table(spark, data_dir, "service_predictions")
    return backtest.realized_value(
        windows_df, _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction errors for completed periods, including customers who did not return."""
    predictions_df = service_predictions(spark, data_dir)
    return backtest.prediction_errors(
        predictions_df, _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the external service's error metrics per model and period for customers with spend."""
    return backtest.backtest(
        service_predictions(spark, data_dir),
        _read_transaction_log(spark, data_dir),
        SHOP_SETTINGS,
    )


def baseline_spend_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline a model must beat: predicting next year's spend from last year's."""
    scores_df = backtest.past_spend_baseline(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )
    return rank_metrics.ranking_metrics(scores_df, top_percents=[10]).agg(
        zeroifnull(first("test_set_rows")).alias("customers"),
        *(
            first(metric).alias(metric)
            for metric in ("spearman_correlation", "gini_normalized", "normalised_mae")
        ),
        first(rank_metrics.top_share_name(10)).alias("top_10_percent_value_share"),
    )
