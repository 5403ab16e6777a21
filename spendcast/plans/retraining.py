"""Walk-forward backtesting: retrain each month on the labels complete by then, and test on that month's windows."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from spendcast.columns import (
    FUTURE_VALUE,
    LOOKAHEAD_STOP,
    MODEL_ID,
    PREDICTED_VALUE,
    WINDOW_DATE,
    WINDOW_KEY,
)
from spendcast.models.store import ModelStore
from spendcast.models.training import fit_least_squares_model
from spendcast.operators.concurrency import run_concurrently
from spendcast.operators.error_metrics import regression_metrics
from spendcast.operators.feature_tables import first_purchase_training_table
from spendcast.operators.frames import small_frame, union_by_name
from spendcast.operators.training_rows import FeatureColumns
from spendcast.operators.transactions import get_history_range
from spendcast.plans.evaluation import log_evaluation
from spendcast.settings import Settings
from spendcast.sources.scratch import checkpoint_dataframe, unique_name
from spendcast.sources.warehouse import Warehouse

MIN_TRAIN_ROWS = 100
_RUNS_SCHEMA = "model_id string, run_month date, train_rows bigint"
_SCORES_SCHEMA = "model_id string, customer_id string, window_date date, future_value double, predicted_value double"


def _count_training_rows_by_month(training_df: DataFrame) -> dict[date, int]:
    """For each month that has a window, count the rows whose label was complete before the month began."""
    counts = (
        training_df.groupBy(trunc(WINDOW_DATE, "month"), trunc(LOOKAHEAD_STOP, "month"))
        .count()
        .collect()
    )
    return {
        month: sum(
            row_count for _, label_month, row_count in counts if label_month < month
        )
        for month, _, _ in sorted(counts)
    }


def retrain_monthly(
    transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    min_train_rows: int = MIN_TRAIN_ROWS,
) -> DataFrame:
    """Backtest monthly least-squares models on the numeric features of new customers' first purchase days.

    A month runs if it has enough earlier labels and at least one new customer with a complete label.
    Its model is saved under a new ID and its metrics are written to the evaluation log. Labels are rounded
    to the cent, so that equal sums rank as ties. Returns one row for each month that ran.
    """
    history = get_history_range(transactions_df, settings)
    labelled_df = first_purchase_training_table(
        transactions_df, settings, history
    ).filter(col(LOOKAHEAD_STOP) <= history.end)
    labelled_df = checkpoint_dataframe(
        labelled_df.withColumn(FUTURE_VALUE, F.round(FUTURE_VALUE, 2))
    )
    train_counts = {
        month: row_count
        for month, row_count in _count_training_rows_by_month(labelled_df).items()
        if row_count >= min_train_rows
    }
    model_ids = {month: unique_name(f"monthly_{month:%Y%m}") for month in train_counts}

    def train_and_score(month: date) -> DataFrame:
        model = fit_least_squares_model(
            labelled_df.filter(col(LOOKAHEAD_STOP) < month),
            FeatureColumns.of(labelled_df).numeric,
        )
        ModelStore.of(warehouse).save(
            model, model_ids[month], settings, {"run_month": str(month)}
        )
        predictions_df = model.predict(
            labelled_df.filter(trunc(WINDOW_DATE, "month") == month)
        )
        return predictions_df.select(
            lit(model_ids[month]).alias(MODEL_ID),
            *WINDOW_KEY,
            FUTURE_VALUE,
            PREDICTED_VALUE,
        )

    spark = warehouse.spark
    scores_df = checkpoint_dataframe(
        union_by_name(
            [
                small_frame(spark, [], _SCORES_SCHEMA),
                *run_concurrently(spark, train_and_score, train_counts),
            ]
        )
    )
    return (
        small_frame(
            spark,
            [
                (model_ids[month], month, row_count)
                for month, row_count in train_counts.items()
            ],
            _RUNS_SCHEMA,
        )
        .join(log_evaluation(scores_df, warehouse), MODEL_ID)
        .join(regression_metrics(scores_df), MODEL_ID)
        .select(
            "run_month",
            "train_rows",
            "test_set_rows",
            "rmse",
            "normalised_mae",
            "spearman_correlation",
        )
    )
