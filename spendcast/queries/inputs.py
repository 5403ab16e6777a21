"""Settings and derived inputs shared across queries."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from spendcast.columns import LOOKAHEAD_START, LOOKAHEAD_STOP, LOOKBACK_START, TRAIN
from spendcast.models.store import ModelStore
from spendcast.models.training import fit_rfm_model
from spendcast.models.tuning import TuningSettings
from spendcast.operators.predictions import resolve_retries, unpack_service_output
from spendcast.operators.training_rows import filter_by_splits
from spendcast.settings import Settings
from spendcast.sources.datasets import read_table
from spendcast.sources.warehouse import Warehouse

# Main shop transaction log: one-year lookback and lookahead, ignoring the free-text column.
SHOP_SETTINGS = Settings(date_column="tx_time", ignore_columns=("search_text",))
# Shop leads are scored ten days after each sign-up or campaign reply.
LEAD_SETTINGS = replace(SHOP_SETTINGS, trigger_date_column="lead_date", wait_days=10)
# Web events cover four months, enough for a 7-day lookback and a 30-day lookahead.
WEB_VISITOR_SETTINGS = Settings(
    days_lookback=7, days_lookahead=30, holdout_month="2025-02"
)
# Hyperparameter search with few trials and trees; all other parameters keep their full range.
QUICK_TUNING_SETTINGS = TuningSettings(
    n_trials=4,
    trees=(10, 15),
    feature_selection=True,
    feature_selection_method="mutual_info",
)
# The end-to-end studies run one auto-training trial for each of the four model families.
STUDY_TRIALS = 4
# Window boundary columns. Narrow tables omit them because they derive from the window date.
WINDOW_BOUNDS = (LOOKBACK_START, LOOKAHEAD_START, LOOKAHEAD_STOP)


def is_initial_load() -> Column:
    """Return a predicate that matches rows from the initial load of the transaction log."""
    return col("loaded_at") < "2025-01-01"


def service_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external service's valid predictions, deduplicated by model, customer and period."""
    return resolve_retries(
        unpack_service_output(read_table(spark, data_dir, "service_predictions"))
    )


def train_and_save_rfm_model(warehouse: Warehouse, data_dir: str) -> str:
    """Fit and save a recency, frequency, monetary (RFM) model on the train split, and return its ID."""
    train_df = filter_by_splits(
        read_table(warehouse.spark, data_dir, "training_windows"), TRAIN
    )
    return ModelStore.of(warehouse).save(
        fit_rfm_model(train_df), settings=SHOP_SETTINGS
    )
