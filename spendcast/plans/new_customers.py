"""The default end-to-end pipeline, which predicts the future value of each new customer."""

from pyspark.sql import DataFrame

from spendcast.models.auto import DEFAULT_BUDGET_SECONDS, DEFAULT_TRIALS
from spendcast.operators.concurrency import together
from spendcast.plans.evaluation import evaluate_model
from spendcast.plans.features import write_feature_table, run_data_checks
from spendcast.plans.scoring import batch_score
from spendcast.plans.training import train_model
from spendcast.settings import Settings
from spendcast.sources.warehouse import Warehouse


def run_new_customer_pipeline(
    transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    budget_seconds: float = DEFAULT_BUDGET_SECONDS,
    max_trials: int = DEFAULT_TRIALS,
) -> DataFrame:
    """Validate the transaction log, train on first purchases, evaluate on the held-out month, and predict.

    Each stage writes its table to the warehouse. Returns the rows appended to the prediction log.
    """
    history = run_data_checks(transactions_df, settings, warehouse).history

    def train_and_evaluate() -> str:
        training_df = write_feature_table(
            transactions_df, settings, warehouse, "train_first_purchase", history
        )
        model_id = train_model(
            training_df, warehouse, budget_seconds=budget_seconds, max_trials=max_trials
        ).model_id
        evaluate_model(training_df, warehouse, model_id)
        return model_id

    model_id, scoring_df = together(
        warehouse.spark,
        train_and_evaluate,
        lambda: write_feature_table(
            transactions_df, settings, warehouse, "score_first_purchase", history
        ),
    )
    return batch_score(scoring_df, warehouse, model_id)
