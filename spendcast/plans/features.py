"""Jobs that validate a transaction log and write its feature tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from spendcast.columns import SPLIT, SPLITS
from spendcast.operators.checks import data_summary, require_suitable
from spendcast.operators.feature_tables import TRAINING_TABLES, feature_table
from spendcast.operators.features import detect_column_roles
from spendcast.operators.frames import with_rounded_doubles
from spendcast.operators.transactions import DayRange
from spendcast.plans import tables
from spendcast.session import preferring
from spendcast.settings import Settings
from spendcast.sources import files
from spendcast.sources.warehouse import Warehouse

# Each task keeps one file open per split. Spark falls back to sorting rows once it reaches this limit.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(len(SPLITS) + 1)
}


@dataclass(frozen=True)
class DataCheckResult:
    """The unrounded summary and date range of a transaction log that passed validation."""

    summary: DataFrame
    history: DayRange


def run_data_checks(
    transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    decimals: int = 2,
) -> DataCheckResult:
    """Raise if the log has too little data or history; otherwise overwrite the summary table."""
    summary_df = data_summary(transactions_df, settings)
    history = require_suitable(summary_df.first(), settings)
    warehouse.replace(tables.DATA_SUMMARY, with_rounded_doubles(summary_df, decimals))
    return DataCheckResult(summary_df, history)


def write_feature_table(
    transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    kind: str = "train_first_purchase",
    history: DayRange | None = None,
    by_split: bool = False,
) -> DataFrame:
    """Overwrite the training or scoring table, depending on ``kind``, and return it.

    For a training table, the settings and detected column roles are saved for use by its models.
    ``by_split`` partitions it by the split column, which becomes the last column, so that each
    training or evaluation pass reads only the files of its own split.
    """
    features_df = feature_table(transactions_df, settings, kind, history)
    if kind not in TRAINING_TABLES:
        return warehouse.replace(tables.SCORING, features_df)
    if by_split:
        with preferring(warehouse.spark, _CONCURRENT_WRITERS_CONF):
            training_df = warehouse.replace(tables.TRAINING, features_df, [SPLIT])
    else:
        training_df = warehouse.replace(tables.TRAINING, features_df)
    resolved_settings = replace(
        settings, column_roles=detect_column_roles(transactions_df.schema, settings)
    )
    resolved_settings.save(warehouse.spark, warehouse.file_path(tables.SETTINGS_FILE))
    return training_df


def load_training_settings(warehouse: Warehouse) -> Settings | None:
    """Load the settings used to build the warehouse's training table, or return None if none were saved."""
    path = warehouse.file_path(tables.SETTINGS_FILE)
    return (
        Settings.load(warehouse.spark, path)
        if files.exists(warehouse.spark, path)
        else None
    )
