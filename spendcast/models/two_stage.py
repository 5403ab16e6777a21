"""Two-stage (hurdle) model that predicts whether a customer returns and their spend if they do."""

from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendcast.columns import RETURN_PROBABILITY, TRAIN, VALIDATE
from spendcast.models.families import Candidate
from spendcast.models.tasks import CLASSIFICATION, REGRESSION, Task
from spendcast.models.training import Model, fit_model
from spendcast.operators.concurrency import together
from spendcast.operators.frames import small_frame
from spendcast.operators.training_rows import filter_by_splits

RETURN_MODEL = Candidate("boosted_depthwise", {"trees": 20, "learning_rate": 0.25})
VALUE_MODEL = Candidate("linear")
_RETURN_METRICS = ("accuracy", "class1_precision", "class1_recall", "class1_f1")
_VALUE_METRICS = ("mae", "mape", "rmse", "r2")


@dataclass(frozen=True)
class TwoStageModel:
    """A return classifier combined with a value regressor.

    Many customers never return. Modelling this separately keeps their zero spend out of the regression.
    """

    returns: Model
    value: Model
    task: ClassVar[Task] = REGRESSION

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        return_candidate: Candidate = RETURN_MODEL,
        value_candidate: Candidate = VALUE_MODEL,
    ) -> Self:
        """Fit the classifier on all TRAIN rows, and the regressor on those labelled 1."""
        train_df = filter_by_splits(df, TRAIN)
        returning_df = filter_by_splits(df, TRAIN, only_returning=True)
        stages = together(
            df.sparkSession,
            lambda: fit_model(train_df, CLASSIFICATION, return_candidate),
            lambda: fit_model(returning_df, REGRESSION, value_candidate),
        )
        return cls(*stages)

    def predict(
        self, df: DataFrame, output_column: str = "expected_value"
    ) -> DataFrame:
        """Add ``return_probability``, ``value_if_returning`` and their product as ``output_column``."""
        scored_df = self.value.predict(self.returns.predict(df), "value_if_returning")
        expected_value = col(RETURN_PROBABILITY) * col("value_if_returning")
        return scored_df.withColumn(output_column, expected_value)

    def report(self, df: DataFrame) -> DataFrame:
        """Return each stage's metrics on the VALIDATE split, evaluating the regressor only on rows labelled 1."""
        return_metrics = self.returns.measure(filter_by_splits(df, VALIDATE))
        value_metrics = self.value.measure(
            filter_by_splits(df, VALIDATE, only_returning=True)
        )
        rows = [("returns", name, return_metrics[name]) for name in _RETURN_METRICS]
        rows += [("value", name, value_metrics[name]) for name in _VALUE_METRICS]
        return small_frame(
            df.sparkSession, rows, "stage string, figure string, value double"
        )
