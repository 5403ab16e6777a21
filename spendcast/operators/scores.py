"""Column mapping for the scored rows passed to the evaluation operators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendcast.columns import FUTURE_VALUE, MODEL_ID, PREDICTED_VALUE, WINDOW_KEY
from spendcast.functions.numbers import is_finite

ACTUAL = "_actual"
PREDICTED = "_predicted"


@dataclass(frozen=True)
class ScoreColumns:
    """Names of the DataFrame columns used for evaluation.

    Attributes:
        actual: The observed value.
        predicted: The model output: a predicted value, or a probability for classifiers.
        groups: Grouping columns, such as the model ID. Each group is evaluated separately.
        key: Columns that identify a row within its group and break ties between equal predictions.
    """

    actual: str = FUTURE_VALUE
    predicted: str = PREDICTED_VALUE
    groups: Sequence[str] = (MODEL_ID,)
    key: Sequence[str] = WINDOW_KEY

    def pairs(self, scores: DataFrame) -> DataFrame:
        """Return the rows with finite actual and predicted values, aliased to ``ACTUAL`` and ``PREDICTED``."""
        actual, predicted = (
            col(name).cast("double") for name in (self.actual, self.predicted)
        )
        return scores.filter(is_finite(actual) & is_finite(predicted)).select(
            *self.groups, *self.key, actual.alias(ACTUAL), predicted.alias(PREDICTED)
        )


DEFAULT_SCORE_COLUMNS = ScoreColumns()
