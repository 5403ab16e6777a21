"""Fit the model specified in the settings, with optional feature selection."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from spendcast.columns import FUTURE_VALUE
from spendcast.models.encoding import Encoding
from spendcast.models.families import Candidate
from spendcast.models.selection import (
    SELECTION_METHODS,
    score_features,
    get_top_features,
)
from spendcast.models.tasks import get_task_for_target
from spendcast.models.training import Model, TrainingSet
from spendcast.settings import StoredSettings


@dataclass(frozen=True)
class ModelChoice(StoredSettings):
    """Configuration for a single model and its input features.

    Attributes:
        family: Name of a model family that supports the target's task.
        params: Hyperparameters that override the family's defaults.
        target_column: Label column, which determines whether the task is regression or classification.
        selection: Feature selection method. None keeps all features, ``variance`` drops constant
            ones, and ``f_regression`` and ``mutual_info`` keep the top ``n_features``.
        n_features: Number of top-scoring features to keep.
    """

    family: str
    params: Mapping[str, Any] = field(default_factory=dict)
    target_column: str = FUTURE_VALUE
    selection: str | None = None
    n_features: int = 10

    def __post_init__(self) -> None:
        Candidate(self.family, self.params).require_fit_for(
            get_task_for_target(self.target_column)
        )
        if self.selection is not None and self.selection not in SELECTION_METHODS:
            raise ValueError(
                f"Unknown selection method {self.selection!r}; use one of {list(SELECTION_METHODS)}"
            )
        if self.n_features < 1:
            raise ValueError("n_features must be at least 1")

    def fit(self, train_df: DataFrame) -> Model:
        """Select features, encode them and fit the model, using only ``train_df``."""
        task = get_task_for_target(self.target_column)
        is_iterative = self.family != "linear"
        if self.selection in (None, "variance"):
            training_set = TrainingSet.by_family(
                train_df,
                task,
                [self.family],
                keep_constants=not self.selection,
                counted=is_iterative,
            )[self.family]
        else:
            top_features = get_top_features(
                score_features(train_df, self.selection, self.target_column),
                self.n_features,
            )
            encoder = Encoding.fit_selected(train_df, top_features)
            training_set = TrainingSet.of(
                train_df, task, encoder, placed=is_iterative, counted=is_iterative
            )
        return training_set.fit(Candidate(self.family, self.params))
