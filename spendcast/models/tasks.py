"""Regression and classification tasks, and the objectives used to compare models."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from spendcast.columns import (
    FUTURE_CLASS,
    FUTURE_VALUE,
    PREDICTED_VALUE,
    RETURN_PROBABILITY,
)
from spendcast.operators.class_metrics import (
    classification_metrics,
    classifier_objectives,
)
from spendcast.operators.error_metrics import regression_metrics
from spendcast.operators.scores import ScoreColumns

ReportFunction = Callable[[DataFrame, ScoreColumns], DataFrame]


@dataclass(frozen=True)
class Task:
    """A learning task, defined by its label column, prediction column and default metrics report."""

    mode: str
    target: str
    output: str
    report: ReportFunction

    @property
    def score_columns(self) -> ScoreColumns:
        """The column mapping used to evaluate a single model's predictions."""
        return ScoreColumns(
            actual=self.target, predicted=self.output, groups=(), key=()
        )


REGRESSION = Task("regression", FUTURE_VALUE, PREDICTED_VALUE, regression_metrics)
CLASSIFICATION = Task(
    "classification",
    FUTURE_CLASS,
    RETURN_PROBABILITY,
    partial(classification_metrics, positive_above=0),
)
TASKS = {task.mode: task for task in (REGRESSION, CLASSIFICATION)}


def get_task(mode: str) -> Task:
    """Return the task for ``mode``, either ``regression`` or ``classification``."""
    if mode not in TASKS:
        raise ValueError(f"Unknown mode {mode!r}; use one of {list(TASKS)}")
    return TASKS[mode]


def get_task_for_target(target_column: str) -> Task:
    """Return the task that predicts ``target_column``."""
    tasks_by_target = {task.target: task for task in TASKS.values()}
    if target_column not in tasks_by_target:
        raise ValueError(
            f"Unknown target {target_column!r}; use one of {list(tasks_by_target)}"
        )
    return tasks_by_target[target_column]


@dataclass(frozen=True)
class Objective:
    """A report metric to optimise, and whether to maximise or minimise it."""

    task: Task
    report: ReportFunction
    figure: str
    maximize: bool = False

    def badness(self, value: float | None) -> float:
        """Return a sort key that orders the best metric value first and None last."""
        if value is None:
            return float("inf")
        return -value if self.maximize else value


_classifier_objective_report = partial(classifier_objectives, positive_above=0)
# The first objective listed for each task is its default.
OBJECTIVES = {
    "minimize-rmse": Objective(REGRESSION, regression_metrics, "rmse"),
    "minimize-mae": Objective(REGRESSION, regression_metrics, "mae"),
    "minimize-rmsle": Objective(REGRESSION, regression_metrics, "rmsle"),
    "maximize-au-roc": Objective(
        CLASSIFICATION, _classifier_objective_report, "roc_area", maximize=True
    ),
    "maximize-au-prc": Objective(
        CLASSIFICATION, _classifier_objective_report, "pr_area", maximize=True
    ),
    "minimize-log-loss": Objective(
        CLASSIFICATION, _classifier_objective_report, "log_loss"
    ),
    "maximize-f1": Objective(
        CLASSIFICATION, CLASSIFICATION.report, "weighted_f1", maximize=True
    ),
}


def get_objective(task: Task, name: str | None = None) -> Objective:
    """Return the named objective for ``task``, or the task's default if ``name`` is None."""
    supported_names = [
        key for key, objective in OBJECTIVES.items() if objective.task == task
    ]
    if name is not None and name not in supported_names:
        raise ValueError(
            f"Unknown objective {name!r} for {task.mode}; use one of {supported_names}"
        )
    return OBJECTIVES[name or supported_names[0]]
