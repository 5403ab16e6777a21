"""Map model family names to distributed MLlib estimators."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from spendcast.models.tasks import CLASSIFICATION, REGRESSION, Task

DEFAULT_SEED = 42
# Deeper trees are too large to send with every task, so node IDs are cached per row beyond this depth.
DEFAULT_MAX_DEPTH = 10
# Elastic net mixing: the L1 fraction of each penalty. The remainder applies to half the squared L2 norm.
L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}

_BOOSTING_DEFAULTS = {
    "trees": 100,
    "learning_rate": 0.1,
    "row_sampling": 1.0,
    "column_sampling": 1.0,
}
# Supported hyperparameters and their defaults for each family.
MODEL_FAMILIES: dict[str, dict[str, Any]] = {
    # A tiny ridge penalty selects the minimum-norm solution when features are collinear.
    "linear": {"fit_intercept": True, "ridge": 1e-8},
    "logistic": {
        "penalty": "l2",
        "inverse_strength": 1.0,
        "max_iter": 100,
        "tolerance": 1e-6,
    },
    "forest": {
        "trees": 100,
        "max_depth": 7,
        "min_leaf_rows": 5,
        "features_per_split": "sqrt",
    },
    "boosted_depthwise": {**_BOOSTING_DEFAULTS, "max_depth": 3, "min_leaf_weight": 10},
    "boosted_leafwise": {
        **_BOOSTING_DEFAULTS,
        "learning_rate": 0.05,
        "max_depth": 5,
        "max_leaves": 32,
        "min_leaf_rows": 20,
    },
}
TREE_FAMILIES = ("forest", "boosted_depthwise", "boosted_leafwise")


@dataclass(frozen=True)
class Candidate:
    """A model family and the hyperparameters that override its defaults."""

    family: str
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"Unknown model {self.family!r}; use one of {list(MODEL_FAMILIES)}"
            )
        unknown_params = sorted(set(self.params) - set(MODEL_FAMILIES[self.family]))
        if unknown_params:
            raise ValueError(
                f"A {self.family} model has no parameters {unknown_params}"
            )

    @property
    def all_params(self) -> dict[str, Any]:
        """The effective hyperparameters, including defaults.

        MLlib grows trees level by level, so ``max_leaves`` is enforced by capping the depth.
        """
        params = MODEL_FAMILIES[self.family] | dict(self.params)
        if "max_leaves" in params:
            params["max_depth"] = min(
                params["max_depth"], int(math.log2(params["max_leaves"]))
            )
        return params

    def require_fit_for(self, task: Task) -> None:
        """Raise ``ValueError`` if the family does not support ``task``. Tree models support both tasks."""
        if {"linear": REGRESSION, "logistic": CLASSIFICATION}.get(
            self.family, task
        ) != task:
            raise ValueError(f"A {self.family} model cannot do {task.mode}")

    def estimator(
        self, task: Task, row_count: int, seed: int = DEFAULT_SEED
    ) -> Estimator:
        """Build the estimator for ``task`` and a training set of ``row_count`` rows."""
        self.require_fit_for(task)
        params = self.all_params
        if self.family == "linear":
            return LinearRegression(
                fitIntercept=params["fit_intercept"], regParam=params["ridge"]
            )
        if self.family == "logistic":
            return _build_logistic_estimator(params, row_count)
        return (
            _build_forest_estimator
            if self.family == "forest"
            else _build_boosted_estimator
        )(task, params, seed)


def _build_logistic_estimator(params: Mapping[str, Any], row_count: int) -> Estimator:
    """Build a logistic regression estimator.

    ``inverse_strength`` weights the summed log loss, but MLlib minimizes the mean, so it is scaled by ``row_count``.
    """
    penalty = params["penalty"]
    if penalty is not None and penalty not in L1_RATIOS:
        raise ValueError(
            f"Unknown penalty {penalty!r}; use None or one of {list(L1_RATIOS)}"
        )
    return LogisticRegression(
        family="binomial",
        regParam=1 / (params["inverse_strength"] * row_count) if penalty else 0.0,
        elasticNetParam=L1_RATIOS.get(penalty, 0.0),
        standardization=False,
        maxIter=params["max_iter"],
        tol=params["tolerance"],
    )


def _build_forest_estimator(
    task: Task, params: Mapping[str, Any], seed: int
) -> Estimator:
    estimator_cls = (
        RandomForestRegressor if task == REGRESSION else RandomForestClassifier
    )
    return estimator_cls(
        numTrees=params["trees"],
        maxDepth=params["max_depth"],
        minInstancesPerNode=params["min_leaf_rows"],
        featureSubsetStrategy=params["features_per_split"],
        cacheNodeIds=params["max_depth"] > DEFAULT_MAX_DEPTH,
        seed=seed,
    )


def _build_boosted_estimator(
    task: Task, params: Mapping[str, Any], seed: int
) -> Estimator:
    """Build a gradient-boosted tree estimator. Rows have unit weight, so leaf weight equals row count."""
    estimator_cls = GBTRegressor if task == REGRESSION else GBTClassifier
    return estimator_cls(
        maxIter=params["trees"],
        stepSize=params["learning_rate"],
        maxDepth=params["max_depth"],
        minInstancesPerNode=params.get("min_leaf_rows") or params["min_leaf_weight"],
        subsamplingRate=params["row_sampling"],
        featureSubsetStrategy=str(float(params["column_sampling"])),
        seed=seed,
    )
