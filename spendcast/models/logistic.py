"""Fit regularized logistic regression to its exact optimum, for one penalty or a grid of penalties.

With correlated features, MLlib's quasi-Newton solver needs hundreds of passes over the data to
converge for each penalty. Newton's method needs about ten, and each pass covers the whole grid: tasks
aggregate each model's loss, gradient and Hessian, and only those sums are collected. The Hessian grows
quadratically with the number of features, so high-dimensional problems fall back to MLlib. Results
from both solvers must pass the same optimality check.

Each update is a proximal Newton step (Lee, Sun and Saunders, 2014), solved by feature-sign
search (Lee, Battle, Raina and Ng, 2006).
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    from_json,
    get,
    lit,
    sequence,
    size,
    transform,
    unwrap_udt,
    zip_with,
)

from spendcast.columns import RETURN_PROBABILITY, TRAIN, VALIDATE
from spendcast.models.encoding import FEATURES
from spendcast.models.families import L1_RATIOS, Candidate
from spendcast.models.tasks import CLASSIFICATION
from spendcast.models.training import LABEL, TrainingSet, build_labelled_vectors
from spendcast.operators.frames import small_frame
from spendcast.operators.training_rows import filter_by_splits

MAX_NEWTON_FEATURES = 256
MAX_PASSES = 100
MAX_MLLIB_PASSES = 5000
# A fit has converged when the next step's predicted decrease is below this fraction of the objective.
TOLERANCE = 1e-13
# Largest subgradient magnitude allowed for any weight at the optimum, per training row.
MAX_RESIDUAL_GRADIENT = 1e-6


@dataclass(frozen=True)
class Penalty:
    """A regularization type and its inverse strength, which weights the summed log loss against the penalty."""

    kind: str
    inverse_strength: float

    def cost(self, weights: np.ndarray) -> float:
        """Return the regularization term, excluding the intercept (the first weight)."""
        l1_ratio = L1_RATIOS[self.kind]
        coefficients = weights[1:]
        return float(
            l1_ratio * np.abs(coefficients).sum()
            + (1 - l1_ratio) * coefficients @ coefficients / 2
        )

    def pull(self, weights: np.ndarray, loss_gradient: np.ndarray) -> float:
        """Return the largest optimality (KKT) violation of any weight, in units of the loss; 0 at the optimum."""
        strength = (np.arange(len(weights)) > 0) / self.inverse_strength
        l1 = L1_RATIOS[self.kind] * strength
        smooth_grad = loss_gradient + (strength - l1) * weights
        return float(
            np.where(
                weights == 0,
                np.abs(smooth_grad) - l1,
                np.abs(smooth_grad + l1 * np.sign(weights)),
            ).max()
        )


def _aggregate_loss_and_derivatives(
    vectors: DataFrame, models: Sequence[np.ndarray], derivatives: int
) -> np.ndarray:
    """Aggregate each model's row count, summed log loss and derivatives in a single pass.

    ``derivatives`` is the highest order to compute: 0 for none, 1 for the gradient, 2 to add the Hessian.
    Vectors stay sparse unless the Hessian is requested.
    """
    num_weights = len(models[0])
    shape = (
        len(models),
        2 + sum(num_weights**order for order in range(1, derivatives + 1)),
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            labels = batch["label"].to_numpy()
            values = batch["values"].flatten().to_numpy()
            row_indices = batch["values"].value_parent_indices().to_numpy()
            col_indices = batch["indices"].flatten().to_numpy() + 1
            if derivatives == 2:
                design_matrix = np.zeros((len(labels), num_weights))
                design_matrix[:, 0], design_matrix[row_indices, col_indices] = 1, values
            for acc, weights in zip(sums, models):
                margins = weights[0] + np.bincount(
                    row_indices, values * weights[col_indices], len(labels)
                )
                softplus = np.logaddexp(0, margins)
                probs = np.exp(margins - softplus)
                acc[:2] += len(labels), (softplus - labels * margins).sum()
                if derivatives:
                    acc[2] += (probs - labels).sum()
                    acc[2 : 2 + num_weights] += np.bincount(
                        col_indices, values * (probs - labels)[row_indices], num_weights
                    )
                if derivatives == 2:
                    weighted_design = (
                        design_matrix * np.sqrt(probs * (1 - probs))[:, None]
                    )
                    acc[2 + num_weights :] += (
                        weighted_design.T @ weighted_design
                    ).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})

    vector = unwrap_udt(FEATURES)
    indices = coalesce(vector["indices"], sequence(lit(0), size(vector["values"]) - 1))
    sparse_df = vectors.select(
        indices.alias("indices"),
        vector["values"].alias("values"),
        col(LABEL).alias("label"),
    )
    partial_sums_df = sparse_df.mapInArrow(sum_partition, "cell bigint, part double")
    aggregated = (
        partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    totals = np.zeros(math.prod(shape))
    totals[aggregated["cell"].to_numpy()] = aggregated["total"].to_numpy()
    return totals.reshape(shape)


def _minimise_quadratic(
    hessian: np.ndarray, linear: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the x that minimizes ``x @ hessian @ x / 2 + linear @ x + l1 @ abs(x)``."""
    x, signs = start.copy(), np.sign(start)
    for _ in range(50 * len(x)):
        active = (signs != 0) | (l1 == 0)
        candidate = np.zeros_like(x)
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -(linear + l1 * signs)[active]
        )
        sign_flips = np.flatnonzero((l1 > 0) & (candidate * signs < 0))
        if sign_flips.size:
            step_sizes = x[sign_flips] / (x - candidate)[sign_flips]
            x += step_sizes.min() * (candidate - x)
            x[sign_flips[step_sizes.argmin()]] = signs[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        gradient = hessian @ candidate + linear
        violations = np.where(active, 0, np.abs(gradient) - l1 * (1 + 1e-9))
        if violations.max() <= 0:
            break
        signs[violations.argmax()] = -np.sign(gradient[violations.argmax()])
    return x


class _NewtonFit:
    """Solver state for one penalty: the best weights so far and the trial weights for the next pass."""

    def __init__(self, penalty: Penalty, num_weights: int) -> None:
        self.penalty = penalty
        self.best = self.trial = np.zeros(num_weights)
        self.objective = math.inf
        self.is_done = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the sums at the trial weights, or halve the last step if the objective increased."""
        num_weights = len(self.trial)
        scaled_sums = sums * self.penalty.inverse_strength
        objective = scaled_sums[1] + self.penalty.cost(self.trial)
        tolerance = TOLERANCE * max(1.0, objective)
        if objective > self.objective + tolerance:
            self.trial = (self.best + self.trial) / 2
            return
        self.best, self.objective = self.trial, objective
        gradient = scaled_sums[2 : 2 + num_weights]
        hessian = scaled_sums[2 + num_weights :].reshape(num_weights, num_weights)
        # Damping makes the step unique when features are collinear, without changing the optimum.
        hessian = hessian + np.eye(num_weights) * 1e-10 * max(1.0, hessian.max())
        l1_ratio = L1_RATIOS[self.penalty.kind]
        is_penalized = np.arange(num_weights) > 0
        self.trial = _minimise_quadratic(
            hessian + np.diag((1 - l1_ratio) * is_penalized),
            gradient - hessian @ self.best,
            l1_ratio * is_penalized,
            self.best,
        )
        penalty_decrease = self.penalty.cost(self.best) - self.penalty.cost(self.trial)
        self.is_done = (
            penalty_decrease - gradient @ (self.trial - self.best) <= tolerance
        )


def _fit_with_newton(
    vectors: DataFrame, num_weights: int, grid: Sequence[Penalty]
) -> list[np.ndarray]:
    fits = [_NewtonFit(penalty, num_weights) for penalty in grid]
    for _ in range(MAX_PASSES):
        active_fits = [fit for fit in fits if not fit.is_done]
        if not active_fits:
            break
        trial_weights = [fit.trial for fit in active_fits]
        for fit, sums in zip(
            active_fits,
            _aggregate_loss_and_derivatives(vectors, trial_weights, derivatives=2),
        ):
            fit.advance(sums)
    return [fit.trial for fit in fits]


def _fit_with_mllib(training_set: TrainingSet, penalty: Penalty) -> np.ndarray:
    params = {"penalty": penalty.kind, "inverse_strength": penalty.inverse_strength}
    model = training_set.fit(
        Candidate(
            "logistic", params | {"max_iter": MAX_MLLIB_PASSES, "tolerance": TOLERANCE}
        )
    )
    return np.append(model.fitted.intercept, model.fitted.coefficients.toArray())


def fit_optimal_weights(
    training_set: TrainingSet,
    grid: Sequence[Penalty],
    max_newton_features: int = MAX_NEWTON_FEATURES,
) -> list[np.ndarray]:
    """Return the intercept followed by the feature coefficients for each penalty. Raise if a fit did not converge."""
    if training_set.encoding.width > max_newton_features:
        models = [_fit_with_mllib(training_set, penalty) for penalty in grid]
    else:
        models = _fit_with_newton(
            training_set.vectors, training_set.encoding.width + 1, grid
        )
    for penalty, weights, sums in zip(
        grid,
        models,
        _aggregate_loss_and_derivatives(training_set.vectors, models, derivatives=1),
    ):
        if (
            not penalty.pull(weights, sums[2:])
            <= MAX_RESIDUAL_GRADIENT * training_set.row_count
        ):
            raise RuntimeError(f"The logistic fit for {penalty} did not converge")
    return models


def with_optimal_probability(
    rows: DataFrame, train_df: DataFrame, penalty: Penalty
) -> DataFrame:
    """Fit a model on ``train_df`` and add its predicted probability of label 1 to ``rows``."""
    training_set = TrainingSet.of(train_df, CLASSIFICATION)
    intercept, *coefficients = fit_optimal_weights(training_set, [penalty])[0].tolist()
    vector = unwrap_udt(FEATURES)
    weights = from_json(lit(json.dumps(coefficients)), "array<double>")
    active_weights = coalesce(
        transform(vector["indices"], lambda index: get(weights, index)), weights
    )
    terms = zip_with(
        vector["values"], active_weights, lambda value, weight: value * weight
    )
    margin = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
    return (
        training_set.encoding.transform(rows)
        .withColumn(RETURN_PROBABILITY, 1 / (1 + exp(-margin)))
        .drop(FEATURES)
    )


def evaluate_penalty_grid(
    table: DataFrame,
    grid: Sequence[Penalty],
    max_newton_features: int = MAX_NEWTON_FEATURES,
) -> DataFrame:
    """Return the minimized objective on TRAIN and the mean log loss on VALIDATE for each penalty."""
    training_set = TrainingSet.of(filter_by_splits(table, TRAIN), CLASSIFICATION)
    models = fit_optimal_weights(training_set, grid, max_newton_features)
    train_losses = _aggregate_loss_and_derivatives(
        training_set.vectors, models, derivatives=0
    )[:, 1]
    validation_df = build_labelled_vectors(
        filter_by_splits(table, VALIDATE), CLASSIFICATION, training_set.encoding
    )
    validation_sums = _aggregate_loss_and_derivatives(
        validation_df, models, derivatives=0
    )
    rows = [
        (
            penalty.kind,
            f"{penalty.inverse_strength:g}",
            penalty.inverse_strength * train_loss + penalty.cost(weights),
            loss / count if count else None,
        )
        for penalty, weights, train_loss, (count, loss) in zip(
            grid, models, train_losses, validation_sums
        )
    ]
    schema = "penalty string, inverse_strength string, objective double, validate_log_loss double"
    return small_frame(table.sparkSession, rows, schema)
