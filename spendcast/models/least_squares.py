"""Fit multiple related least-squares models from a single pass over the data.

Spark aggregates the Gram matrix of pairwise column products. Its size depends only on the number of
features, and it is sufficient to compute the coefficients and error for any subset of them.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, lit, posexplode

from spendcast.columns import FUTURE_VALUE, SPLIT, TRAIN, VALIDATE
from spendcast.functions.names import named
from spendcast.models.encoding import Scale, fit_scales
from spendcast.operators.frames import small_frame
from spendcast.operators.training_rows import FeatureColumns, filter_by_splits

# Singular values below this fraction of the largest are treated as zero (exact collinearity).
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Per-split Gram matrices: mean pairwise products of the intercept, standardized features and target."""

    scales: dict[str, Scale]
    products: dict[str, np.ndarray]

    @classmethod
    def of(cls, df: DataFrame, splits: Sequence[str]) -> Self:
        """Compute moments for the numeric features that vary on TRAIN, imputing missing values with the TRAIN mean."""
        all_scales = fit_scales(
            filter_by_splits(df, TRAIN), FeatureColumns.of(df).numeric
        )
        scales = {name: scale for name, scale in all_scales.items() if scale.deviation}
        features = [scale.apply(named(name)) for name, scale in scales.items()]
        terms = [lit(1.0), *features, col(FUTURE_VALUE).cast("double")]
        mean_products = (
            avg(col("term") * col("terms")[col_index])
            for col_index in range(len(terms))
        )
        gram_rows = (
            filter_by_splits(df, *splits)
            .select(SPLIT, array(*terms).alias("terms"))
            .select("*", posexplode("terms").alias("line", "term"))
            .groupBy(SPLIT, "line")
            .agg(array(*mean_products))
            .collect()
        )
        gram_by_split: dict[str, np.ndarray] = {}
        for split, row_index, values in gram_rows:
            gram_by_split.setdefault(split, np.zeros((len(terms), len(terms))))[
                row_index
            ] = values
        if TRAIN not in gram_by_split:
            raise ValueError("There are no training rows")
        return cls(scales, gram_by_split)

    def solve(self, predictors: np.ndarray) -> np.ndarray:
        """Solve the normal equations on TRAIN. Each row of ``predictors`` is a linear combination of the terms."""
        gram = self.products[TRAIN]
        normal_matrix = predictors @ gram @ predictors.T
        return np.linalg.lstsq(
            normal_matrix, predictors @ gram[-1], rcond=_RANK_TOLERANCE
        )[0]

    def rmse(
        self, split: str, predictors: np.ndarray, weights: np.ndarray
    ) -> float | None:
        """Return the root mean squared error of a fit on ``split``, or None if the split is empty."""
        if split not in self.products:
            return None
        residual_weights = weights @ predictors
        residual_weights[-1] -= 1
        return math.sqrt(
            max(0.0, residual_weights @ self.products[split] @ residual_weights)
        )

    def correlations(self) -> dict[str, float]:
        """Return each feature's Pearson correlation with the target on TRAIN."""
        gram = self.products[TRAIN]
        covariance = gram - np.outer(gram[0], gram[0])
        if covariance[-1, -1] <= _RANK_TOLERANCE * gram[-1, -1]:
            return dict.fromkeys(self.scales, 0.0)
        stddevs = np.sqrt(np.diag(covariance)[1:])
        return dict(zip(self.scales, covariance[1:-1, -1] / stddevs[:-1] / stddevs[-1]))


def linear_coefficients(df: DataFrame) -> DataFrame:
    """Return the coefficients of the unscaled numeric features, fitted with and without an intercept."""
    moments = Moments.of(df, [TRAIN])
    names = ["intercept", *moments.scales]
    stddevs = [1.0, *(scale.deviation for scale in moments.scales.values())]
    # Undo the centering so that the fit without an intercept passes through the origin.
    predictors = np.eye(len(names), len(names) + 1)
    predictors[1:, 0] = [
        scale.mean / scale.deviation for scale in moments.scales.values()
    ]
    rows = []
    for has_intercept in (True, False):
        term_slice = slice(0 if has_intercept else 1, None)
        weights = moments.solve(predictors[term_slice])
        rmse = moments.rmse(TRAIN, predictors[term_slice], weights)
        coefficients = zip(names[term_slice], weights / stddevs[term_slice])
        rows += [
            (has_intercept, term, float(weight), rmse) for term, weight in coefficients
        ]
    schema = "has_intercept boolean, term string, coefficient double, train_rmse double"
    return small_frame(df.sparkSession, rows, schema)


def feature_count_curve(df: DataFrame, min_features: int = 5) -> DataFrame:
    """Compute training and validation RMSE as features are added by descending absolute target correlation."""
    moments = Moments.of(df, [TRAIN, VALIDATE])
    abs_correlations = {
        name: round(abs(value), 9) for name, value in moments.correlations().items()
    }
    ranked_features = sorted(
        abs_correlations, key=lambda name: (-abs_correlations[name], name)
    )
    term_indices = {name: index for index, name in enumerate(moments.scales, start=1)}
    selection_matrix = np.eye(len(ranked_features) + 2)[
        [0, *map(term_indices.get, ranked_features)]
    ]
    rows, train_rmse = [], math.inf
    for num_features in range(min_features, len(ranked_features) + 1):
        predictors = selection_matrix[: num_features + 1]
        weights = moments.solve(predictors)
        # Adding a feature cannot increase training error; guard against floating-point rounding.
        train_rmse = min(train_rmse, moments.rmse(TRAIN, predictors, weights))
        rows.append(
            (
                num_features,
                ranked_features[num_features - 1],
                train_rmse,
                moments.rmse(VALIDATE, predictors, weights),
            )
        )
    schema = "n_features bigint, added_feature string, train_rmse double, validate_rmse double"
    return small_frame(df.sparkSession, rows, schema)
