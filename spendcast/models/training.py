"""Fit models on encoded training data and generate predictions."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Lock
from typing import Any, Self

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, zeroifnull

from spendcast.columns import COUNT_TRANSACTIONS, DAYS_SINCE_LAST, WINDOW_KEY
from spendcast.functions.names import named
from spendcast.models.binning import BinnedRows
from spendcast.models.boosting import (
    MIN_ROWS_FOR_BLOCK_BOOSTING,
    Booster,
    fit_boosted_trees,
)
from spendcast.models.condensing import MAX_COMPRESSED_FEATURES, WEIGHT, compress_rows
from spendcast.models.encoding import FEATURES, Encoding
from spendcast.models.families import DEFAULT_SEED, TREE_FAMILIES, Candidate
from spendcast.models.forests import StoredForest, get_subforest_sizes
from spendcast.models.tasks import CLASSIFICATION, REGRESSION, ReportFunction, Task
from spendcast.operators.concurrency import together
from spendcast.sources.scratch import checkpoint_dataframe

LABEL = "_label"
# Iterative fits launch hundreds of jobs, so partitions must amortise task overhead but still fit in memory.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000
# Each fit caches its own copy of the data: one bin index per feature, plus per-row object overhead.
CACHE_BYTES_PER_CORE = 600_000_000
_CACHE_BYTES_PER_FEATURE = 4
_CACHE_BYTES_PER_ROW = 200


@dataclass(frozen=True)
class Model:
    """A fitted estimator together with the encoding and feature selection it was fitted on."""

    task: Task
    encoding: Encoding
    fitted: Transformer | StoredForest
    family: str
    params: dict[str, Any] = field(default_factory=dict)

    def predict(self, df: DataFrame, output_column: str | None = None) -> DataFrame:
        """Add the raw prediction column: the value for regressors, or the probability of label 1 for classifiers."""
        return self._predict_encoded(
            self.encoding.transform(df), df.columns, output_column
        )

    def _predict_encoded(
        self,
        encoded_df: DataFrame,
        keep_columns: Sequence[str],
        output_column: str | None = None,
    ) -> DataFrame:
        is_stored_forest = isinstance(self.fitted, StoredForest)
        scored_df = (
            encoded_df if is_stored_forest else self.fitted.transform(encoded_df)
        )
        if is_stored_forest:
            prediction = self.fitted.prediction(FEATURES)
        elif self.task == CLASSIFICATION:
            # A forest trained without any positive labels has no probability entry for label 1.
            prediction = zeroifnull(
                get(vector_to_array(self.fitted.getProbabilityCol()), 1)
            )
        else:
            prediction = col(self.fitted.getPredictionCol())
        return scored_df.select(
            *map(named, keep_columns),
            prediction.alias(output_column or self.task.output),
        )

    def measure(
        self, labelled_df: DataFrame, report: ReportFunction | None = None
    ) -> dict[str, float | None]:
        """Compute metrics on labelled data using ``report``, which defaults to the task's report."""
        return self._figures(self.predict(labelled_df), report)

    def measure_encoded(
        self, encoded_df: DataFrame, report: ReportFunction | None = None
    ) -> dict[str, float | None]:
        """Compute the same metrics as ``measure`` on labelled data already transformed by this model's encoder."""
        return self._figures(
            self._predict_encoded(encoded_df, [self.task.target]), report
        )

    def _figures(
        self, scored_df: DataFrame, report: ReportFunction | None
    ) -> dict[str, float | None]:
        return (
            (report or self.task.report)(scored_df, self.task.score_columns)
            .collect()[0]
            .asDict()
        )


def build_labelled_vectors(
    train_df: DataFrame, task: Task, encoder: Encoding, *keep_columns: str
) -> DataFrame:
    """Return each row's feature vector and label for ``task``, followed by any ``keep_columns``."""
    return encoder.transform(train_df).select(
        FEATURES, col(task.target).cast("double").alias(LABEL), *keep_columns
    )


def _set_input_columns(estimator: Estimator) -> Estimator:
    return estimator.copy().setFeaturesCol(FEATURES).setLabelCol(LABEL)


def _fit(estimator: Estimator, vectors: DataFrame) -> Transformer:
    return _set_input_columns(estimator).fit(vectors)


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused across multiple fits."""

    task: Task
    encoding: Encoding
    vectors: DataFrame
    row_count: int | None
    _binnings: dict[tuple[int, int], BinnedRows] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _binning_lock: Lock = field(
        default_factory=Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        task: Task,
        encoder: Encoding | None = None,
        placed: bool = True,
        counted: bool = True,
    ) -> Self:
        """Encode ``train_df``, which must contain only training rows to avoid data leakage.

        Rows are repartitioned and sorted by key, so a seeded fit does not depend on the table's
        physical layout. The vectors are checkpointed, so later passes do not rescan the source.
        Least squares needs neither step, so it can use ``placed=False`` to skip the shuffle and write.
        It does not need the row count either, so it can use ``counted=False`` to save a pass.
        """
        row_count = train_df.count() if counted else None
        is_empty = row_count == 0 if counted else train_df.isEmpty()
        if is_empty:
            raise ValueError("There are no training rows")
        encoder = encoder or Encoding.fit(train_df)
        if not encoder.width:
            raise ValueError("The training table has no features")
        if not placed:
            return cls(
                task,
                encoder,
                build_labelled_vectors(train_df, task, encoder),
                row_count,
            )
        num_cores = train_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_cores, math.ceil(row_count / MIN_ROWS_PER_TASK)),
            math.ceil(row_count / MAX_ROWS_PER_TASK),
        )
        vectors = build_labelled_vectors(train_df, task, encoder, *WINDOW_KEY)
        sorted_vectors = vectors.repartition(
            num_partitions, *WINDOW_KEY
        ).sortWithinPartitions(*WINDOW_KEY)
        return cls(
            task,
            encoder,
            checkpoint_dataframe(sorted_vectors.drop(*WINDOW_KEY)),
            row_count,
        )

    @classmethod
    def by_family(
        cls,
        train_df: DataFrame,
        task: Task,
        families: Collection[str],
        excluded_columns: Collection[str] = (),
        keep_constants: bool = True,
        counted: bool = True,
    ) -> dict[str, Self]:
        """Return a suitably encoded training set for each model family. Tree families share one set."""
        tree_encoder = Encoding.fit(train_df, excluded_columns, for_trees=True)

        def build_training_set(for_trees: bool) -> Self:
            encoder = tree_encoder if for_trees else tree_encoder.with_indicators()
            placed = for_trees or "logistic" in families
            return cls.of(
                train_df,
                task,
                encoder if keep_constants else encoder.without_constants(),
                placed,
                counted,
            )

        tree_flags = list({family in TREE_FAMILIES for family in families})
        training_sets = dict(
            zip(
                tree_flags,
                together(
                    train_df.sparkSession,
                    *(partial(build_training_set, flag) for flag in tree_flags),
                ),
            )
        )
        return {family: training_sets[family in TREE_FAMILIES] for family in families}

    def fits_at_once(self, max_parallelism: int = 4) -> int:
        """Estimate how many fits, up to ``max_parallelism``, can run concurrently without spilling to disk."""
        cache_bytes = (
            CACHE_BYTES_PER_CORE
            * self.vectors.sparkSession.sparkContext.defaultParallelism
        )
        bytes_per_row = _CACHE_BYTES_PER_ROW + _CACHE_BYTES_PER_FEATURE * len(
            self.encoding.names
        )
        return max(
            1, min(max_parallelism, cache_bytes // (bytes_per_row * self.row_count))
        )

    def keeping(self, feature_names: Collection[str]) -> Self:
        """Return a copy of this training set restricted to the given encoded features."""
        selected_names = set(feature_names)
        indices = [
            index
            for index, name in enumerate(self.encoding.names)
            if name in selected_names
        ]
        slicer = VectorSlicer(inputCol=FEATURES, outputCol="_kept", indices=indices)
        vectors = slicer.transform(self.vectors).select(
            col("_kept").alias(FEATURES), LABEL
        )
        return replace(
            self, encoding=self.encoding.keeping(selected_names), vectors=vectors
        )

    @property
    def _is_dense_and_narrow(self) -> bool:
        return (
            self.encoding.width == len(self.encoding.scales) <= MAX_COMPRESSED_FEATURES
        )

    def _suits_blocks(self, estimator: Estimator) -> bool:
        """Return whether to use block boosting, which needs trees with splits, enough rows and no sparse indicators."""
        has_splits = (
            isinstance(estimator, Booster)
            and min(estimator.getMaxIter(), estimator.getMaxDepth()) > 0
        )
        return (
            has_splits
            and self.row_count >= MIN_ROWS_FOR_BLOCK_BOOSTING
            and not self.encoding.slot_counts
        )

    def _binned(self, bin_count: int, seed: int) -> BinnedRows:
        """Return the binned row blocks, computing them on first use while concurrent fits wait on the lock."""
        with self._binning_lock:
            if (bin_count, seed) not in self._binnings:
                self._binnings[bin_count, seed] = BinnedRows.of(
                    self.vectors, FEATURES, LABEL, bin_count, seed
                )
            return self._binnings[bin_count, seed]

    def fit(self, candidate: Candidate, seed: int = DEFAULT_SEED) -> Model:
        """Fit a candidate from one of the built-in model families."""
        estimator = candidate.estimator(self.task, self.row_count, seed)
        if (
            candidate.family == "forest"
            and len(subforest_sizes := get_subforest_sizes(estimator, self.row_count))
            > 1
        ):
            fitted = StoredForest.grow(
                _set_input_columns(estimator),
                self.vectors,
                subforest_sizes,
                self.fits_at_once(),
            )
        elif self._suits_blocks(estimator):
            fitted = fit_boosted_trees(
                estimator, self._binned(estimator.getMaxBins(), seed)
            )
        elif candidate.family == "linear" and self._is_dense_and_narrow:
            fitted = _fit(
                estimator.setWeightCol(WEIGHT),
                checkpoint_dataframe(compress_rows(self.vectors, FEATURES, LABEL)),
            )
        else:
            fitted = _fit(estimator, self.vectors)
        return Model(
            self.task, self.encoding, fitted, candidate.family, candidate.all_params
        )

    def fit_estimator(self, estimator: Estimator) -> Model:
        """Fit any MLlib regressor or probabilistic classifier."""
        return Model(
            self.task,
            self.encoding,
            _fit(estimator, self.vectors),
            type(estimator).__name__,
        )


def fit_model(train_df: DataFrame, task: Task, candidate: Candidate) -> Model:
    """Encode the training data for the candidate's model family and fit the model."""
    return TrainingSet.by_family(train_df, task, [candidate.family])[
        candidate.family
    ].fit(candidate)


def fit_least_squares_model(train_df: DataFrame, columns: Sequence[str]) -> Model:
    """Fit an unregularised linear regression of future value on a few numeric columns in a single pass."""
    encoder = Encoding.unscaled(columns)
    fitted = _fit(
        LinearRegression(tol=1e-15),
        build_labelled_vectors(train_df, REGRESSION, encoder),
    )
    return Model(
        REGRESSION, encoder, fitted, "linear", {"fit_intercept": True, "ridge": 0.0}
    )


def fit_rfm_model(train_df: DataFrame, value_column: str = "value") -> Model:
    """Fit a least squares model on recency, frequency and monetary value (RFM)."""
    return fit_least_squares_model(
        train_df, [DAYS_SINCE_LAST, COUNT_TRANSACTIONS, f"sum_{value_column}"]
    )
