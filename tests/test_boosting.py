"""Tests that boosting on blocks of binned rows, which is far cheaper, reproduces MLlib's model."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, rand, randn, sqrt, when, zeroifnull

from spendcast.columns import FUTURE_CLASS, FUTURE_VALUE, SPLIT, TRAIN, VALIDATE
from spendcast.models import binning, boosting
from spendcast.models.families import Candidate
from spendcast.models.store import ModelStore
from spendcast.models.tasks import CLASSIFICATION, REGRESSION
from spendcast.models.training import TrainingSet
from spendcast.operators.training_rows import filter_by_splits
from tests.support import assert_same_rows, to_pandas

SUBSAMPLED_CANDIDATE = Candidate(
    "boosted_leafwise",
    {"trees": 3, "max_depth": 4, "row_sampling": 0.7, "column_sampling": 0.6},
)


@pytest.fixture(scope="module")
def table(spark):
    """Build a training table large enough that bin edges are computed from a sample."""
    features_df = spark.range(0, 33_000, 1, 2).select(
        col("id").cast("string").alias("customer_id"),
        lit("2024-01-01").cast("date").alias("window_date"),
        when(col("id") % 11 == 0, VALIDATE).otherwise(TRAIN).alias(SPLIT),
        randn(1).alias("x1"),
        when(rand(10) < 0.8, rand(20)).alias("x2"),
        floor(rand(30) * 5).alias("visits"),
        lit(1.0).alias("constant"),
        floor(sqrt(col("id") % 9)).cast("string").alias("segment"),
    )
    target = (
        col("x1") * col("visits")
        - 4 * zeroifnull("x2")
        + col("segment").cast("int")
        + 4 * randn(50)
    )
    return features_df.withColumns(
        {FUTURE_VALUE: target, FUTURE_CLASS: (col(FUTURE_VALUE) > 0).cast("long")}
    )


def predictions(model, df):
    scored = to_pandas(model.predict(filter_by_splits(df, VALIDATE)))
    return scored.sort_values("customer_id")[model.task.output].to_numpy()


def fit_and_compare_with_mllib(df, task, candidate):
    """Force block boosting, assert that its predictions match MLlib's, and return the fitted model."""
    training_set = TrainingSet.by_family(
        filter_by_splits(df, TRAIN), task, [candidate.family]
    )[candidate.family]
    model = replace(training_set, row_count=boosting.MIN_ROWS_FOR_BLOCK_BOOSTING).fit(
        candidate
    )
    assert isinstance(
        model.fitted,
        boosting.BoostedValues if task == REGRESSION else boosting.BoostedOdds,
    )
    mllib_model = training_set.fit_estimator(
        candidate.estimator(task, training_set.row_count)
    )
    np.testing.assert_allclose(
        predictions(model, df), predictions(mllib_model, df), atol=1e-9
    )
    return model


@pytest.mark.parametrize(
    "candidate",
    [Candidate("boosted_depthwise", {"trees": 3}), SUBSAMPLED_CANDIDATE],
    ids=["whole", "sampled"],
)
def test_classifier_matches_mllib_and_round_trips_through_store(
    table, warehouse, candidate
):
    model = fit_and_compare_with_mllib(table, CLASSIFICATION, candidate)
    store = ModelStore.of(warehouse)
    assert_same_rows(store.load(store.save(model)).predict(table), model.predict(table))


def test_regressor_keeps_all_trees_when_cached_predictions_are_refreshed(
    table, warehouse, monkeypatch
):
    monkeypatch.setattr(boosting, "_TREES_PER_UPDATE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 4)
    model = fit_and_compare_with_mllib(
        table, REGRESSION, Candidate("boosted_depthwise", {"trees": 8, "max_depth": 2})
    )
    store = ModelStore.of(warehouse)
    assert_same_rows(store.load(store.save(model)).predict(table), model.predict(table))


def test_regression_tree_supports_node_ids_above_255(table):
    model = fit_and_compare_with_mllib(
        table, REGRESSION, Candidate("boosted_depthwise", {"trees": 2, "max_depth": 8})
    )
    assert model.fitted.nodes.agg(F.max("node")).first()[0] > 255


def test_regression_without_useful_split_yields_single_leaf_trees(table):
    model = fit_and_compare_with_mllib(
        table.drop("x1", "x2", "visits", "segment"), REGRESSION, SUBSAMPLED_CANDIDATE
    )
    assert model.fitted.nodes.count() == 3


def test_sampling_masks_align_with_rows_when_blocks_end_mid_batch(table, configure):
    vectors_df = TrainingSet.of(filter_by_splits(table, VALIDATE), REGRESSION).vectors
    sampling_masks = [rand(3) < 0.5, rand(4) < 0.9]
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "71")
    binned = binning.BinnedRows.of(
        vectors_df, *vectors_df.columns, bin_count=32, seed=1
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    blocks = [
        np.unpackbits(bits, 1, len(labels))
        for _, labels, bits in binned.arrays(sampling_masks).collect()
    ]
    assert len(blocks) == 11
    np.testing.assert_array_equal(
        np.hstack(blocks).T, vectors_df.select(sampling_masks).collect()
    )
