"""Tests for sampling, feature encoding and feature selection."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from spendcast.columns import FUTURE_VALUE, SPLIT, TRAIN
from spendcast.models.encoding import FEATURES, Encoding, with_indicator_slots
from spendcast.models.selection import (
    score_features,
    select_above_threshold,
    get_top_features,
)
from spendcast.operators.joins import salted_join
from spendcast.operators.training_rows import filter_by_splits, stratified_sample
from tests.samples import to_spark_df, make_linear_dataset
from tests.support import assert_rows, assert_same_rows, to_pandas

ROWS = make_linear_dataset()


@pytest.fixture(scope="module")
def table(spark):
    return to_spark_df(spark, ROWS)


@pytest.fixture(scope="module")
def encoding(table):
    return Encoding.fit(filter_by_splits(table, TRAIN))


def to_feature_matrix(encoder, df):
    return np.stack(
        to_pandas(encoder.transform(df).select(vector_to_array(FEATURES).alias("x"))).x
    )


def test_standardizes_numeric_features_and_drops_first_category(table, encoding):
    assert (encoding.names, encoding.width) == (
        ["x1", "x2", "noise", "constant", "segment"],
        7,
    )
    numeric_features = ROWS[["x1", "x2", "noise"]]
    train = numeric_features[ROWS[SPLIT] == TRAIN]
    indicators = [ROWS.segment == "south", ROWS.segment == "west", ROWS.segment.isna()]
    expected = np.column_stack(
        [
            ((numeric_features - train.mean()) / train.std(ddof=0)).fillna(0),
            np.zeros(len(ROWS)),
            *indicators,
        ]
    )
    np.testing.assert_allclose(to_feature_matrix(encoding, table), expected, atol=1e-12)


def test_selected_features_match_columns_of_full_encoding(table, encoding):
    expected = to_feature_matrix(encoding, table)[:, [1, 5]]
    selected = ["segment=west", "x2"]
    superset_encoder = Encoding.fit_selected(
        filter_by_splits(table, TRAIN), ["x1", "segment:null", *selected]
    )
    np.testing.assert_allclose(
        to_feature_matrix(superset_encoder.keeping(selected), table), expected
    )
    np.testing.assert_allclose(
        to_feature_matrix(
            Encoding.fit_selected(filter_by_splits(table, TRAIN), selected), table
        ),
        expected,
    )


@pytest.mark.parametrize("count", [10, 65, 5000])
def test_categorical_encoding_is_consistent_across_cardinalities(frame, count):
    notes = [f"n{i:04}" for i in range(count)]
    train_df = frame(zip(notes + notes[:3]), "note string")
    input_df = frame(zip([*notes, "unseen", None]), "note string")

    def get_nonzero_entries(encoder):
        arrays = (
            (note, vector.toArray())
            for note, vector in encoder.transform(input_df).collect()
        )
        return {
            note: {slot: array[slot] for slot in np.flatnonzero(array)}
            for note, array in arrays
        }

    zero_vectors = {notes[0]: {}, "unseen": {}, None: {}}
    assert get_nonzero_entries(Encoding.fit(train_df)) == zero_vectors | {
        note: {slot: 1} for slot, note in enumerate(notes[1:])
    }
    frequencies = {note: {0: 1 + (note in notes[:3])} for note in notes}
    assert (
        get_nonzero_entries(Encoding.fit(train_df, for_trees=True))
        == zero_vectors | frequencies
    )


def test_vectors_are_unchanged_when_categories_exceed_broadcast_threshold(
    table, encoding
):
    shuffle_join_encoder = replace(
        encoding, categories=replace(encoding.categories, broadcast_rows=1)
    )
    actual_df, expected_df = (
        encoder.transform(table).select("customer_id", FEATURES)
        for encoder in (shuffle_join_encoder, encoding)
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_slots_are_unchanged_when_categories_exceed_broadcast_threshold(table):
    train_df = filter_by_splits(table, TRAIN)
    broadcast_df = with_indicator_slots(table, train_df)
    expected = [
        ("north", None, 3),
        ("south", 0, 3),
        ("west", 1, 3),
        (None, 2, 3),
        ("abroad", None, 3),
    ]
    assert_rows(
        broadcast_df.select("segment", "segment_slot", "indicator_count").distinct(),
        expected,
    )
    assert_same_rows(
        with_indicator_slots(table, train_df, broadcast_rows=1), broadcast_df
    )


def test_variance_threshold_rejects_only_constant_feature(table):
    scores_df = select_above_threshold(
        score_features(filter_by_splits(table, TRAIN), "variance", FUTURE_VALUE)
    )
    assert_rows(
        scores_df.where(~col("selected")), [("constant", 0.0, False)], tolerance=0
    )


def test_only_mutual_information_detects_nonlinear_relationship(table):
    nonlinear_df = filter_by_splits(table, TRAIN).withColumn(
        FUTURE_VALUE, col("x1") ** 2 + col("x2") / 3
    )
    assert get_top_features(
        score_features(nonlinear_df, "mutual_info", FUTURE_VALUE), 2
    ) == ["x1", "x2"]
    assert get_top_features(
        score_features(nonlinear_df, "f_regression", FUTURE_VALUE), 1
    ) == ["x2"]


def test_perfect_correlation_scores_infinity_and_ties_break_by_name(table):
    correlated_df = table.select(
        FUTURE_VALUE,
        "x1",
        (col(FUTURE_VALUE) * -2).alias("b"),
        col(FUTURE_VALUE).alias("a"),
    )
    scores_df = score_features(correlated_df, "f_regression", FUTURE_VALUE)
    assert dict(scores_df.collect())["b"] == math.inf
    assert get_top_features(scores_df, 5) == ["a", "b", "x1"]


def test_unknown_selection_method_raises(table):
    with pytest.raises(ValueError, match="Unknown selection method"):
        score_features(table, "chi2", FUTURE_VALUE)


def test_stratified_sample_is_independent_of_row_order(table):
    sample_df = stratified_sample(table, 60)
    assert dict(sample_df.groupBy(SPLIT).count().collect()) == {
        "TRAIN": 40,
        "VALIDATE": 10,
        "TEST": 10,
    }
    assert_same_rows(stratified_sample(table.repartition(3, "x1"), 60), sample_df)


def test_only_high_cardinality_column_uses_salted_join(table, monkeypatch):
    df = table.withColumn("page", col("customer_id"))
    encoder = Encoding.fit(df, for_trees=True)
    join_calls = []
    monkeypatch.setattr(
        "spendcast.models.encoding.salted_join",
        lambda *args: join_calls.append(1) or salted_join(*args),
    )
    joined_df = replace(
        encoder, categories=replace(encoder.categories, broadcast_rows=10)
    ).transform(df)
    assert len(join_calls) == 1
    compared_columns = (
        "customer_id",
        vector_to_array(FEATURES).cast("string").alias("vector"),
    )
    assert_same_rows(
        joined_df.select(*compared_columns),
        encoder.transform(df).select(*compared_columns),
    )
