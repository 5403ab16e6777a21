"""Tests for evaluation metrics on a worked example, on edge cases and across many partitions."""

import pytest
from pyspark.sql.functions import col

from spendcast.operators import class_metrics, error_metrics
from spendcast.operators.scores import ScoreColumns
from spendcast.queries import evaluation, evaluation_sql
from tests.samples import day
from tests.support import assert_matches_sql, assert_rows

ACTUALS = [0, 0, 10, 0, 5, 20, 0, 40, 15, 100, 30, 80]
PREDICTIONS = [-2, 1, 3, 3, 8, 12, 14, 25, 25, 60, 45, 90]
COLUMNS = ScoreColumns(actual="y", predicted="p", groups=("model",), key=("id",))


@pytest.fixture(scope="module")
def scores_of(frame):
    def build_scores(**pairs_by_model):
        rows = [
            (name, i, y, p)
            for name, pairs in pairs_by_model.items()
            for i, (y, p) in enumerate(pairs)
        ]
        return frame(rows, "model string, id int, y double, p double")

    return build_scores


@pytest.fixture(scope="module")
def scores(scores_of):
    return scores_of(m=zip(ACTUALS, PREDICTIONS))


def test_regression_metrics(scores):
    metrics = error_metrics.regression_metrics(scores, COLUMNS).drop("model", "rmsle")
    assert_rows(
        metrics, [(12, 10.666667, 0.470833, 4, 14.668560, 0.787490)], tolerance=1e-6
    )


def test_equal_errors_all_fall_in_the_first_bin(scores_of):
    histogram = error_metrics.error_histogram(
        scores_of(m=[(1, 3), (5, 7)]), COLUMNS, number_bins=2
    )
    assert_rows(histogram, [("m", 1, 2, 2, 2), ("m", 2, 2, 2, 0)])


def test_classification_metrics(scores):
    probabilities = scores.withColumn("p", 0.5 + (col("p") - 10) / 200)
    metrics = class_metrics.classification_metrics(probabilities, COLUMNS)
    assert_rows(
        metrics, [("m", 6, 1, 2, 3, 0.75, 6 / 7, 0.75, 0.8, 0.755556)], tolerance=1e-6
    )
    assert class_metrics.classifier_objectives(
        probabilities, COLUMNS
    ).first().roc_area == pytest.approx(0.890625)


def test_auc_is_null_when_a_required_class_is_missing(scores_of):
    scores = scores_of(
        positive=[(5, 0.2), (5, 0.9)], negative=[(1, 0.2)], tied=[(0, 0.3), (5, 0.3)]
    )
    auc_df = class_metrics.classifier_objectives(scores, COLUMNS).select(
        "model", "roc_area", "pr_area"
    )
    assert_rows(
        auc_df, [("positive", None, 1), ("negative", None, None), ("tied", 0.5, 0.5)]
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (evaluation.evaluation_report, evaluation_sql.EVALUATION_REPORT),
        (evaluation.classifier_objectives, evaluation_sql.CLASSIFIER_OBJECTIVES),
    ],
    ids=["ranks", "curves"],
)
def test_reports_match_sql_when_ties_span_partitions(spark, folders, report, statement):
    assert_matches_sql(report(spark, folders["awkward"]), folders["awkward"], statement)
