"""Tests that approximate queries and samples stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from spendcast.columns import SPLIT, WINDOW_KEY
from spendcast.queries import checks, evaluation, features, model_inputs
from tests.support import run_sql


def parametrize_datasets(query):
    return pytest.mark.parametrize(
        ("query", "tables"), [(query, "medium"), (query, "awkward"), (query, "empty")]
    )


@pytest.fixture
def exact(folders, tables):
    return lambda sql: run_sql(folders[tables], sql).to_pandas()


@pytest.fixture
def models(exact):
    scores = exact("""
        SELECT model_id, future_value AS y, predicted_value AS p FROM holdout_scores
        WHERE isfinite(y) AND isfinite(p)
        """)
    return dict(list(scores.groupby("model_id")))


def assert_near_quantile(estimate, values, quantile):
    if values.empty:
        assert estimate is None
        return
    assert estimate in set(values)
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


@parametrize_datasets(checks.approx_data_checks)
def test_approx_data_checks(query, result, exact):
    transactions = exact(
        "SELECT customer_id, CAST(value AS DOUBLE) AS value FROM transaction_log"
    )
    [row] = result.to_pylist()
    assert list(row.values())[:3] == [
        len(transactions),
        (transactions.value > 0).sum(),
        transactions.customer_id.nunique(),
    ]
    for percentile in (25, 50, 75):
        assert_near_quantile(
            row[f"value_{percentile}_quantile"],
            transactions.value.dropna(),
            percentile / 100,
        )
        estimate = row[f"transactions_per_customer_{percentile}_quantile"]
        assert_near_quantile(
            estimate, transactions.customer_id.value_counts(), percentile / 100
        )


@parametrize_datasets(checks.approx_active_customers)
def test_approx_active_customers(query, result, exact):
    expected = exact("""
        WITH tx AS (SELECT DISTINCT customer_id, CAST(tx_time AS DATE) AS day FROM transaction_log),
        days AS (SELECT CAST(unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY)) AS DATE) AS w FROM tx)
        SELECT w, count(DISTINCT customer_id) AS active
        FROM days LEFT JOIN tx ON day BETWEEN w - 365 AND w GROUP BY w ORDER BY w
        """)
    actual = result.sort_by("window_date").to_pandas()
    assert list(actual.window_date) == list(expected.w)
    assert (
        (actual.active_customers - expected.active).abs()
        <= np.maximum(2, 0.05 * expected.active)
    ).all()


@parametrize_datasets(features.approx_distinct_features)
def test_approx_distinct_search_texts(query, result, exact):
    expected = exact("""
        SELECT CAST(customer_id AS VARCHAR) AS id, count(*) AS total, count(DISTINCT search_text) AS texts
        FROM transaction_log
        WHERE customer_id IS NOT NULL
            AND tx_time >= (SELECT CAST(max(tx_time) AS DATE) - 365 FROM transaction_log)
        GROUP BY id ORDER BY id
        """)
    actual = result.sort_by("customer_id").to_pandas()
    assert list(zip(actual.customer_id, actual.count_transactions)) == list(
        zip(expected.id, expected.total)
    )
    assert ((actual.n_distinct_search_text == 0) == (expected.texts == 0)).all()
    assert (
        (actual.n_distinct_search_text - expected.texts).abs()
        <= np.maximum(1, 0.05 * expected.texts)
    ).all()


@parametrize_datasets(evaluation.approx_score_thresholds)
def test_approx_score_thresholds(query, result, models):
    assert len(result) == 5 * len(models)
    for tier in result.to_pandas().itertuples():
        scores = models[tier.model_id]
        assert_near_quantile(-tier.threshold, -scores.p, tier.top_percent / 100)
        selected = scores[scores.p >= tier.threshold]
        assert (tier.row_count, tier.selected_rows) == (len(scores), len(selected))
        expected_share = selected.y.sum() / scores.y.sum() if scores.y.sum() else np.nan
        assert tier.value_share == pytest.approx(expected_share, nan_ok=True)


@parametrize_datasets(evaluation.approx_ranking_metrics)
def test_approx_ranking_metrics(query, result, models):
    assert len(result) == len(models)
    for row in result.to_pylist():
        scores = models[row["model_id"]]
        y = scores.y
        y_rank = scores.y.rank()
        p_rank = scores.p.rank()
        spearman = (
            y_rank.corr(p_rank) if min(y.nunique(), scores.p.nunique()) > 1 else None
        )
        gini = y.cov(p_rank) / y.cov(y_rank) if y.nunique() > 1 else None
        assert list(row.values())[1:] == pytest.approx(
            [len(scores), spearman, gini], abs=0.01
        )


@parametrize_datasets(model_inputs.sample_training_rows)
def test_sample_training_rows(query, result, exact):
    eligible = exact("""
        FROM training_windows
        WHERE predefined_split_column IN ('TRAIN', 'VALIDATE') AND future_value_classification = 1
        """)
    sample = result.sort_by([(name, "ascending") for name in WINDOW_KEY]).to_pandas()
    assert list(sample.sample_no) == list(range(1, min(1000, len(eligible)) + 1))
    assert not sample.duplicated(list(WINDOW_KEY)).any()
    assert len(pd.merge(sample, eligible)) == len(sample)
    train_share = (eligible[SPLIT] == "TRAIN").mean()
    assert (sample[SPLIT] == "TRAIN").mean() == pytest.approx(
        train_share, abs=0.001, nan_ok=True
    )
