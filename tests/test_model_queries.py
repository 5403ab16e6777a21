"""Tests for model queries: exact fits are compared with NumPy references, the rest are checked on holdout accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from spendcast.columns import (
    FUTURE_CLASS,
    FUTURE_VALUE,
    RESERVED_COLUMNS,
    SPLIT,
    WINDOW_KEY,
)
from spendcast.queries import training
from spendcast.queries.ingest_sql import PARSED_ORDER_LINES
from tests.support import rmse, roc_area, run_sql

pytestmark = pytest.mark.slow


def of(*queries, tables=("medium",)):
    return pytest.mark.parametrize(
        ("query", "tables"),
        [(query, dataset) for query in queries for dataset in tables],
    )


@pytest.fixture
def splits(folders, tables):
    table = run_sql(
        folders[tables], "FROM training_windows ORDER BY customer_id, window_date"
    ).to_pandas()
    return dict(list(table.groupby(SPLIT)))


def sort_and_check_split(df, split_df):
    """Return ``df`` sorted by window key, asserting that its reserved columns match ``split_df`` row for row."""
    df = df.sort_values(list(WINDOW_KEY))
    shared_columns = [name for name in RESERVED_COLUMNS if name in df]
    assert (
        df[shared_columns].values.tolist() == split_df[shared_columns].values.tolist()
    )
    return df


def join_one_to_one(actual_df, expected_df, join_keys):
    """Join actual and expected rows, asserting that keys match one-to-one and shared label columns agree."""
    merged = pd.merge(
        actual_df,
        expected_df,
        on=list(join_keys),
        suffixes=("", "_expected"),
        validate="1:1",
    )
    assert len(merged) == len(actual_df) == len(expected_df) > 0
    for label in {FUTURE_VALUE, FUTURE_CLASS} & set(actual_df) & set(expected_df):
        np.testing.assert_allclose(
            merged[label], merged[f"{label}_expected"], atol=1e-6
        )
    return merged


def predict_least_squares(train, df, features):
    """Fit least squares on ``train`` and predict for ``df``, imputing missing values with training means."""
    means = train[features].mean()
    x_train, x_predict = (
        data[features].fillna(means).assign(one=1.0).astype(float)
        for data in (train, df)
    )
    return (x_predict * np.linalg.lstsq(x_train, train[FUTURE_VALUE])[0]).sum(axis=1)


def assert_beats_mean_baseline(actual, predicted, splits):
    assert np.isfinite(predicted).all()
    assert rmse(predicted - actual) <= 0.9 * rmse(
        splits["TRAIN"][FUTURE_VALUE].mean() - actual
    )


def split_by_preset(result):
    df = result.to_pandas()
    if "preset" not in df:
        return [df]
    assert set(df.preset) == {"depthwise", "leafwise"}
    return [group for _, group in df.groupby("preset")]


@of(
    training.boosted_regression,
    training.forest_regression,
    training.auto_train_regression,
)
def test_regressors_beat_mean_baseline(query, result, splits):
    for df in split_by_preset(result):
        df = sort_and_check_split(
            df, splits["TEST" if "model_family" in df else "VALIDATE"]
        )
        assert_beats_mean_baseline(df.future_value, df.predicted_value, splits)


@of(
    training.boosted_classification,
    training.forest_classification,
    training.auto_train_classification,
)
def test_classifiers_reach_minimum_roc_auc(query, result, splits):
    for df in split_by_preset(result):
        df = sort_and_check_split(
            df, splits["TEST" if "model_family" in df else "VALIDATE"]
        )
        assert df.return_probability.between(0, 1).all()
        assert roc_area(df[FUTURE_CLASS], df.return_probability) >= 0.8
        if "predicted_class" in df:
            assert (df.predicted_class == (df.return_probability > 0.5)).all()


@of(training.two_stage_model)
def test_two_stage_prediction_is_probability_times_conditional_value(
    query, result, splits
):
    df = sort_and_check_split(result.to_pandas(), splits["VALIDATE"])
    np.testing.assert_allclose(
        df.expected_value, df.return_probability * df.value_if_returning
    )
    assert roc_area(df.future_value > 1, df.return_probability) >= 0.8
    assert_beats_mean_baseline(df.future_value, df.expected_value, splits)


@of(training.tune_regression_models, training.tune_classification_models)
def test_hyperparameter_search_flags_best_trial(query, result, splits):
    trials = result.sort_by("trial").to_pandas()
    assert list(trials.trial) == list(range(training.QUICK_TUNING_SETTINGS.n_trials))
    assert trials.model_family.nunique() == 3
    assert trials.n_features.between(5, 50).all()
    [best] = trials[trials.is_best].itertuples()
    if "rmse" in trials:
        np.testing.assert_allclose(
            trials.r2, 1 - trials.rmse**2 / splits["VALIDATE"][FUTURE_VALUE].var(ddof=0)
        )
        assert best.trial == trials.rmse.idxmin() and best.r2 > 0.2
    else:
        assert best.trial == trials.weighted_f1.idxmax() and best.weighted_f1 > 0.7


def impute_numeric_features(df, train):
    """Select the numeric features that are non-constant in ``train`` and fill nulls with training means."""
    numeric_df = train.drop(
        columns=list(RESERVED_COLUMNS), errors="ignore"
    ).select_dtypes("number")
    non_constant_columns = numeric_df.columns[numeric_df.nunique() > 1]
    return (
        df[non_constant_columns]
        .fillna(numeric_df[non_constant_columns].mean())
        .astype(float)
    )


def build_design_matrix(df, train):
    """Stack an intercept column, standardised numeric features and one-hot categories (first category dropped)."""
    numeric_df = impute_numeric_features(df, train)
    train_numeric_df = train[numeric_df.columns]
    columns = [
        np.ones(len(df)),
        (numeric_df - train_numeric_df.mean()) / train_numeric_df.std(ddof=0),
    ]
    for name in train.filter(like="unique_list_"):
        indicators = [
            df[name] == category for category in sorted(train[name].dropna().unique())
        ]
        columns += (indicators + [df[name].isna()] * train[name].hasnans)[1:]
    return np.column_stack(columns)


@of(training.linear_regression, tables=("medium", "awkward"))
def test_linear_coefficients_minimise_squared_error(query, result, splits):
    train = splits["TRAIN"]
    inputs = impute_numeric_features(train, train).assign(intercept=1.0)
    assert set(result["has_intercept"].to_pylist()) == {True, False}
    for has_intercept, fit in result.to_pandas().groupby("has_intercept"):
        assert set(fit.term) == set(inputs.columns) - (
            set() if has_intercept else {"intercept"}
        )
        design_matrix = inputs[fit.term].to_numpy()
        optimal_rmse = rmse(
            design_matrix @ np.linalg.lstsq(design_matrix, train[FUTURE_VALUE])[0]
            - train[FUTURE_VALUE]
        )
        actual_rmse = rmse(
            design_matrix @ fit.coefficient.to_numpy() - train[FUTURE_VALUE]
        )
        np.testing.assert_allclose(
            [actual_rmse, *fit.train_rmse], optimal_rmse, rtol=1e-10
        )


@of(training.feature_count_search, tables=("medium", "awkward"))
def test_feature_count_curve_matches_refitting(query, result, splits):
    train = splits["TRAIN"]
    validate = splits["VALIDATE"]
    abs_correlations = (
        impute_numeric_features(train, train)
        .corrwith(train[FUTURE_VALUE])
        .abs()
        .round(9)
    )
    ranked_features = sorted(
        abs_correlations.index, key=lambda name: (-abs_correlations[name], name)
    )
    curve = result.sort_by("n_features").to_pandas()
    assert list(curve.added_feature) == ranked_features[4:]
    for step in curve.itertuples():
        x_train, x_validate = (
            impute_numeric_features(df, train)[
                ranked_features[: step.n_features]
            ].assign(one=1.0)
            for df in (train, validate)
        )
        weights = np.linalg.lstsq(x_train, train[FUTURE_VALUE])[0]
        assert step.train_rmse == pytest.approx(
            rmse(x_train @ weights - train[FUTURE_VALUE]), rel=1e-9
        )
        assert step.validate_rmse == pytest.approx(
            rmse(x_validate @ weights - validate[FUTURE_VALUE]), rel=1e-9
        )


def log_losses(inputs, labels, weights):
    margins = inputs @ weights
    return np.logaddexp(0, margins) - labels.to_numpy() * margins


def fit_proximal_gradient(inputs, labels, inverse_strength, l1_ratio):
    """Fit regularised logistic regression by accelerated proximal gradient and return the weights and objective."""
    is_penalised = np.arange(inputs.shape[1]) > 0
    y = labels.to_numpy()
    step_size = 1 / (inverse_strength * np.linalg.norm(inputs, 2) ** 2 / 4 + 1)
    weights = extrapolated = np.zeros(inputs.shape[1])
    momentum = 0
    for _ in range(30_000):
        residuals = 1 / (1 + np.exp(-inputs @ extrapolated)) - y
        updated = extrapolated - step_size * (
            inverse_strength * residuals @ inputs
            + (1 - l1_ratio) * is_penalised * extrapolated
        )
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1_ratio * is_penalised, 0
        )
        if np.abs(updated - extrapolated).max() < 1e-13:
            break
        momentum = (
            0 if (extrapolated - updated) @ (updated - weights) > 0 else momentum + 1
        )
        weights, extrapolated = updated, updated + momentum / (momentum + 3) * (
            updated - weights
        )
    penalty = (
        l1_ratio * np.abs(weights[1:]).sum()
        + (1 - l1_ratio) * weights[1:] @ weights[1:] / 2
    )
    return (
        weights,
        inverse_strength * log_losses(inputs, labels, weights).sum() + penalty,
    )


@of(training.logistic_regression, tables=("medium", "awkward"))
def test_logistic_probabilities_match_reference_solver(query, result, splits):
    train = splits["TRAIN"]
    validate = splits["VALIDATE"]
    weights, _ = fit_proximal_gradient(
        build_design_matrix(train, train), train[FUTURE_CLASS], 1, 0
    )
    actual = sort_and_check_split(result.to_pandas(), validate).return_probability
    np.testing.assert_allclose(
        actual,
        1 / (1 + np.exp(-build_design_matrix(validate, train) @ weights)),
        atol=1e-9,
    )


@of(training.logistic_penalty_search, tables=("awkward",))
def test_penalty_search_fits_match_reference_solver(query, result, splits):
    train = splits["TRAIN"]
    validate = splits["VALIDATE"]
    assert len(result) == 9
    for fit in result.to_pandas().itertuples():
        l1_ratio = {"l1": 1, "l2": 0, "elasticnet": 0.5}[fit.penalty]
        weights, objective = fit_proximal_gradient(
            build_design_matrix(train, train),
            train[FUTURE_CLASS],
            float(fit.inverse_strength),
            l1_ratio,
        )
        assert fit.objective == pytest.approx(objective, rel=1e-9)
        validation_loss = log_losses(
            build_design_matrix(validate, train), validate[FUTURE_CLASS], weights
        ).mean()
        assert fit.validate_log_loss == pytest.approx(validation_loss, rel=1e-6)


@of(training.feature_importance)
def test_past_spend_has_highest_feature_importance(query, result):
    importance = result.to_pandas().set_index("feature")
    assert importance.importance.sum() == pytest.approx(1)
    assert importance.importance_rank["sum_value"] == 1
    assert importance.mean_absolute_shift["n_distinct_currency"] == 0


@of(training.what_if_curves)
def test_partial_dependence_rises_with_spend_and_falls_with_inactivity(query, result):
    curves = result.to_pandas().pivot(
        index="percentile", columns="feature", values="mean_prediction"
    )
    assert curves.shape == (5, 18)
    assert curves.sum_value[95] > curves.sum_value[5]
    assert (
        curves.days_since_last_transaction[95] < curves.days_since_last_transaction[5]
    )


@of(training.auto_train_search)
def test_auto_train_search_reports_every_trial(query, result, splits):
    trials = result.sort_by("trial").to_pandas()
    assert list(trials.trial) == list(range(12)) and set(trials.train_rows) == {
        len(splits["TRAIN"])
    }
    np.testing.assert_allclose(
        trials.r2, 1 - trials.rmse**2 / splits["VALIDATE"][FUTURE_VALUE].var(ddof=0)
    )
    [best] = trials[trials.is_best].itertuples()
    assert best.trial == trials.rmse.idxmin() and best.r2 > 0.3
    assert list(trials.test_rmse.notna()) == list(trials.is_best)


@of(training.train_named_model, tables=("medium", "awkward"))
def test_named_model_matches_least_squares_on_top_ten_correlated_features(
    query, result, splits
):
    train = splits["TRAIN"]
    holdout = pd.concat([splits["VALIDATE"], splits["TEST"]])
    inputs = pd.DataFrame(build_design_matrix(train, train)[:, 1:])
    selected_indices = [
        0,
        *(
            1
            + inputs.corrwith(pd.Series(train[FUTURE_VALUE].to_numpy()))
            .abs()
            .nlargest(10)
            .index
        ),
    ]
    weights = np.linalg.lstsq(
        build_design_matrix(train, train)[:, selected_indices], train[FUTURE_VALUE]
    )[0]
    holdout["expected"] = (
        build_design_matrix(holdout, train)[:, selected_indices] @ weights
    )
    merged = join_one_to_one(result.to_pandas(), holdout, WINDOW_KEY)
    np.testing.assert_allclose(
        merged.predicted_value, merged.expected, rtol=1e-6, atol=1e-5
    )


def join_test_and_scoring_rows(result, data_dir, training_sql, scoring_sql):
    training_df, scoring_df = (
        run_sql(data_dir, statement).to_pandas()
        for statement in (training_sql, scoring_sql)
    )
    return join_one_to_one(
        result.to_pandas(),
        pd.concat([training_df[training_df[SPLIT] == "TEST"], scoring_df]),
        WINDOW_KEY,
    )
