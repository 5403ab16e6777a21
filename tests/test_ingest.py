"""Tests for reading, cleaning and flattening raw data."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from spendcast.operators.transactions import with_role_columns
from spendcast.plans import tables
from spendcast.settings import Settings
from spendcast.sources.datasets import read_table
from spendcast.sources.synthetic import SEARCH_WORDS, synthetic_transactions
from tests.samples import make_boundary_log, day
from tests.support import to_pandas


def test_role_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="role"):
        with_role_columns(make_boundary_log(spark), Settings(date_column="signup"))


def test_synthetic_transactions_match_expected_distributions(spark):
    log = to_pandas(synthetic_transactions(spark, 30_000))
    category = log.categorical_column.str.removeprefix("aisle-").astype(int)
    assert (len(log), log.date.min(), log.date.max()) == (
        30_000,
        "2018-01-01",
        "2021-01-01",
    )
    assert (log.customer_id.mean(), log.customer_id.var()) == pytest.approx(
        (10_000, 10_000), rel=0.03
    )
    assert (log.numeric_column.mean(), log.numeric_column.std()) == pytest.approx(
        (5, 5), rel=0.03
    )
    assert (category.mean(), category.var(), log.bool_column.mean()) == pytest.approx(
        (3, 3, 0.5), rel=0.03
    )
    assert (log.value == log.numeric_column * category).all()
    assert set(log.text_column.str.split().explode()) == set(SEARCH_WORDS)


def test_synthetic_transactions_are_deterministic_per_seed(spark):
    def generate(seed):
        return synthetic_transactions(
            spark, 10, date(2020, 1, 1), date(2020, 1, 3), seed
        ).collect()

    assert len(generate(1)) == 10
    assert generate(1) == generate(1) != generate(2)
