"""Shared fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> DataFrame:
    """Return edge cases: nulls in every column, blank and long texts, duplicate rows and IDs, and name conflicts."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def empty(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, []))


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return get_data_dir("sf0.01")
