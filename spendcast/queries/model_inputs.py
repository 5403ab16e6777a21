"""Queries that inspect, sample, encode and select the features of a training table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from spendcast.columns import (
    FUTURE_VALUE,
    RESERVED_COLUMNS,
    SPLIT,
    SPLITS,
    TRAIN,
    VALIDATE,
    WINDOW_KEY,
)
from spendcast.models import encoding, selection
from spendcast.operators import training_rows
from spendcast.operators.training_rows import FeatureColumns, filter_by_splits
from spendcast.sources.datasets import read_table

SAMPLE_SIZE = 1000
NUM_SELECTED_FEATURES = 10


def _read_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_windows")


def _compute_feature_scores(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    return selection.score_features(
        filter_by_splits(_read_training_table(spark, data_dir), TRAIN),
        method,
        FUTURE_VALUE,
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, label balance and customer overlap per split, including invalid splits."""
    return training_rows.split_summary(_read_training_table(spark, data_dir))


def training_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric features per split to detect missing values, outliers and distribution shift."""
    return training_rows.feature_statistics(_read_training_table(spark, data_dir))


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, numbered sample of 1,000 train and validation rows of returning customers."""
    df = _read_training_table(spark, data_dir)
    returning_df = filter_by_splits(df, TRAIN, VALIDATE, only_returning=True)
    sample_df = training_rows.stratified_sample(returning_df, SAMPLE_SIZE)
    # The sample size is fixed, so an unpartitioned window (a single task) is safe.
    sample_no = (
        row_number().over(Window.orderBy(*WINDOW_KEY)).cast("long").alias("sample_no")
    )
    return sample_df.select(
        sample_no, *WINDOW_KEY, SPLIT, FUTURE_VALUE, *df.drop(*RESERVED_COLUMNS).columns
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the numeric features of all splits using statistics from the train split."""
    df = _read_training_table(spark, data_dir)
    scaled_df = encoding.standardize(
        filter_by_splits(df, *SPLITS), filter_by_splits(df, TRAIN)
    )
    return scaled_df.select(*WINDOW_KEY, SPLIT, *FeatureColumns.of(df).numeric)


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of all splits as one-hot indices fitted on the train split."""
    df = _read_training_table(spark, data_dir)
    encoded_df = encoding.with_indicator_slots(
        filter_by_splits(df, *SPLITS), filter_by_splits(df, TRAIN)
    )
    index_columns = [f"{name}_slot" for name in FeatureColumns.of(df).text]
    renamed_columns = (
        col(column).alias(column.removeprefix("unique_list_"))
        for column in index_columns
    )
    return encoded_df.select(*WINDOW_KEY, SPLIT, *renamed_columns, "indicator_count")


def select_by_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score encoded features by variance and mark the non-constant ones as selected."""
    return selection.select_above_threshold(
        _compute_feature_scores(spark, data_dir, "variance")
    )


def select_by_f_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score encoded features by F-statistic against future value and mark the top ten as selected."""
    return selection.select_k_best(
        _compute_feature_scores(spark, data_dir, "f_regression"), NUM_SELECTED_FEATURES
    )


def select_by_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score encoded features by mutual information with future value and mark the top ten as selected."""
    return selection.select_k_best(
        _compute_feature_scores(spark, data_dir, "mutual_info"), NUM_SELECTED_FEATURES
    )
