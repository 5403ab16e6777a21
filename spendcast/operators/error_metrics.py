"""Regression metrics comparing predicted and actual customer spend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    log1p,
    map_from_entries,
    rank,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
)

from spendcast.columns import ACTUAL_VALUE, PREDICTED_VALUE
from spendcast.functions.numbers import clip_negative, zero_if_constant
from spendcast.operators.joins import broadcast_if_small, null_safe_join_on_groups
from spendcast.operators.scores import (
    ACTUAL,
    DEFAULT_SCORE_COLUMNS,
    PREDICTED,
    ScoreColumns,
)


def _prediction_error() -> Column:
    return col(PREDICTED) - col(ACTUAL)


def regression_metrics(
    scores: DataFrame, columns: ScoreColumns = DEFAULT_SCORE_COLUMNS
) -> DataFrame:
    """Compute MAE, MAPE, RMSE, R-squared and RMSLE per group in a single aggregation.

    MAPE excludes rows whose actual value is 0; these are counted in ``zero_actuals``.
    """
    actual, error = col(ACTUAL), _prediction_error()
    mse = avg(error * error)
    log_error = log1p(clip_negative(col(PREDICTED))) - log1p(clip_negative(actual))
    return (
        columns.pairs(scores)
        .groupBy(*columns.groups)
        .agg(
            count("*").alias("row_count"),
            avg(F.abs(error)).alias("mae"),
            avg(F.abs(try_divide(error, actual))).alias("mape"),
            count_if(actual == 0).alias("zero_actuals"),
            sqrt(mse).alias("rmse"),
            (1 - try_divide(mse, zero_if_constant(actual, var_pop(actual)))).alias(
                "r2"
            ),
            sqrt(avg(log_error * log_error)).alias("rmsle"),
        )
    )


def error_histogram(
    scores: DataFrame,
    columns: ScoreColumns = DEFAULT_SCORE_COLUMNS,
    number_bins: int = 30,
) -> DataFrame:
    """Build an equal-width histogram of prediction errors per group, including empty bins."""
    if number_bins < 1:
        raise ValueError("number_bins must be at least 1")
    errors = columns.pairs(scores).select(
        *columns.groups, _prediction_error().alias("error")
    )
    bounds = errors.groupBy(*columns.groups).agg(
        F.min("error").alias("lowest"), (F.max("error") - F.min("error")).alias("width")
    )
    min_error = col("lowest")
    error_range = col("width")
    bin_number = col("bin")
    offset = coalesce(
        try_divide(number_bins * (col("error") - min_error), error_range), lit(0.0)
    )
    return (
        null_safe_join_on_groups(errors, broadcast_if_small(bounds), columns.groups)
        .withColumn("bin", least(floor(offset) + 1, lit(number_bins)))
        .groupBy(*bounds.columns, "bin")
        .count()
        .groupBy(*bounds.columns)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1).cast("long"), lit(number_bins))))
        .select(
            *columns.groups,
            "bin",
            (min_error + (bin_number - 1) * error_range / number_bins).alias(
                "lower_edge"
            ),
            (min_error + bin_number * error_range / number_bins).alias("upper_edge"),
            coalesce(try_element_at("counts", bin_number), lit(0)).alias("row_count"),
        )
    )


def predicted_vs_actual(
    scores: DataFrame,
    columns: ScoreColumns = DEFAULT_SCORE_COLUMNS,
    max_value: float = 300.0,
) -> DataFrame:
    """Return predicted and actual values, keeping only actuals below ``max_value`` so outliers don't obscure detail."""
    return (
        columns.pairs(scores)
        .filter(col(ACTUAL) < max_value)
        .withColumn("error", _prediction_error())
        .withColumnsRenamed({ACTUAL: ACTUAL_VALUE, PREDICTED: PREDICTED_VALUE})
    )


def compare_models(
    scores: DataFrame, columns: ScoreColumns = DEFAULT_SCORE_COLUMNS
) -> DataFrame:
    """Compare error metrics across models, using only the customer windows scored by every model."""
    pairs = columns.pairs(scores).withColumn("miss", F.abs(_prediction_error()))
    model_count = pairs.select(*columns.groups).distinct().count()
    # Each customer window has at most one row per model, so counting its rows counts the models.
    key_window = Window.partitionBy(*columns.key)
    abs_error = col("miss")
    return (
        pairs.withColumns(
            {
                "models": count("*").over(key_window),
                "least": F.min(abs_error).over(key_window),
            }
        )
        .filter(col("models") == model_count)
        .groupBy(*columns.groups)
        .agg(
            count("*").alias("common_windows"),
            avg(abs_error).alias("mae"),
            sqrt(avg(abs_error * abs_error)).alias("rmse"),
            count_if(abs_error == col("least")).alias("closest_windows"),
        )
        .withColumn("rmse_rank", rank().over(Window.orderBy("rmse")).cast("long"))
    )
