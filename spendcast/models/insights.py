"""Permutation importance and partial dependence for a trained value model.

Both analyses explode each row into perturbed copies and score them all in one pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    first,
    greatest,
    lead,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spendcast.columns import WINDOW_KEY
from spendcast.functions.names import named
from spendcast.models.encoding import unpivot_numeric_columns
from spendcast.models.training import Model
from spendcast.operators.distributions import describe
from spendcast.operators.frames import repartition_by_keys

# Feature values are permuted within hash buckets of about this many rows.
SHUFFLE_GROUP_ROWS = 1000
PARTIAL_DEPENDENCE_PERCENTILES = (5, 25, 50, 75, 95)


def permutation_importance(model: Model, holdout_df: DataFrame) -> DataFrame:
    """Compute the permutation importance of each input column (Breiman, 2001).

    ``rmse_increase`` is the increase in RMSE when the column is permuted, ``importance`` is its share
    of all positive increases, and ``mean_absolute_shift`` is the mean absolute change in prediction.
    """
    columns = model.encoding.columns
    num_buckets = max(1, math.ceil(holdout_df.count() / SHUFFLE_GROUP_ROWS))
    row_hash = xxhash64(*WINDOW_KEY)
    bucket_window = Window.partitionBy("_group").orderBy(row_hash, *WINDOW_KEY)
    features = struct(*map(named, columns))
    bucketed_df = holdout_df.withColumn("_group", pmod(row_hash, lit(num_buckets)))
    exploded_df = (
        model.predict(repartition_by_keys(bucketed_df, "_group"), "_unshuffled")
        .withColumn(
            "_donor",
            coalesce(
                lead(features).over(bucket_window), first(features).over(bucket_window)
            ),
        )
        .withColumn("_feature", explode(lit(columns)))
    )
    permuted_cols = {
        name: when(col("_feature") == name, col("_donor")[name]).otherwise(named(name))
        for name in columns
    }
    baseline = col("_unshuffled")
    permuted = col("_shuffled")
    label = col(model.task.target)
    rmse_increase = sqrt(avg((permuted - label) ** 2)) - sqrt(
        avg((baseline - label) ** 2)
    )
    metrics_df = (
        model.predict(exploded_df.withColumns(permuted_cols), "_shuffled")
        .groupBy(col("_feature").alias("feature"))
        .agg(
            rmse_increase.alias("rmse_increase"),
            avg(F.abs(permuted - baseline)).alias("mean_absolute_shift"),
        )
    )
    # Only one row per input column remains, so the unpartitioned windows are safe.
    clipped_increase = greatest("rmse_increase", lit(0.0))
    rank = row_number().over(Window.orderBy(desc("rmse_increase"), "feature"))
    return metrics_df.withColumns(
        {
            "importance": zeroifnull(
                try_divide(
                    clipped_increase, F.sum(clipped_increase).over(Window.partitionBy())
                )
            ),
            "importance_rank": rank.cast("long"),
        }
    )


def partial_dependence_curves(
    model: Model,
    df: DataFrame,
    percentiles: Sequence[int] = PARTIAL_DEPENDENCE_PERCENTILES,
) -> DataFrame:
    """Compute the mean prediction with each numeric feature in turn fixed at each of its percentiles.

    This is partial dependence (Friedman, 2001), averaged over all rows of ``df``.
    """
    columns = list(model.encoding.scales)
    quantiles = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    grid_points = [
        struct(
            lit(columns[stats["index"]]).alias("feature"),
            lit(percentile).cast("long").alias("percentile"),
            lit(stats[name]).alias("feature_value"),
        )
        for stats in describe(
            unpivot_numeric_columns(df, columns), ["index"], "number", quantiles
        ).collect()
        for percentile, name in zip(percentiles, quantiles)
    ]
    grid_type = (
        "array<struct<feature: string, percentile: bigint, feature_value: double>>"
    )
    point = col("_point")
    overrides = {
        name: when(point["feature"] == name, point["feature_value"]).otherwise(
            named(name)
        )
        for name in columns
    }
    exploded_df = repartition_by_keys(df, *WINDOW_KEY).withColumn(
        "_point", explode(array(*grid_points).cast(grid_type))
    )
    return (
        model.predict(exploded_df.withColumns(overrides), "_prediction")
        .groupBy("_point.feature", "_point.percentile", "_point.feature_value")
        .agg(avg("_prediction").alias("mean_prediction"))
    )
