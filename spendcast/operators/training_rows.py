"""Filter, sample and profile the rows of a training table."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from spendcast.columns import (
    CUSTOMER_ID,
    FUTURE_CLASS,
    FUTURE_VALUE,
    RESERVED_COLUMNS,
    SPLIT,
    SPLITS,
    WINDOW_KEY,
)
from spendcast.functions.names import named
from spendcast.operators.distributions import MEDIAN, describe
from spendcast.operators.ranking import POSITION, with_row_number
from spendcast.operators.transactions import nan_to_null

INVALID_SPLIT = "INVALID"


@dataclass(frozen=True)
class FeatureColumns:
    """Names of the columns usable as model features, in schema order."""

    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, excluded: Collection[str] = ()) -> Self:
        """Select all numeric and string columns except the reserved and ``excluded`` ones."""
        fields = [
            f
            for f in df.schema
            if f.name not in RESERVED_COLUMNS and f.name not in excluded
        ]
        return cls(
            tuple(f.name for f in fields if isinstance(f.dataType, NumericType)),
            tuple(f.name for f in fields if isinstance(f.dataType, StringType)),
        )


def with_split_from(df: DataFrame, column: str) -> DataFrame:
    """Return ``df`` with ``column`` as its split column."""
    return df if column == SPLIT else df.drop(SPLIT).withColumnRenamed(column, SPLIT)


def filter_by_splits(
    df: DataFrame, *splits: str, only_returning: bool = False
) -> DataFrame:
    """Return the rows whose split exactly matches one of ``splits``, optionally only those labelled 1."""
    filtered_df = df.filter(col(SPLIT).isin(*splits))
    return filtered_df.filter(col(FUTURE_CLASS) == 1) if only_returning else filtered_df


def _value_for_split(values_by_split: dict[str, float]) -> Column:
    return coalesce(
        *(when(col(SPLIT) == split, value) for split, value in values_by_split.items())
    )


def stratified_sample(df: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Sample exactly ``size`` rows proportionally from the valid splits, or all rows if there are fewer.

    Rows are sampled by a hash of their key, so the sample does not depend on other columns or row order.
    """
    valid_df = filter_by_splits(df, *SPLITS)
    counts = dict(sorted(valid_df.groupBy(SPLIT).count().collect()))
    total = sum(counts.values())
    if total <= size:
        return valid_df
    boundaries = [
        round(size * cumulative_count / total)
        for cumulative_count in accumulate(counts.values(), initial=0)
    ]
    quotas = {
        split: stop - start
        for split, (start, stop) in zip(counts, pairwise(boundaries))
    }
    # Pre-filter so that only likely candidates are sorted. The oversampling margin is over ten standard deviations.
    fractions = {
        s: (quota + 10 * math.sqrt(quota) + 100) / counts[s]
        for s, quota in quotas.items()
    }
    uniform_hash = xxhash64(lit(seed), *WINDOW_KEY) / 2.0**64 + 0.5
    candidates_df = valid_df.withColumn("_draw", uniform_hash).filter(
        col("_draw") <= _value_for_split(fractions)
    )
    ranked_df = with_row_number(candidates_df, [SPLIT], ["_draw", *WINDOW_KEY])
    return ranked_df.filter(col(POSITION) <= _value_for_split(quotas)).select(
        *map(named, valid_df.columns)
    )


def split_summary(df: DataFrame) -> DataFrame:
    """Summarise each split's size, label balance and customer overlap with other splits."""
    split = when(col(SPLIT).isin(*SPLITS), col(SPLIT)).otherwise(INVALID_SPLIT)
    customer_splits_df = df.groupBy(CUSTOMER_ID, split.alias("split_name")).agg(
        count("*").alias("rows"),
        F.sum(FUTURE_VALUE).alias("value"),
        count_if(col(FUTURE_CLASS) == 1).alias("returns"),
    )
    row_count = F.sum("rows")
    # The window below has at most four rows per customer, one per split name.
    return (
        customer_splits_df.withColumn(
            "splits", count("*").over(Window.partitionBy(CUSTOMER_ID))
        )
        .groupBy("split_name")
        .agg(
            row_count.alias("row_count"),
            (row_count / df.count()).alias("row_share"),
            count(CUSTOMER_ID).alias("customers"),
            count_if(col("splits") > 1).alias("shared_customers"),
            (F.sum("value") / row_count).alias("mean_future_value"),
            (F.sum("returns") / row_count).alias("return_rate"),
        )
    )


def feature_statistics(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's missing count, mean, standard deviation, min, max and exact median per split."""
    features = FeatureColumns.of(df).numeric
    valid_df = filter_by_splits(df, *SPLITS)
    feature_values = array(*(nan_to_null(df, name).cast("double") for name in features))
    unpivoted_df = valid_df.select(
        SPLIT, posexplode(feature_values).alias("index", "number")
    )
    split_counts_df = valid_df.groupBy(SPLIT).agg(count("*").alias("row_count"))
    return (
        split_counts_df.select(
            "*", posexplode(lit(list(features))).alias("index", "feature")
        )
        .join(
            describe(unpivoted_df, [SPLIT, "index"], "number", MEDIAN),
            [SPLIT, "index"],
            "left",
        )
        .select(
            SPLIT,
            "feature",
            "row_count",
            (col("row_count") - zeroifnull("count")).alias("missing_count"),
            *(
                col(name).alias(f"{name}_value")
                for name in ("mean", "std", "min", "median", "max")
            ),
        )
    )
