"""Generate a synthetic transaction log of any size, for running the jobs without real data."""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    cos,
    date_add,
    greatest,
    lit,
    log,
    shiftrightunsigned,
    size,
    sqrt,
    xxhash64,
)

# Vocabulary for synthetic search queries.
SEARCH_WORDS = (
    "boots",
    "cheap",
    "garden",
    "gift",
    "kettle",
    "lamp",
    "linen",
    "rain",
    "tent",
    "wool",
)
WORDS_PER_SEARCH = 3
MEAN_PRICE = 5.0
MEAN_CATEGORY = 3.0
# Poisson sampling is exact up to this mean; above it, the normal approximation is sufficient.
_MAX_EXACT_POISSON_MEAN = 30


def _uniform(seed: int, salt: str) -> Column:
    """Return a uniform sample from (0, 1) that depends only on the seed, salt and row ID."""
    bits = shiftrightunsigned(xxhash64(lit(seed), lit(salt), "id"), 12)
    return (bits + 0.5) / 2.0**52


def _poisson(seed: int, salt: str, mean: float) -> Column:
    uniform = _uniform(seed, salt)
    if mean > _MAX_EXACT_POISSON_MEAN:
        normal = sqrt(-2 * log(uniform)) * cos(
            2 * math.pi * _uniform(seed, f"{salt} angle")
        )
        return greatest(F.round(mean + math.sqrt(mean) * normal), lit(0)).cast("long")
    outcomes = range(int(mean + 10 * math.sqrt(mean)) + 1)
    cdf = accumulate(math.exp(-mean) * mean**k / math.factorial(k) for k in outcomes)
    return size(F.filter(lit(list(cdf)), lambda bound: bound < uniform)).cast("long")


def synthetic_transactions(
    spark: SparkSession,
    row_count: int = 100_000,
    start_date: date = date(2018, 1, 1),
    end_date: date = date(2021, 1, 1),
    seed: int = 42,
) -> DataFrame:
    """Generate transactions with one column of each feature type and dates cycling through the range.

    The output is deterministic for a given seed, regardless of partitioning or task retries.
    """
    num_days = (end_date - start_date).days + 1
    if row_count < 0 or num_days < 1:
        raise ValueError("row_count cannot be negative, nor end_date before start_date")
    words = (
        lit(list(SEARCH_WORDS))[
            (_uniform(seed, f"word {n}") * len(SEARCH_WORDS)).cast("int")
        ]
        for n in range(WORDS_PER_SEARCH)
    )
    samples_df = spark.range(row_count).withColumns(
        {
            "price": F.round(-MEAN_PRICE * log(_uniform(seed, "price")), 3),
            "category": _poisson(seed, "category", MEAN_CATEGORY),
        }
    )
    return samples_df.select(
        _poisson(seed, "customer", row_count / 3).alias("customer_id"),
        date_add(lit(start_date), (col("id") % num_days).cast("int"))
        .cast("string")
        .alias("date"),
        col("price").alias("numeric_column"),
        (_uniform(seed, "flag") > 0.5).alias("bool_column"),
        concat(lit("aisle-"), col("category").cast("string")).alias(
            "categorical_column"
        ),
        concat_ws(" ", *words).alias("text_column"),
        (col("price") * col("category")).alias("value"),
    )
