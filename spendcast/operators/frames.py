"""Helpers for creating, combining, caching and repartitioning DataFrames."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import first
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.functions.names import named
from spendcast.functions.numbers import round_half_even
from spendcast.session import preferring

# Lets adaptive query execution (AQE) coalesce small partitions before they are cached.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
SPREAD_ROWS_PER_TASK = 250_000


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    rows = union_by_name(summaries)
    return rows.agg(
        *(first(named(name), ignorenulls=True).alias(name) for name in rows.columns)
    )


def with_rounded_doubles(rows: DataFrame, decimals: int) -> DataFrame:
    """Round every double column to ``decimals`` places for display."""
    double_columns = [name for name, dtype in rows.dtypes if dtype == "double"]
    return rows.withColumns(
        {name: round_half_even(named(name), decimals) for name in double_columns}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    with preferring(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(
    rows: DataFrame, *keys: Column | str, row_count: int = 0
) -> DataFrame:
    """Repartition by ``keys`` before an explode or another step that is expensive for its input size.

    AQE coalesces by size alone and would assign a few megabytes to a single task. This uses the session's
    shuffle partition count or, if unset, the default parallelism. Given an upper bound ``row_count``,
    it adds partitions as needed so that partition size does not grow with the input.
    """
    spark = rows.sparkSession
    min_partitions = (
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return rows.repartition(
        max(int(min_partitions), math.ceil(row_count / SPREAD_ROWS_PER_TASK)), *keys
    )


def outgrows_cores(spark: SparkSession, row_count: int) -> bool:
    """Return whether one task per core would exceed the rows per task that ``repartition_by_keys`` targets."""
    return row_count > SPREAD_ROWS_PER_TASK * spark.sparkContext.defaultParallelism
