"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    get,
    inline,
    lit,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from spendcast.sources.scratch import (
    checkpoint_dataframe,
    ensure_checkpoint_dir,
    unique_name,
)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, so later steps can prune columns."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{unique_name(label)}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a column for each named amount with its exclusive prefix sum in ``order_by`` order.

    The rows are range-partitioned evenly. Each partition is summed independently, and only the
    partition totals are collected. The sort key must be unique, which also spreads a skewed value
    across partitions.
    """
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    totals = {row["_range"]: row for row in totals_df.collect()}
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_offset_column(name: str) -> Column:
        partition_totals = (
            totals[partition_id][name] if partition_id in totals else 0
            for partition_id in range(max(totals, default=0))
        )
        partition_offsets = lit(list(accumulate(partition_totals, initial=0)))
        return get(partition_offsets, "_range") + zeroifnull(
            F.sum(amounts[name]).over(preceding_window)
        )

    return partitioned_df.withColumns(
        {name: build_offset_column(name) for name in amounts}
    ).drop("_range")


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few configuration rows, embedded as a literal in the query plan."""
    return spark.range(1).select(
        inline(from_json(lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema))))
    )
