"""Exact row numbers and running totals within groups of any size.

A window partitioned by group would sort each group in one task. Instead, rows are range-partitioned
evenly, regardless of group size. Each partition is numbered independently and then offset by the
totals of the preceding partitions. Range boundaries are sampled, so the partitioned data is
checkpointed to keep them stable across later passes and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from spendcast.operators.joins import broadcast_if_small, null_safe_join_on_groups
from spendcast.sources.scratch import checkpoint_dataframe

POSITION = "position"
GROUP_SIZE = "group_size"
_SLICE = "_slice"


def with_row_number(
    rows: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    ``order_by`` should end with a unique key. This makes positions deterministic and lets a long run of
    tied values span several partitions.
    """
    partitioned = checkpoint_dataframe(
        rows.repartitionByRange(*group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_columns)
    offsets = (
        partitioned.groupBy(*group_columns, _SLICE)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group_columns,
            _SLICE,
            (F.sum("_rows").over(group_window.orderBy(_SLICE)) - col("_last")).alias(
                "_shift"
            ),
            F.sum("_rows").over(group_window).alias(GROUP_SIZE),
        )
    )
    return (
        null_safe_join_on_groups(
            partitioned, broadcast_if_small(offsets), [*group_columns, _SLICE]
        )
        .withColumn(POSITION, col("_serial") + col("_shift"))
        .drop(_SLICE, "_serial", "_shift")
    )


def with_running_totals(
    rows: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column | str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<name>`` and a per-group ``total_<name>`` for each of ``sum_columns``.

    ``order_by`` must be unique within a group, as it is for a table of value counts.
    """
    partitioned = checkpoint_dataframe(
        rows.repartitionByRange(*group_columns, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_columns)
    preceding_partitions = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_columns, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *group_columns,
            _SLICE,
            *(
                F.sum(name).over(preceding_partitions).alias(f"running_{name}")
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_columns
            ),
        )
    )
    partition_window = Window.partitionBy(*group_columns, _SLICE).orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": zeroifnull(f"running_{name}")
        + F.sum(name).over(cumulative_window)
        for name in sum_columns
    }
    joined = null_safe_join_on_groups(
        partitioned, broadcast_if_small(offsets), [*group_columns, _SLICE]
    )
    return joined.withColumns(running_totals).drop(_SLICE)


def value_counts(
    rows: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Count the rows for each distinct non-null value within each group.

    Ranking these counts instead of the raw rows collapses any number of ties into one row.
    """
    non_null_rows = rows.filter(col(value_column).isNotNull())
    return non_null_rows.groupBy(*group_columns, value_column).agg(
        count("*").alias("rows")
    )
