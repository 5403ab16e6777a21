"""Exact medians over each window's lookback, without joining every row to each of its windows.

A customer's values are sorted once, and each window takes the median of those in its lookback. Arrays
are bounded by the block size or twice the calendar length: for customers with more than ``BLOCK_ROWS``
rows, only the two middle values per window date are kept, located using cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from spendcast.functions.dates import date_sequence
from spendcast.operators.frames import repartition_by_keys, union_by_name
from spendcast.operators.joins import broadcast_if_small
from spendcast.operators.ranking import POSITION, with_row_number
from spendcast.operators.timeline import UNTIL
from spendcast.operators.transactions import CUSTOMER, DAY, ROW_COUNT, DayRange

BLOCK_ROWS = 5000
_BLOCK_KEYS = [CUSTOMER, "_index", "_block"]


def _collect_sorted_entries(value_column: str) -> Column:
    """Collect a group's non-null values in ascending order, each with its first and last window date."""
    entry = struct(col(value_column).alias("number"), DAY, UNTIL)
    return sort_array(collect_list(when(isnotnull(value_column), entry)))


def _values_in_window(entries_column: str) -> Column:
    """Return the values in a ``_collect_sorted_entries`` array that fall in the current row's window."""
    return F.filter(
        entries_column, lambda entry: col(DAY).between(entry[DAY], entry[UNTIL])
    )["number"]


def _median_indices(count: Column) -> list[Column]:
    """Return the zero-based indices of the lower and upper median of ``count`` sorted values."""
    return [shiftright(count - 1, 1), shiftright(count, 1)]


def _median(values_column: str) -> Column:
    lower, upper = (
        get(values_column, index) for index in _median_indices(size(values_column))
    )
    return when(lower == upper, lower).otherwise(lower / 2 + upper / 2)


def _reduce_to_median_rows(
    rows: DataFrame, value_columns: Sequence[str], calendar: DayRange, row_count: int
) -> DataFrame:
    """Reduce ``rows`` to the two middle values per customer, column and window date, valid for that date only.

    This preserves the medians. Values are sorted across the cluster and split into blocks. Each window's
    per-block counts identify the block containing its median, and only that block is searched.
    """
    unpivoted = rows.select(
        CUSTOMER,
        DAY,
        UNTIL,
        posexplode(array(*value_columns)).alias("_index", "_number"),
    )
    ranked = with_row_number(
        unpivoted.filter(isnotnull("_number")), [CUSTOMER, "_index"], ["_number", DAY]
    )
    ranked = ranked.withColumn("_block", expr(f"({POSITION} - 1) DIV {BLOCK_ROWS}"))
    ranked = repartition_by_keys(
        ranked, *_BLOCK_KEYS, row_count=row_count * len(value_columns)
    )
    window_dates = date_sequence(
        greatest(DAY, calendar.start), least(UNTIL, calendar.end)
    )
    block_counts = (
        ranked.groupBy(*_BLOCK_KEYS, DAY, UNTIL)
        .agg(F.count("*").alias(ROW_COUNT))
        .withColumn(DAY, explode(window_dates))
        .groupBy(*_BLOCK_KEYS, DAY)
        .agg(F.sum(ROW_COUNT).alias(ROW_COUNT))
    )
    window_spec = Window.partitionBy(CUSTOMER, "_index", DAY)
    block_offset = F.sum(ROW_COUNT).over(window_spec.orderBy("_block")) - col(ROW_COUNT)
    local_indices = array(
        *(
            median_index - block_offset
            for median_index in _median_indices(F.sum(ROW_COUNT).over(window_spec))
        )
    )
    median_positions = (
        block_counts.withColumn("_places", local_indices)
        .withColumn("_place", explode("_places"))
        .filter(col("_place").between(0, col(ROW_COUNT) - 1))
    )
    blocks = ranked.groupBy(*_BLOCK_KEYS).agg(
        _collect_sorted_entries("_number").alias("_entries")
    )
    middle_value = get(_values_in_window("_entries"), col("_place").cast("int"))
    median_rows = median_positions.join(blocks.hint("merge"), _BLOCK_KEYS).withColumn(
        "_number", middle_value
    )
    output_columns = (
        when(col("_index") == index, col("_number")).alias(name)
        for index, name in enumerate(value_columns)
    )
    return median_rows.select(CUSTOMER, DAY, col(DAY).alias(UNTIL), *output_columns)


def with_medians(
    windows: DataFrame,
    rows: DataFrame,
    until: Column,
    sources: Mapping[str, str],
    calendar: DayRange,
    row_count: int,
) -> DataFrame:
    """Add a median column for each output name and input column in ``sources``, null if there are no values.

    A row contributes to the windows dated from its own day through ``until``. All windows must fall within
    ``calendar``. ``row_count`` is an upper bound on the number of ``rows`` and sets the partition count.
    """
    value_exprs = (
        col(source).cast("double").alias(name) for name, source in sources.items()
    )
    rows = rows.select(CUSTOMER, DAY, until.alias(UNTIL), *value_exprs)
    hot_customers = broadcast_if_small(
        rows.groupBy(CUSTOMER).count().filter(col("count") > BLOCK_ROWS)
    )
    if hot_row_count := hot_customers.agg(F.sum("count")).first()[0]:
        median_rows = _reduce_to_median_rows(
            rows.join(hot_customers, CUSTOMER, "left_semi"),
            list(sources),
            calendar,
            hot_row_count,
        )
        rows = union_by_name(
            [rows.join(hot_customers, CUSTOMER, "left_anti"), median_rows]
        )
    sorted_entries = (
        repartition_by_keys(rows, CUSTOMER, row_count=row_count)
        .groupBy(CUSTOMER)
        .agg(*(_collect_sorted_entries(name).alias(name) for name in sources))
    )
    return (
        windows.join(sorted_entries.hint("merge"), CUSTOMER, "left")
        .withColumns({name: _values_in_window(name) for name in sources})
        .withColumns({name: _median(name) for name in sources})
    )
