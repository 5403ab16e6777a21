"""Compaction of daily tables, storing a customer's unchanged days as one row with a day bitmask.

Most of a customer's daily rows repeat the previous day. Compaction runs as a partial aggregate
before any shuffle, so joins move one row per change instead of one per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    getbit,
    lit,
    trunc,
)

from spendcast.columns import (
    DAYS_SINCE_FIRST,
    DAYS_SINCE_LAST,
    LOOKAHEAD_START,
    LOOKAHEAD_STOP,
    LOOKBACK_START,
    WINDOW_DATE,
)
from spendcast.functions.names import named

MONTH = "_month"
# One bit per day of the month; the least significant bit is day 1.
DAY_MASK = "_days"
_DAY_BIT = "_bit"
_WINDOW_BOUND_COLUMNS = (LOOKBACK_START, LOOKAHEAD_START, LOOKAHEAD_STOP)
_AGE_COLUMNS = (DAYS_SINCE_LAST, DAYS_SINCE_FIRST)


def _convert_dates_and_ages(
    rows: DataFrame, date_columns: Sequence[str], age_columns: Sequence[str]
) -> DataFrame:
    """Convert ``date_columns`` to ages in days as of the window date, and ``age_columns`` to dates."""
    conversions = {
        name: datediff(WINDOW_DATE, name).cast("long") for name in date_columns
    }
    conversions |= {
        name: date_sub(WINDOW_DATE, col(name).cast("int")) for name in age_columns
    }
    return rows.withColumns(
        {name: expr for name, expr in conversions.items() if name in rows.columns}
    )


def compact_daily_rows(table: DataFrame) -> DataFrame:
    """Collapse rows in a ``MONTH`` that differ only by elapsed time into one row with a ``DAY_MASK``."""
    day_bit = call_function("shiftleft", lit(1), dayofmonth(WINDOW_DATE) - 1)
    group_columns = (named(name) for name in table.columns if name != WINDOW_DATE)
    by_month = _convert_dates_and_ages(
        table, _WINDOW_BOUND_COLUMNS, _AGE_COLUMNS
    ).groupBy(*group_columns, trunc(WINDOW_DATE, "month").alias(MONTH))
    return by_month.agg(bit_or(day_bit).alias(DAY_MASK))


def is_in_day_mask(mask_column: str) -> Column:
    """Return whether the bit for an expanded row's day is set in ``mask_column``."""
    return getbit(mask_column, col(_DAY_BIT)) == 1


def expand_daily_rows(rows: DataFrame) -> DataFrame:
    """Expand compacted rows back to daily rows, preserving any columns added since compaction."""
    daily_rows = rows.withColumn(_DAY_BIT, explode(lit(list(range(31))))).filter(
        is_in_day_mask(DAY_MASK)
    )
    return _convert_dates_and_ages(
        daily_rows.withColumn(WINDOW_DATE, date_add(MONTH, col(_DAY_BIT))),
        _AGE_COLUMNS,
        _WINDOW_BOUND_COLUMNS,
    )
