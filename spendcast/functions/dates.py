"""Strict date parsing and calendar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    date_sub,
    expr,
    last_day,
    next_day,
    sequence,
    when,
)
from pyspark.sql.types import DataType, StringType


def iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyy-MM-dd, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse ``text`` strictly as yyyyMMdd, returning null if it is invalid."""
    iso_text = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def to_calendar_date(column: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp or ISO date string column to a date."""
    return (
        iso_date(column) if isinstance(data_type, StringType) else column.cast("date")
    )


def date_sequence(start_date: Column, end_date: Column, stride: str = "day") -> Column:
    """Return every day, Monday (``week``) or month start (``month``) in the inclusive date range.

    Returns null if there are no such dates, where a plain ``sequence`` would count backwards or fail.
    """
    if stride == "day":
        aligned_start = start_date
        step = expr("INTERVAL 1 DAY")
    elif stride == "week":
        aligned_start = next_day(date_sub(start_date, 1), "Mon")
        step = expr("INTERVAL 7 DAYS")
    elif stride == "month":
        aligned_start = date_add(last_day(date_sub(start_date, 1)), 1)
        step = expr("INTERVAL 1 MONTH")
    else:
        raise ValueError(f"Unknown stride {stride!r}")
    return when(aligned_start <= end_date, sequence(aligned_start, end_date, step))
