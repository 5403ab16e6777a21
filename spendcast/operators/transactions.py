"""Normalise a transaction log to its three role columns: customer, date and value."""

from calendar import monthrange
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_from_unix_date, isnotnull, lit, unix_date

from spendcast.columns import CUSTOMER_ID
from spendcast.functions.dates import to_calendar_date
from spendcast.functions.names import named
from spendcast.functions.numbers import nan_as_null
from spendcast.settings import Settings

# Internal column names, chosen to avoid collisions with the input columns.
CUSTOMER = "_customer"
DAY = "_day"
SPEND = "_spend"
ROW_COUNT = "_rows"

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive, possibly empty date range, stored as days since 1970-01-01."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, day: Column) -> Self:
        """Return the range from the earliest to the latest ``day`` in ``df``."""
        first, last = df.agg(unix_date(F.min(day)), unix_date(F.max(day))).collect()[0]
        return cls(0, -1) if first is None else cls(first, last)

    @classmethod
    def between(cls, first: date, last: date) -> Self:
        """Return the inclusive range between two calendar dates."""
        return cls((first - _EPOCH).days, (last - _EPOCH).days)

    @classmethod
    def around(cls, ranges: Iterable[Self]) -> Self:
        """Return the smallest range that covers all of ``ranges``."""
        non_empty_ranges = [r for r in ranges if len(r)]
        if not non_empty_ranges:
            return cls(0, -1)
        return cls(
            min(r.first for r in non_empty_ranges),
            max(r.last for r in non_empty_ranges),
        )

    def __and__(self, other: Self) -> Self:
        return type(self)(max(self.first, other.first), min(self.last, other.last))

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)

    @property
    def start(self) -> Column:
        """The first day, as a date literal."""
        return date_from_unix_date(lit(self.first))

    @property
    def end(self) -> Column:
        """The last day, as a date literal."""
        return date_from_unix_date(lit(self.last))

    @property
    def last_date(self) -> date:
        """The last day, as a Python date."""
        return _EPOCH + timedelta(days=self.last)

    def holds(self, day: Column) -> Column:
        """Return a predicate that checks whether ``day`` is within the range."""
        return day.between(self.start, self.end)

    def trimmed(self, start_days: int, end_days: int) -> Self:
        """Return the range with ``start_days`` removed from the start and ``end_days`` from the end."""
        return type(self)(self.first + start_days, self.last - end_days)

    def padded(self, days_before: int, days_after: int) -> Self:
        """Return the range extended by ``days_before`` and ``days_after``. An empty range stays empty."""
        return self.trimmed(-days_before, -days_after) if len(self) else self

    def whole_months(self) -> Self:
        """Return the range extended to the start of its first month and the end of its last."""
        first = _EPOCH + timedelta(days=self.first)
        last = self.last_date
        return self.padded(
            first.day - 1, monthrange(last.year, last.month)[1] - last.day
        )

    def outside(self, other: Self) -> list[Self]:
        """Return the subranges that fall before and after ``other``."""
        if not len(other):
            return [self]
        before = type(self)(self.first, min(self.last, other.first - 1))
        after = type(self)(max(self.first, other.last + 1), self.last)
        return [subrange for subrange in (before, after) if len(subrange)]

    def final_days(self, days_before: int = 0) -> Self:
        """Return the range covering the last day and the preceding ``days_before`` days."""
        return type(self)(self.last - days_before, self.last)


def to_epoch_day(df: DataFrame, column: str) -> Column:
    """Convert ``column`` to a calendar date, with null for invalid dates."""
    return to_calendar_date(named(column), df.schema[column].dataType)


def nan_to_null(df: DataFrame, column: str) -> Column:
    """Return ``column`` with NaN replaced by null."""
    return nan_as_null(named(column), df.schema[column].dataType)


def get_history_range(transactions_df: DataFrame, settings: Settings) -> DayRange:
    """Return the date range of the transaction log, including rows with a null customer."""
    return DayRange.of(
        transactions_df, to_epoch_day(transactions_df, settings.date_column)
    )


def with_role_columns(transactions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return all rows, with the role columns renamed to ``customer_id`` (string), ``date`` and ``value``."""
    other_columns = [
        name for name in transactions_df.columns if name not in settings.role_columns
    ]
    conflicting_columns = {CUSTOMER_ID, "date", "value"}.intersection(other_columns)
    if conflicting_columns:
        raise ValueError(
            f"Columns {sorted(conflicting_columns)} have a role's name but not its role"
        )
    return transactions_df.select(
        named(settings.customer_id_column).cast("string").alias(CUSTOMER_ID),
        to_epoch_day(transactions_df, settings.date_column).alias("date"),
        named(settings.value_column).alias("value"),
        *map(named, other_columns),
    )


def select_role_columns(
    transactions_df: DataFrame, settings: Settings, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Select the role columns under their internal names. The customer ID keeps its type, which is cheaper to shuffle."""
    return transactions_df.select(
        named(settings.customer_id_column).alias(CUSTOMER),
        to_epoch_day(transactions_df, settings.date_column).alias(DAY),
        nan_to_null(transactions_df, settings.value_column).alias(SPEND),
        *extra_columns,
    )


def get_valid_purchases(
    transactions_df: DataFrame, settings: Settings, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Return the rows with a non-null customer and day. Only these rows contribute to windows."""
    return select_role_columns(transactions_df, settings, extra_columns).filter(
        isnotnull(CUSTOMER) & isnotnull(DAY)
    )


def aggregate_customer_days(df: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate to one row per customer and day, with the row count and total spend.

    This is how the library handles skew from hot customer keys. Partial aggregation reduces their rows
    before the shuffle, and afterwards each customer has at most one row per calendar day. Window
    functions and joins by customer run only after this step.
    """
    return df.groupBy(CUSTOMER, DAY).agg(
        count("*").alias(ROW_COUNT), F.sum(SPEND).alias(SPEND), *extra_aggregates
    )
