"""Customer windows: the reference dates at which features and labels are computed.

A window at date w looks back over [w - days_lookback, w] and ahead over [w + 1, w + days_lookahead].
This module only generates the windows; ``feature_tables`` computes features for the same windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode

from spendcast.columns import (
    CUSTOMER_ID,
    LOOKAHEAD_START,
    LOOKAHEAD_STOP,
    LOOKBACK_START,
    WINDOW_COLUMNS,
    WINDOW_DATE,
)
from spendcast.functions.dates import date_sequence
from spendcast.functions.names import named
from spendcast.operators.frames import repartition_by_keys
from spendcast.operators.transactions import (
    CUSTOMER,
    DAY,
    DayRange,
    to_epoch_day,
    get_history_range,
    get_valid_purchases,
)
from spendcast.settings import Settings


def training_calendar(history: DayRange, settings: Settings) -> DayRange:
    """Return the range of days whose lookback and lookahead both fall entirely within the history."""
    return history.trimmed(settings.days_lookback, settings.days_lookahead)


def new_customer_day_range(history: DayRange, settings: Settings) -> DayRange:
    """Return the range of days in which a first transaction indicates a new customer.

    A customer first seen early in the log may have purchased before the log began, so the first
    full lookback period is excluded.
    """
    excluded_end_days = (
        settings.days_lookahead if settings.require_full_lookahead else 0
    )
    return history.trimmed(settings.days_lookback, excluded_end_days)


def trigger_dates(
    transactions_df: DataFrame, settings: Settings, date_range: DayRange
) -> DataFrame:
    """Return the distinct (customer, day) pairs in ``date_range`` that fall ``wait_days`` after a trigger."""
    if settings.trigger_date_column is None:
        raise ValueError("Triggered windows need the setting trigger_date_column")
    customer = named(settings.customer_id_column)
    trigger_date = to_epoch_day(transactions_df, settings.trigger_date_column)
    # Shift the range instead of the column to allow predicate pushdown.
    is_due = date_range.trimmed(-settings.wait_days, settings.wait_days).holds(
        trigger_date
    )
    return (
        transactions_df.filter(customer.isNotNull() & is_due)
        .select(
            customer.alias(CUSTOMER),
            date_add(trigger_date, settings.wait_days).alias(DAY),
        )
        .distinct()
    )


def window_columns(settings: Settings) -> dict[str, Column]:
    """Return expressions for the four window date columns, derived from each row's day."""
    day = col(DAY)
    return {
        WINDOW_DATE: day,
        LOOKBACK_START: date_sub(day, settings.days_lookback),
        LOOKAHEAD_START: date_add(day, 1),
        LOOKAHEAD_STOP: date_add(day, settings.days_lookahead),
    }


def _to_windows(dates_df: DataFrame, settings: Settings) -> DataFrame:
    columns = {CUSTOMER_ID: col(CUSTOMER).cast("string"), **window_columns(settings)}
    return dates_df.withColumns(columns).select(*WINDOW_COLUMNS)


def _get_distinct_customers(
    transactions_df: DataFrame, settings: Settings
) -> DataFrame:
    return (
        transactions_df.select(named(settings.customer_id_column).alias(CUSTOMER))
        .dropna()
        .distinct()
    )


def first_purchase_windows(transactions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return one window per new customer, on the day of their first transaction."""
    eligible_range = new_customer_day_range(
        get_history_range(transactions_df, settings), settings
    )
    first_purchases_df = (
        get_valid_purchases(transactions_df, settings)
        .groupBy(CUSTOMER)
        .agg(F.min(DAY).alias(DAY))
    )
    return _to_windows(
        first_purchases_df.filter(eligible_range.holds(col(DAY))), settings
    )


def calendar_windows(transactions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return each customer's windows over the training calendar, one per stride or one per trigger."""
    calendar = training_calendar(get_history_range(transactions_df, settings), settings)
    if settings.trigger_date_column:
        return _to_windows(trigger_dates(transactions_df, settings, calendar), settings)
    exploded_dates = explode(
        date_sequence(calendar.start, calendar.end, settings.window_stride)
    )
    return _to_windows(
        repartition_by_keys(
            _get_distinct_customers(transactions_df, settings), CUSTOMER
        ).withColumn(DAY, exploded_dates),
        settings,
    )


def latest_windows(transactions_df: DataFrame, settings: Settings) -> DataFrame:
    """Return a window on the log's last day for every customer, or for those whose trigger is due."""
    history = get_history_range(transactions_df, settings)
    if settings.trigger_date_column:
        dates_df = trigger_dates(transactions_df, settings, history.final_days())
    else:
        dates_df = _get_distinct_customers(transactions_df, settings).withColumn(
            DAY, history.end
        )
    return _to_windows(dates_df.filter(history.holds(col(DAY))), settings)
