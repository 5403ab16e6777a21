"""Sliding-window lookback statistics and lookahead value for each customer.

Inputs have one row per customer and day, so a customer's row count in any task is bounded by the
number of calendar days, regardless of transaction volume. Range frames slide over those rows;
transactions are never joined to a calendar. Statistics are returned for the caller to finalise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    inline,
    lead,
    least,
    lit,
    posexplode,
    rint,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from spendcast.columns import FUTURE_VALUE
from spendcast.operators.features import FeatureSet
from spendcast.operators.frames import repartition_by_keys, union_by_name
from spendcast.operators.transactions import CUSTOMER, DAY, SPEND, DayRange
from spendcast.settings import Settings

AGE = "_age"
UNTIL = "_until"
_IS_REQUESTED = "_asked"
# Larger than the number of days between any two dates.
_CUSTOMER_OFFSET = 1 << 40


def _null_to_zero(total: Column) -> Column:
    return zeroifnull(total.cast("double"))


def get_initial_period_days(daily_df: DataFrame, days_lookahead: int) -> DataFrame:
    """Return the rows for each customer's first day and its lookahead, with ``AGE`` as days since the first day."""
    age = datediff(DAY, F.min(DAY).over(Window.partitionBy(CUSTOMER)))
    return daily_df.withColumn(AGE, age).filter(col(AGE) <= days_lookahead)


def get_first_purchase_days(daily_df: DataFrame, days_lookahead: int) -> DataFrame:
    """Return each customer's earliest row, with ``future_value`` as the total spend in its lookahead."""
    future_spend = F.sum(when(col(AGE) > 0, col(SPEND))).over(
        Window.partitionBy(CUSTOMER)
    )
    initial_period_df = get_initial_period_days(daily_df, days_lookahead).withColumn(
        FUTURE_VALUE, _null_to_zero(future_spend)
    )
    return initial_period_df.filter(col(AGE) == 0).drop(AGE)


def _get_money_scale_factors(df: DataFrame) -> dict[str, float]:
    """Return the factor that converts each decimal money column to minor units, such as cents.

    A sliding frame sums each day many times. Whole numbers of cents sum exactly as doubles, and
    faster than high-precision decimals do.
    """
    return {
        field.name: 10.0**field.dataType.scale
        for field in df.schema
        if isinstance(field.dataType, DecimalType) and field.name != CUSTOMER
    }


def _compute_sliding_aggregates(
    timeline_df: DataFrame, settings: Settings, features: FeatureSet | None
) -> DataFrame:
    """Compute the lookback statistics, future value and next requested date for each requested date.

    Spark recomputes a frame whenever a row enters or leaves it. To limit that work, requested dates
    are offset to sort far after the active days, and the frame bounds are shifted back by the same offset.
    An active day's frame is then empty, and a requested date's frame contains no other requested dates.
    """
    customer_window = Window.partitionBy(CUSTOMER).orderBy("_day_number")
    day_number = unix_date(DAY) + when(col(_IS_REQUESTED), _CUSTOMER_OFFSET).otherwise(
        0
    )
    lookback_window = customer_window.rangeBetween(
        -settings.days_lookback - _CUSTOMER_OFFSET, -_CUSTOMER_OFFSET
    )
    lookahead_window = customer_window.rangeBetween(
        1 - _CUSTOMER_OFFSET, settings.days_lookahead - _CUSTOMER_OFFSET
    )
    statistics = features.of_parts(lookback_window) if features else {}
    scale_factors = _get_money_scale_factors(timeline_df)
    scaled_amounts = {
        name: rint(col(name).cast("double") * factor)
        for name, factor in scale_factors.items()
    }
    windowed_df = timeline_df.withColumns(
        {**scaled_amounts, "_day_number": day_number}
    ).select(
        CUSTOMER,
        DAY,
        _IS_REQUESTED,
        *(statistic.alias(name) for name, statistic in statistics.items()),
        F.sum(SPEND).over(lookahead_window).alias(SPEND),
        lead(DAY).over(customer_window).alias("_next_day"),
    )
    amounts = {name: col(name) / factor for name, factor in scale_factors.items()}
    return (
        windowed_df.filter(_IS_REQUESTED)
        .withColumns(amounts)
        .withColumn(FUTURE_VALUE, _null_to_zero(col(SPEND)))
        .drop(SPEND, _IS_REQUESTED)
    )


def aggregate_at_dates(
    daily_df: DataFrame, dates_df: DataFrame, settings: Settings, features: FeatureSet
) -> DataFrame:
    """Compute lookback statistics and future value for the given distinct (customer, day) pairs."""
    matched_df = daily_df.join(dates_df, CUSTOMER, "left_semi")
    timeline_df = union_by_name(
        [matched_df, dates_df.withColumn(_IS_REQUESTED, lit(True))]
    )
    return _compute_sliding_aggregates(timeline_df, settings, features).drop(
        "_next_day"
    )


def build_constant_spans(
    daily_df: DataFrame,
    calendar: DayRange,
    settings: Settings,
    features: FeatureSet | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Split the calendar, per customer, into spans within which all statistics and labels are constant.

    Values change only when an active day enters or leaves the lookback or the lookahead, so they are
    computed about three times per active day, not once per calendar day. Each span runs from its
    day through ``UNTIL``. Without ``features``, only the future value is computed. ``row_count``,
    an upper bound on the size of ``daily_df``, determines the number of partitions.
    """
    day = col(DAY)
    is_first_row = row_number().over(Window.partitionBy(CUSTOMER).orderBy(DAY)) == 1
    change_dates = [
        when(col("_opens"), calendar.start),
        day,
        date_sub(day, settings.days_lookahead),
    ]
    if features:
        change_dates.append(date_add(day, settings.days_lookback + 1))
    event_dates = array(
        day,
        *(
            when(calendar.holds(change_date), change_date)
            for change_date in change_dates
        ),
    )
    measure_columns = [name for name in daily_df.columns if name not in (CUSTOMER, DAY)]
    timeline_df = (
        repartition_by_keys(daily_df, CUSTOMER, row_count=row_count)
        .withColumn("_opens", is_first_row)
        .select(
            CUSTOMER, *measure_columns, posexplode(event_dates).alias("_marker", DAY)
        )
        .filter(day.isNotNull())
        .withColumn(_IS_REQUESTED, col("_marker") > 0)
        .select(
            CUSTOMER,
            DAY,
            _IS_REQUESTED,
            *(when(~col(_IS_REQUESTED), col(m)).alias(m) for m in measure_columns),
        )
    )
    return (
        _compute_sliding_aggregates(timeline_df, settings, features)
        .withColumn(UNTIL, least(date_sub("_next_day", 1), calendar.end))
        .filter(day <= col(UNTIL))
        .drop("_next_day")
    )


def build_text_intervals(
    df: DataFrame, text_columns: Sequence[str], days_lookback: int
) -> DataFrame:
    """Return the intervals in which each distinct text value is in a customer's lookback.

    Each interval runs from a day the value occurred through ``UNTIL``. A value's intervals do not
    overlap, so a window matches it at most once. Each row populates one of ``text_columns`` and is
    null in the others. Rows are partitioned by customer and value, so the calendar bounds partition size.
    """
    single_value_structs = (
        struct(
            *(when(lit(name == target), col(name)).alias(name) for name in text_columns)
        )
        for target in text_columns
    )
    occurrences_df = df.select(
        CUSTOMER, DAY, inline(array(*single_value_structs))
    ).distinct()
    next_occurrence = lead(DAY).over(
        Window.partitionBy(CUSTOMER, *text_columns).orderBy(DAY)
    )
    return occurrences_df.withColumn(
        UNTIL, least(date_add(DAY, days_lookback), date_sub(next_occurrence, 1))
    )


def count_return_days(days_lookahead: int) -> Column:
    """Count the customer's active days in the lookahead, given one row per customer and day.

    The count is zero for rows with a null customer or day.
    """
    lookahead_window = (
        Window.partitionBy(CUSTOMER)
        .orderBy(unix_date(DAY))
        .rangeBetween(1, days_lookahead)
    )
    return_days = zeroifnull(count(DAY).over(lookahead_window))
    return when(col(CUSTOMER).isNotNull(), return_days).otherwise(0)
