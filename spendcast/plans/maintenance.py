"""Incremental refresh and backfill jobs that handle late-arriving transactions in feature tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    isnull,
    lit,
    struct,
    trunc,
    when,
)
from pyspark.sql.types import DoubleType

from spendcast.columns import CUSTOMER_ID, ROW_STATUS, WINDOW_COLUMNS, WINDOW_DATE
from spendcast.functions.names import named
from spendcast.functions.numbers import round_half_even
from spendcast.operators.feature_tables import as_of_scoring_table, build_training_rows
from spendcast.operators.folding import (
    DAY_MASK,
    MONTH,
    compact_daily_rows,
    is_in_day_mask,
    expand_daily_rows,
)
from spendcast.operators.frames import union_by_name
from spendcast.operators.transactions import DayRange, to_epoch_day, get_history_range
from spendcast.operators.windows import training_calendar
from spendcast.plans import tables
from spendcast.settings import Settings
from spendcast.sources.scratch import checkpoint_dataframe
from spendcast.sources.warehouse import Warehouse

ADDED, CHANGED, SAME = "added", "changed", "same"
WINDOW_MONTH = "window_month"
_REFRESH = "refresh"
# Values that match to this many decimal places are treated as unchanged.
_COMPARISON_DECIMALS = 6


def _figures(df: DataFrame) -> Column:
    """Pack all labels and features of a compacted row into a struct for comparison."""
    comparison_columns = []
    for field in df.schema:
        if field.name not in (*WINDOW_COLUMNS, MONTH, DAY_MASK):
            value = named(field.name)
            if isinstance(field.dataType, DoubleType):
                value = round_half_even(value, _COMPARISON_DECIMALS)
            comparison_columns.append(value.alias(field.name))
    return struct(*comparison_columns)


def _with_change_status(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``row_status`` by comparing daily rows with the compacted ``existing_df`` (at most 31 rows per customer-month)."""

    def merge_day_masks(rows: Column) -> Column:
        return aggregate(rows, lit(0), lambda acc, row: acc.bitwiseOR(row[DAY_MASK]))

    by_customer_month = existing_df.groupBy(CUSTOMER_ID, MONTH)
    previous_df = by_customer_month.agg(
        collect_list(struct(DAY_MASK, _figures(existing_df).alias("figures"))).alias(
            "_before"
        )
    )
    compacted_df = compact_daily_rows(new_df)
    previous_rows = col("_before")
    matching_rows = F.filter(previous_rows, lambda row: row["figures"] == col("_now"))
    # Force a sort-merge join: daily rows compress so well that Spark might broadcast them based on their size on disk.
    compared_df = (
        compacted_df.withColumn("_now", _figures(compacted_df))
        .join(previous_df.hint("merge"), [CUSTOMER_ID, MONTH], "left")
        .withColumns(
            {
                "_stored": merge_day_masks(previous_rows),
                "_equal": merge_day_masks(matching_rows),
            }
        )
    )
    status = (
        when(is_in_day_mask("_equal"), SAME)
        .when(is_in_day_mask("_stored"), CHANGED)
        .otherwise(ADDED)
    )
    return expand_daily_rows(compared_df).select(
        *map(named, new_df.columns), status.alias(ROW_STATUS)
    )


def _merge_affected_months(
    transactions_df: DataFrame,
    new_transactions_df: DataFrame,
    existing_df: DataFrame,
    settings: Settings,
    calendar: DayRange,
) -> tuple[DataFrame, DayRange]:
    """Return the updated rows and date range of the months affected by new transactions or new calendar days."""
    existing_range = DayRange.of(existing_df, col(WINDOW_DATE))
    new_ranges = calendar.outside(existing_range)
    affected_range = existing_range
    if not settings.trigger_date_column:
        day = to_epoch_day(new_transactions_df, settings.date_column)
        new_transactions_df = new_transactions_df.filter(
            existing_range.padded(
                settings.days_lookback, settings.days_lookahead
            ).holds(day)
        )
        affected_range = DayRange.of(new_transactions_df, day).padded(
            settings.days_lookahead, settings.days_lookback
        )
    affected_months = DayRange.around([affected_range, *new_ranges]).whole_months()
    existing_df = existing_df.filter(affected_months.holds(col(WINDOW_MONTH))).drop(
        WINDOW_MONTH
    )

    customer = named(settings.customer_id_column)
    affected_customers_df = checkpoint_dataframe(
        new_transactions_df.select(customer).dropna().distinct()
    )
    affected_ids_df = affected_customers_df.select(
        customer.cast("string").alias(CUSTOMER_ID)
    )
    rebuilt_df = build_training_rows(
        transactions_df,
        settings,
        existing_range & affected_months,
        customers=affected_customers_df,
    )
    # Use a left join: Spark would push a semi or anti join below the compaction and shuffle the daily rows.
    flagged_df = compact_daily_rows(existing_df).join(
        affected_ids_df.withColumn("_affected", lit(True)), CUSTOMER_ID, "left"
    )
    unaffected_df = expand_daily_rows(flagged_df.filter(isnull("_affected"))).select(
        *map(named, existing_df.columns)
    )
    dfs = [
        _with_change_status(
            rebuilt_df, flagged_df.filter("_affected").drop("_affected")
        ),
        unaffected_df.withColumn(ROW_STATUS, lit(SAME)),
        *(
            build_training_rows(transactions_df, settings, date_range).withColumn(
                ROW_STATUS, lit(ADDED)
            )
            for date_range in new_ranges
        ),
    ]
    return union_by_name(dfs), affected_months


def refresh_training_table(
    transactions_df: DataFrame,
    new_transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
) -> DataFrame:
    """Incrementally refresh a rolling training table; the first call builds it in full.

    ``new_transactions_df`` holds the rows added to ``transactions_df`` since the last call. The table is
    partitioned by month, and only the affected partitions are overwritten. Within them, new days are built
    for all customers, existing days are rebuilt only for affected customers, and other rows are carried over.
    If a refresh is interrupted, the next one recomputes every row.

    Returns the whole table, with ``row_status`` indicating which rows this call added or changed.
    """
    if settings.max_windows_per_customer:
        raise ValueError(
            "A table of sampled windows cannot be refreshed; build it again"
        )
    table = tables.REFRESHED_TRAINING
    calendar = rewritten_range = training_calendar(
        get_history_range(transactions_df, settings), settings
    )
    if not warehouse.exists(table):
        refreshed_df = build_training_rows(
            transactions_df, settings, calendar
        ).withColumn(ROW_STATUS, lit(ADDED))
    else:
        existing_df = warehouse.read(table).drop(ROW_STATUS)
        if warehouse.is_finished(table, _REFRESH):
            refreshed_df, rewritten_range = _merge_affected_months(
                transactions_df, new_transactions_df, existing_df, settings, calendar
            )
        else:
            refreshed_df = _with_change_status(
                build_training_rows(transactions_df, settings, calendar),
                compact_daily_rows(existing_df.drop(WINDOW_MONTH)),
            )
        warehouse.mark_unfinished(table, _REFRESH)
    warehouse.replace_partitions(
        table,
        refreshed_df.withColumn(WINDOW_MONTH, trunc(WINDOW_DATE, "month")),
        WINDOW_MONTH,
    )
    warehouse.mark_finished(table, _REFRESH)
    status = when(rewritten_range.holds(col(WINDOW_DATE)), col(ROW_STATUS)).otherwise(
        SAME
    )
    return warehouse.read(table).withColumn(ROW_STATUS, status).drop(WINDOW_MONTH)


def get_month_ends(year: int) -> list[date]:
    """Return the last day of each month of ``year``."""
    return [
        date(year + month // 12, month % 12 + 1, 1) - timedelta(days=1)
        for month in range(1, 13)
    ]


def backfill_scoring_tables(
    transactions_df: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    window_dates: Sequence[date],
    arrival_column: str = "loaded_at",
    dates_per_pass: int = 12,
) -> DataFrame:
    """Backfill a point-in-time scoring table for each past date, using only the data available at the time.

    Each date is its own partition, and dates are batched to share a pass over the log. A restart skips
    the dates marked as finished and overwrites any partially written ones.
    """
    table = tables.SCORING_HISTORY
    pending_dates = sorted(
        day for day in set(window_dates) if not warehouse.is_finished(table, str(day))
    )
    for start in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[start : start + dates_per_pass]
        scoring_df = as_of_scoring_table(
            transactions_df, settings, batch_dates, arrival_column
        )
        warehouse.replace_partitions(table, scoring_df, WINDOW_DATE)
        for day in batch_dates:
            warehouse.mark_finished(table, str(day))
    return warehouse.read(table)
