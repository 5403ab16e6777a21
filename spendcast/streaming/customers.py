"""Incrementally update per-customer tables from transactions that may arrive out of order.

A late row can change a customer's first purchase date or any window, so each micro-batch is
aggregated by customer and day and appended to a ledger table. Only the affected customers are then
recomputed from the ledger, using the batch operators. Their new rows are appended, and the ``read_``
functions merge them with older rows on read. Raw transactions are never reread.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from spendcast.columns import (
    ACTUAL_VALUE,
    COUNT_TRANSACTIONS,
    CUSTOMER_ID,
    FUTURE_CLASS,
    FUTURE_VALUE,
    WINDOW_DATE,
)
from spendcast.functions.names import named
from spendcast.functions.numbers import exceeds_threshold, zero_if_missing
from spendcast.functions.transforms import NUMERIC_TRANSFORMS
from spendcast.operators.backtest import with_period_spend
from spendcast.operators.feature_tables import finalize_feature_table
from spendcast.operators.features import FeatureSet
from spendcast.operators.joins import prefilter_by_key_hash
from spendcast.operators.timeline import (
    AGE,
    get_first_purchase_days,
    get_initial_period_days,
)
from spendcast.operators.transactions import (
    CUSTOMER,
    DAY,
    ROW_COUNT,
    SPEND,
    DayRange,
    aggregate_customer_days,
    get_valid_purchases,
    select_role_columns,
)
from spendcast.settings import Settings
from spendcast.sources.scratch import checkpoint_dataframe
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.arrivals import for_each_batch
from spendcast.streaming.state import (
    BATCH_ID,
    BATCHES_PER_COMPACTION,
    BatchLog,
    update_date_range,
    newest_rows,
    get_affected_customer_rows,
)

NEW_CUSTOMERS = "new_customers"
CURRENT_FEATURES = "current_features"
REALIZED_VALUE = "realized_value"


def follow_new_customers(
    log: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    interval: str | None = None,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Start a stream that tracks each customer's first purchase date, first-day spend and lookahead value."""

    def merge_daily_totals(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(CUSTOMER, DAY).agg(
            F.sum(ROW_COUNT).alias(ROW_COUNT), F.sum(SPEND).alias(SPEND)
        )

    def compact_ledger(daily_df: DataFrame) -> DataFrame:
        # The first purchase date can only move earlier, so days beyond its lookahead are safe to drop.
        return get_initial_period_days(
            merge_daily_totals(daily_df), settings.days_lookahead
        ).drop(AGE)

    ledger = BatchLog(
        warehouse, f"{NEW_CUSTOMERS}_ledger", compact_ledger, compact_every
    )
    output_table = BatchLog(warehouse, NEW_CUSTOMERS, newest_rows, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = ledger.add(aggregate_customer_days(batch_df), batch_id)
        daily_df = merge_daily_totals(get_affected_customer_rows(ledger_df, batch_id))
        updates_df = get_first_purchase_days(daily_df, settings.days_lookahead).select(
            col(CUSTOMER).cast("string").alias(CUSTOMER_ID),
            col(DAY).alias(WINDOW_DATE),
            col(ROW_COUNT).alias(COUNT_TRANSACTIONS),
            col(SPEND).cast("double").alias(f"sum_{settings.value_column}"),
            FUTURE_VALUE,
            exceeds_threshold(col(FUTURE_VALUE), settings.return_threshold)
            .cast("long")
            .alias(FUTURE_CLASS),
        )
        output_table.add(updates_df, batch_id)

    return for_each_batch(
        get_valid_purchases(log, settings),
        warehouse,
        NEW_CUSTOMERS,
        process_batch,
        interval,
    )


def read_new_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest row for each customer."""
    return newest_rows(warehouse.read(NEW_CUSTOMERS))


def follow_scoring_features(
    log: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    interval: str | None = None,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Start a stream that maintains the scoring features as of the latest date seen.

    When that date advances, every customer's window shifts, so the table is rebuilt from the
    ledger's lookback period. Otherwise, only the customers in the micro-batch are updated.
    """
    features = FeatureSet(log.schema, settings, for_merging=True)
    if features.of_rows(mergeable=False):
        raise ValueError(
            f"Streamed features can use only these aggregates: {list(NUMERIC_TRANSFORMS)}"
        )

    def compact_ledger(daily_df: DataFrame) -> DataFrame:
        lookback = DayRange.of(daily_df, col(DAY)).final_days(settings.days_lookback)
        return features.merge(daily_df.filter(lookback.holds(col(DAY))), CUSTOMER, DAY)

    ledger = BatchLog(
        warehouse, f"{CURRENT_FEATURES}_ledger", compact_ledger, compact_every
    )
    output_table = BatchLog(warehouse, CURRENT_FEATURES, newest_rows, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_df = ledger.add(
            batch_df.groupBy(CUSTOMER, DAY).agg(*features.of_rows()), batch_id
        )
        batch_range = DayRange.of(ledger_df.filter(col(BATCH_ID) == batch_id), col(DAY))
        previous_range, updated_range = update_date_range(
            warehouse, CURRENT_FEATURES, batch_range, batch_id
        )
        lookback = updated_range.final_days(settings.days_lookback)
        lookback_df = ledger_df.filter(isnotnull(CUSTOMER) & lookback.holds(col(DAY)))

        def build_features(daily_df: DataFrame) -> DataFrame:
            merged_df = features.finish(features.merge(daily_df, CUSTOMER))
            return finalize_feature_table(
                merged_df.withColumn(DAY, updated_range.end), settings, features
            )

        if len(previous_range) and previous_range.last == updated_range.last:
            output_table.add(
                build_features(get_affected_customer_rows(lookback_df, batch_id)),
                batch_id,
            )
        else:
            output_table.restart(build_features(lookback_df), batch_id)

    # Keep rows with a null customer in the ledger, because they can still advance the latest date.
    dated_df = select_role_columns(log, settings, features.inputs).filter(
        isnotnull(DAY)
    )
    return for_each_batch(
        dated_df, warehouse, CURRENT_FEATURES, process_batch, interval
    )


def read_scoring_features(warehouse: Warehouse) -> DataFrame:
    """Return the latest feature row for each active customer."""
    return newest_rows(warehouse.read(CURRENT_FEATURES))


def _aggregate_spend(ledger_df: DataFrame) -> DataFrame:
    sum_cols = (COUNT_TRANSACTIONS, ACTUAL_VALUE)
    keys = [
        named(name) for name in ledger_df.columns if name not in (*sum_cols, BATCH_ID)
    ]
    return ledger_df.groupBy(*keys).agg(
        *(
            F.sum(name).cast(ledger_df.schema[name].dataType).alias(name)
            for name in sum_cols
        )
    )


def follow_realized_value(
    log: DataFrame,
    predictions: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    interval: str | None = None,
    compact_every: int = BATCHES_PER_COMPACTION,
) -> StreamingQuery:
    """Start a stream that tracks the transaction count and spend in each prediction's period.

    The predictions are static. The totals are additive, so each micro-batch appends its partial
    totals without reading earlier ones.
    """
    predictions = checkpoint_dataframe(predictions)
    output_table = BatchLog(warehouse, REALIZED_VALUE, _aggregate_spend, compact_every)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        customer_ids_df = batch_df.select(
            named(settings.customer_id_column).alias(CUSTOMER_ID)
        )
        output_table.add(
            with_period_spend(
                prefilter_by_key_hash(predictions, customer_ids_df, CUSTOMER_ID),
                batch_df,
                settings,
            ),
            batch_id,
        )

    transactions_df = log.select(*map(named, settings.role_columns))
    return for_each_batch(
        transactions_df, warehouse, REALIZED_VALUE, process_batch, interval
    )


def read_realized_value(warehouse: Warehouse) -> DataFrame:
    """Return the running totals, with an actual value of 0 where no transaction had a value."""
    totals_df = _aggregate_spend(warehouse.read(REALIZED_VALUE))
    return totals_df.withColumn(ACTUAL_VALUE, zero_if_missing(col(ACTUAL_VALUE)))
