"""Incrementally update daily data quality metrics as transactions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from spendcast.functions.names import named
from spendcast.operators.transactions import CUSTOMER, DAY, SPEND, select_role_columns
from spendcast.session import preferring
from spendcast.settings import Settings
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.arrivals import for_each_batch
from spendcast.streaming.state import BATCH_ID, merge_running_totals

DAILY_CHECKS = "daily_checks"
# Duplicates can arrive at any time, so the state holds every distinct transaction and outgrows memory.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MERGE_AGGREGATIONS = {
    "number_of_rows": F.sum,
    "number_of_customers": F.sum,
    "number_of_transactions": F.sum,
    "number_of_refunds": F.sum,
    "value_sum": F.sum,
    "value_min": F.min,
    "value_max": F.max,
}


def _deduplicate_facts(log: DataFrame, settings: Settings) -> DataFrame:
    """Emit each distinct transaction and customer-day pair in the micro-batch where it first appears.

    Uses an aggregation instead of ``dropDuplicates`` because partial aggregation collapses duplicates
    and a hot customer's visits before the shuffle. ``current_timestamp`` is the micro-batch timestamp,
    which is checkpointed and therefore stable on replay.
    """
    transactions_df = select_role_columns(
        log, settings, [named(settings.date_column).alias("moment")]
    )
    is_transaction = col("is_transaction")
    facts_df = (
        transactions_df.filter(isnotnull(DAY))
        .withColumn("is_transaction", explode(lit([True, False])))
        .withColumns(
            {name: when(is_transaction, col(name)) for name in ("moment", SPEND)}
        )
    )
    return (
        facts_df.withColumn("seen_at", current_timestamp())
        .groupBy(*facts_df.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
    )


def _aggregate_by_day(facts_df: DataFrame) -> DataFrame:
    is_transaction = col("is_transaction")
    return facts_df.groupBy(col(DAY).alias("tx_date")).agg(
        count_if(is_transaction).alias("number_of_rows"),
        count_if(~is_transaction & isnotnull(CUSTOMER)).alias("number_of_customers"),
        count_if(col(SPEND) > 0).alias("number_of_transactions"),
        count_if(col(SPEND) < 0).alias("number_of_refunds"),
        F.sum(SPEND).alias("value_sum"),
        F.min(SPEND).alias("value_min"),
        F.max(SPEND).alias("value_max"),
    )


def follow_daily_checks(
    log: DataFrame,
    settings: Settings,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains daily metrics, ignoring duplicate transactions however late they arrive."""

    def process_batch(facts_df: DataFrame, batch_id: int) -> None:
        merge_running_totals(
            warehouse,
            DAILY_CHECKS,
            _aggregate_by_day(facts_df),
            ["tx_date"],
            _MERGE_AGGREGATIONS,
            batch_id,
        )

    with preferring(log.sparkSession, _ROCKSDB_STATE_CONFIG):
        return for_each_batch(
            _deduplicate_facts(log, settings),
            warehouse,
            DAILY_CHECKS,
            process_batch,
            interval,
        )


def read_daily_checks(warehouse: Warehouse) -> DataFrame:
    """Return the current daily metrics, with amounts cast to double."""
    amount_cols = {
        name: col(name).cast("double")
        for name in _MERGE_AGGREGATIONS
        if name.startswith("value_")
    }
    return warehouse.read(DAILY_CHECKS).drop(BATCH_ID).withColumns(amount_cols)
