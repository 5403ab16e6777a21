"""Streaming state stored in warehouse tables as batch logs or running totals, both idempotent on replay."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from spendcast.columns import CUSTOMER_ID
from spendcast.operators.transactions import CUSTOMER, DayRange
from spendcast.sources import files
from spendcast.sources.warehouse import Warehouse

BATCH_ID = "batch_id"
BATCHES_PER_COMPACTION = 24
# Up to this many customers are selected with an IN filter, which lets the scan skip Parquet pages.
MAX_IN_FILTER_CUSTOMERS = 1000


@dataclass(frozen=True)
class BatchLog:
    """A table partitioned by batch ID, so that a replayed batch overwrites its own partition.

    Each batch writes only its own rows. Completed batches are periodically compacted into a single
    partition using ``condense``, which merges rows with the same key and drops obsolete ones, so
    the log does not grow with the age of the stream. Within each file, rows are sorted by their
    first column.
    """

    warehouse: Warehouse
    table: str
    condense: Callable[[DataFrame], DataFrame]
    compact_every: int = BATCHES_PER_COMPACTION

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return the log up to and including it."""
        if batch_id and batch_id % self.compact_every == 0:
            self.restart(self.condense(self._through(batch_id - 1)), batch_id - 1)
        self.warehouse.replace_partitions(
            self.table, _with_batch_id(df, batch_id), BATCH_ID
        )
        return self._through(batch_id)

    def restart(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the log with a batch that supersedes all earlier ones."""
        self.warehouse.replace(self.table, _with_batch_id(df, batch_id), [BATCH_ID])

    def _through(self, batch_id: int) -> DataFrame:
        return self.warehouse.read(self.table).filter(col(BATCH_ID) <= batch_id)


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.sortWithinPartitions(df.columns[0]).withColumn(BATCH_ID, lit(batch_id))


def newest_rows(ledger_df: DataFrame) -> DataFrame:
    """Return the latest row for each customer, by batch ID."""
    recency_rank = row_number().over(
        Window.partitionBy(CUSTOMER_ID).orderBy(desc(BATCH_ID))
    )
    return (
        ledger_df.withColumn("_age", recency_rank)
        .filter("_age = 1")
        .drop("_age", BATCH_ID)
    )


def get_affected_customer_rows(ledger_df: DataFrame, batch_id: int) -> DataFrame:
    """Return all ledger rows for the customers that appear in the given batch."""
    affected_df = (
        ledger_df.filter(col(BATCH_ID) == batch_id).select(CUSTOMER).distinct()
    )
    customer_ids = [
        customer_id
        for (customer_id,) in affected_df.limit(MAX_IN_FILTER_CUSTOMERS + 1).collect()
    ]
    if len(customer_ids) <= MAX_IN_FILTER_CUSTOMERS:
        return ledger_df.filter(col(CUSTOMER).isin(customer_ids))
    return ledger_df.join(affected_df, CUSTOMER, "left_semi")


def update_date_range(
    warehouse: Warehouse, table: str, batch_range: DayRange, batch_id: int
) -> tuple[DayRange, DayRange]:
    """Extend the stream's stored date range with ``batch_range`` and return the previous and updated ranges.

    Batches alternate between two small state files, so a replay can still read the previous batch's range.
    """
    previous_path, current_path = (
        warehouse.file_path("streams", f"{table}-days", str(n % 2))
        for n in (batch_id - 1, batch_id)
    )
    previous_range = (
        DayRange(**files.read_config_file(warehouse.spark, previous_path))
        if batch_id
        else DayRange.around([])
    )
    updated_range = DayRange.around([previous_range, batch_range])
    files.write_text(warehouse.spark, current_path, json.dumps(asdict(updated_range)))
    return previous_range, updated_range


def merge_running_totals(
    warehouse: Warehouse,
    table: str,
    batch_totals_df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    batch_id: int,
) -> None:
    """Idempotently merge ``batch_totals_df`` into a small table of running totals.

    The table is replaced atomically, and each row records the ID of the last batch merged into it.
    """
    totals_df = batch_totals_df.withColumn(BATCH_ID, lit(batch_id))
    if warehouse.exists(table):
        existing_df = warehouse.read(table)
        if not existing_df.filter(col(BATCH_ID) == batch_id).isEmpty():
            # Spark commits a batch's state store updates only when the batch is fully consumed.
            batch_totals_df.write.format("noop").mode("append").save()
            return
        agg_exprs = (
            agg_func(name).alias(name)
            for name, agg_func in {**aggregations, BATCH_ID: F.max}.items()
        )
        totals_df = existing_df.unionByName(totals_df).groupBy(*keys).agg(*agg_exprs)
    warehouse.replace(table, totals_df)
