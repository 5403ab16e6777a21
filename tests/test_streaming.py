"""Tests that streaming results match batch results regardless of micro-batch boundaries or mid-batch failures."""

from dataclasses import replace
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendcast.operators.transactions import DAY
from spendcast.plans import tables
from spendcast.queries import ingest_sql, streams, streams_sql
from spendcast.queries.inputs import SHOP_SETTINGS, WINDOW_BOUNDS, service_predictions
from spendcast.sources import files, schemas
from spendcast.sources.datasets import read_table, table_path
from spendcast.sources.scratch import unique_name
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming import customers, daily_checks, ingest
from spendcast.streaming.arrivals import read_parquet_stream
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def data_dir(folders):
    return folders["awkward"]


def split_into_batches(table):
    """Split a table into three batches. For transaction logs, the newest rows arrive second and the oldest last."""
    if "tx_time" not in table.column_names:
        return [table[start::3] for start in range(3)]
    is_recent = pc.fill_null(pc.greater_equal(pc.year(table["tx_time"]), 2025), False)
    older_rows = table.filter(pc.invert(is_recent))
    return [older_rows[1::2], table.filter(is_recent), older_rows[0::2]]


@pytest.fixture
def replay(spark, data_dir, warehouse, tmp_path, monkeypatch):
    """Replay a table as a stream, optionally failing once after a write but before Spark commits the batch."""

    def replay_table(table_name, start_stream, failing_write_method=None):
        def process_available_files():
            start_stream(
                read_parquet_stream(
                    spark, str(tmp_path), schemas.SCHEMAS_BY_TABLE[table_name], 1
                )
            ).awaitTermination()

        def write_and_fail(*args):
            getattr(type(warehouse), failing_write_method)(warehouse, *args)
            raise RuntimeError("stopped")

        for batch_index, batch in enumerate(
            split_into_batches(pq.read_table(table_path(data_dir, table_name)))
        ):
            pq.write_table(batch, tmp_path / f"{batch_index}.parquet")
            if batch_index == 1 and failing_write_method:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(warehouse, failing_write_method, write_and_fail)
                    process_available_files()
            else:
                process_available_files()

    return replay_table


def test_web_events_stream_matches_batch_when_restarted_with_empty_catalog(
    spark, replay, warehouse, data_dir
):
    def reopen_warehouse():
        return Warehouse(spark, unique_name("later"), warehouse.location)

    replay(
        "web_events",
        lambda events_df: ingest.start_web_events_stream(events_df, reopen_warehouse()),
    )
    assert_matches_sql(
        reopen_warehouse().read(ingest.STREAMED_WEB_TRANSACTIONS),
        data_dir,
        ingest_sql.FLAT_SHOP_EVENTS,
    )


def test_orders_stream_matches_batch(spark, replay, warehouse, data_dir):
    regions_df = read_table(spark, data_dir, "department_regions")
    replay(
        "retail_orders",
        lambda orders_df: ingest.start_orders_stream(orders_df, regions_df, warehouse),
    )
    assert_matches_sql(
        warehouse.read(ingest.STREAMED_ORDERS), data_dir, ingest_sql.PREPARED_ORDERS
    )


def test_daily_checks_stream_matches_batch(replay, warehouse, data_dir):
    replay(
        "transaction_log",
        lambda stream_df: daily_checks.follow_daily_checks(
            stream_df, SHOP_SETTINGS, warehouse
        ),
        "replace",
    )
    assert_matches_sql(
        daily_checks.read_daily_checks(warehouse), data_dir, streams_sql.DAILY_METRICS
    )


def test_new_customers_stream_matches_batch(replay, warehouse, data_dir):
    def start_stream(stream_df):
        return customers.follow_new_customers(
            stream_df,
            replace(SHOP_SETTINGS, days_lookahead=90),
            warehouse,
            compact_every=1,
        )

    replay("transaction_log", start_stream, "replace")
    assert_matches_sql(
        customers.read_new_customers(warehouse), data_dir, streams_sql.NEW_CUSTOMERS
    )


def test_scoring_features_stream_matches_batch(replay, warehouse, data_dir):
    def start_stream(stream_df):
        settings = replace(SHOP_SETTINGS, exclude_columns=WINDOW_BOUNDS)
        return customers.follow_scoring_features(
            stream_df, settings, warehouse, compact_every=2
        )

    replay("transaction_log", start_stream, "replace_partitions")
    assert_matches_sql(
        customers.read_scoring_features(warehouse),
        data_dir,
        streams_sql.CURRENT_FEATURES,
    )
    compacted_df = warehouse.read(f"{customers.CURRENT_FEATURES}_ledger").filter(
        "batch_id < 2"
    )
    assert (
        compacted_df.filter(f"batch_id = 0 OR {DAY} < '2024-03-01'").isEmpty()
        and not compacted_df.isEmpty()
    )


def test_realized_value_stream_matches_batch(spark, replay, warehouse, data_dir):
    def start_stream(stream_df):
        predictions_df = service_predictions(spark, data_dir)
        return customers.follow_realized_value(
            stream_df, predictions_df, SHOP_SETTINGS, warehouse, compact_every=2
        )

    replay("transaction_log", start_stream, "replace_partitions")
    assert_matches_sql(
        customers.read_realized_value(warehouse),
        data_dir,
        streams_sql.ACTUAL_VS_PREDICTED_SPEND,
    )


@pytest.mark.parametrize(
    "name",
    [customers.NEW_CUSTOMERS, customers.CURRENT_FEATURES, customers.REALIZED_VALUE],
)
def test_single_customer_batch_does_not_rewrite_existing_files(
    spark, warehouse, data_dir, tmp_path, name
):
    def run_stream_and_list_files():
        stream_df = read_parquet_stream(spark, str(tmp_path), schemas.TRANSACTION_LOG)
        start_stream(
            stream_df, settings=SHOP_SETTINGS, warehouse=warehouse
        ).awaitTermination()
        return set(warehouse.read(name).inputFiles())

    predictions_df = service_predictions(spark, data_dir)
    start_stream = {
        customers.NEW_CUSTOMERS: customers.follow_new_customers,
        customers.CURRENT_FEATURES: customers.follow_scoring_features,
        customers.REALIZED_VALUE: partial(
            customers.follow_realized_value, predictions=predictions_df
        ),
    }[name]
    transactions = pq.read_table(table_path(data_dir, "transaction_log"))
    pq.write_table(transactions, tmp_path / "0.parquet")
    files_before = run_stream_and_list_files()
    customer_id = (
        predictions_df.filter("'2025-01-15' BETWEEN lookahead_start AND lookahead_stop")
        .first()
        .customer_id
    )
    late_record = {
        "customer_id": int(customer_id),
        "tx_time": datetime(2025, 1, 15),
        "loaded_at": datetime(2025, 4, 1),
    }
    pq.write_table(
        pa.Table.from_pylist([late_record], transactions.schema), tmp_path / "1.parquet"
    )
    assert run_stream_and_list_files() > files_before
    assert_rows(
        warehouse.read(name).filter("batch_id = 1").select("customer_id").distinct(),
        [(str(customer_id),)],
    )


def test_rejects_non_mergeable_features(spark, warehouse, tmp_path):
    stream_df = read_parquet_stream(spark, str(tmp_path), schemas.TRANSACTION_LOG)
    with pytest.raises(ValueError, match="Streamed features"):
        customers.follow_scoring_features(
            stream_df, replace(SHOP_SETTINGS, numeric_transforms=("median",)), warehouse
        )


def test_daily_checks_state_store_count_scales_with_input_size(
    spark, data_dir, warehouse, monkeypatch
):
    size_bytes = files.get_size_bytes(spark, table_path(data_dir, "transaction_log"))
    monkeypatch.setattr(
        "spendcast.streaming.arrivals.FILE_BYTES_PER_STATE_STORE", size_bytes / 10.5
    )
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    assert_matches_sql(
        streams.stream_daily_checks(spark, data_dir),
        data_dir,
        streams_sql.DAILY_METRICS,
    )
    state_dir_entries = files.list_names(
        spark, warehouse.file_path("streams", daily_checks.DAILY_CHECKS, "state", "0")
    )
    assert sum(map(str.isdigit, state_dir_entries)) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
