"""Queries that stream a table's files, process all available data and return the stored output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.plans import tables
from spendcast.plans.scoring import read_log
from spendcast.queries.inputs import (
    SHOP_SETTINGS,
    WINDOW_BOUNDS,
    train_and_save_rfm_model,
    service_predictions,
)
from spendcast.sources import schemas
from spendcast.sources.datasets import read_table, table_path
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming import customers, daily_checks, ingest
from spendcast.streaming.arrivals import read_parquet_stream, state_sized_for


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )


def stream_flatten_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten streamed web events, append them to a transaction table and return the table."""
    events_df = _read_table_stream(spark, data_dir, "web_events")
    warehouse = Warehouse.scratch(spark)
    ingest.start_web_events_stream(events_df, warehouse).awaitTermination()
    return warehouse.read(ingest.STREAMED_WEB_TRANSACTIONS)


def stream_prepare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streamed retail orders, enrich them with regions and return the append-only output table."""
    orders_df = _read_table_stream(spark, data_dir, "retail_orders")
    warehouse = Warehouse.scratch(spark)
    regions_df = read_table(spark, data_dir, "department_regions")
    ingest.start_orders_stream(orders_df, regions_df, warehouse).awaitTermination()
    return warehouse.read(ingest.STREAMED_ORDERS)


def stream_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed feature rows with a saved model and return the prediction log."""
    features_df = _read_table_stream(spark, data_dir, "scoring_windows")
    warehouse = Warehouse.scratch(spark)
    model_id = train_and_save_rfm_model(warehouse, data_dir)
    ingest.start_scoring_stream(features_df, warehouse, model_id).awaitTermination()
    return read_log(warehouse, tables.BATCH_PREDICTIONS)


def stream_daily_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed transactions and return their daily metrics."""
    transactions_df = _read_table_stream(spark, data_dir, "transaction_log")
    warehouse = Warehouse.scratch(spark)
    with state_sized_for(spark, table_path(data_dir, "transaction_log")):
        query = daily_checks.follow_daily_checks(
            transactions_df, SHOP_SETTINGS, warehouse
        )
    query.awaitTermination()
    return daily_checks.read_daily_checks(warehouse)


def stream_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's spend on their first day and the next 90 days, updated for late data."""
    transactions_df = _read_table_stream(spark, data_dir, "transaction_log")
    warehouse = Warehouse.scratch(spark)
    settings = replace(SHOP_SETTINGS, days_lookahead=90)
    customers.follow_new_customers(
        transactions_df, settings, warehouse
    ).awaitTermination()
    return customers.read_new_customers(warehouse)


def stream_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's features, maintained over a sliding one-year window."""
    transactions_df = _read_table_stream(spark, data_dir, "transaction_log")
    warehouse = Warehouse.scratch(spark)
    settings = replace(SHOP_SETTINGS, exclude_columns=WINDOW_BOUNDS)
    customers.follow_scoring_features(
        transactions_df, settings, warehouse
    ).awaitTermination()
    return customers.read_scoring_features(warehouse)


def stream_realized_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual spend to date alongside each prediction from the external service."""
    transactions_df = _read_table_stream(spark, data_dir, "transaction_log")
    warehouse = Warehouse.scratch(spark)
    predictions_df = service_predictions(spark, data_dir)
    customers.follow_realized_value(
        transactions_df, predictions_df, SHOP_SETTINGS, warehouse
    ).awaitTermination()
    return customers.read_realized_value(warehouse)
