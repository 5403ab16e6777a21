"""Queries that profile and validate a transaction log before model training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import checks, cohorts, sketches
from spendcast.operators.orders import prepare_orders
from spendcast.plans.features import run_data_checks
from spendcast.plans.retail import FIRST_ORDER
from spendcast.queries.inputs import SHOP_SETTINGS
from spendcast.sources.datasets import read_table
from spendcast.sources.warehouse import Warehouse

LOOKAHEADS = (30, 90, 180, 365)
WINDOW_SETTINGS = ((365, 365), (180, 365), (0, 90), (730, 365))


def _read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_log")


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log, failing if it has too few rows or cannot cover a one-year lookback and lookahead."""
    return run_data_checks(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, Warehouse.scratch(spark)
    ).summary


def approx_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the transaction log using approximate quartiles."""
    return sketches.approx_summary(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers that each day's scoring run would cover."""
    return sketches.approx_active_customers(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def future_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer's distinct purchase dates in the year after each transaction."""
    return checks.future_purchase_dates(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def return_rate_by_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer return statistics for four lookaheads to help choose a prediction horizon."""
    return checks.return_statistics(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, LOOKAHEADS
    )


def check_window_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate four window settings against the log and report the resulting table sizes."""
    return checks.window_setting_report(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, WINDOW_SETTINGS
    )


def new_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new customers' next-year value by month of first purchase."""
    return cohorts.monthly_cohorts(
        _read_transaction_log(spark, data_dir),
        replace(SHOP_SETTINGS, days_lookback=180),
    )


def future_value_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retail customers' spend in the 90 days after their first order by that order's region."""
    orders_df = prepare_orders(
        read_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "department_regions"),
    )
    return cohorts.regional_cohorts(orders_df, FIRST_ORDER)
