"""Queries that build windows, training tables and scoring tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendcast.columns import (
    COUNT_TRANSACTIONS,
    CUSTOMER_ID,
    DAYS_SINCE_FIRST,
    DAYS_SINCE_LAST,
    FUTURE_CLASS,
    FUTURE_VALUE,
    RECENCY_FREQUENCY_COLUMNS,
    ROW_STATUS,
    SPLIT,
    WINDOW_DATE,
    WINDOW_KEY,
)
from spendcast.functions.splits import hash_bucket, split_by_customer
from spendcast.operators import feature_tables, sketches, windows
from spendcast.operators.transactions import get_history_range
from spendcast.plans import maintenance, retail
from spendcast.plans.features import write_feature_table
from spendcast.plans.ingest import store_flat_events
from spendcast.queries.inputs import (
    LEAD_SETTINGS,
    SHOP_SETTINGS,
    WEB_VISITOR_SETTINGS,
    WINDOW_BOUNDS,
    is_initial_load,
)
from spendcast.settings import Settings
from spendcast.sources.datasets import read_table
from spendcast.sources.warehouse import Warehouse

WHOLESALE_SETTINGS = Settings(
    customer_id_column="o_custkey",
    date_column="o_orderdate",
    value_column="o_totalprice",
    days_lookback=180,
    ignore_columns=("o_orderkey",),
    holdout_month="1995-09",
)
VALUE_ONLY_SETTINGS = replace(SHOP_SETTINGS, column_roles={"numeric": ("value",)})
SPEND_ONLY_SETTINGS = replace(VALUE_ONLY_SETTINGS, numeric_transforms=("sum",))


def _read_transaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transaction_log")


def _stored(
    transactions_df: DataFrame, settings: Settings, table_type: str
) -> DataFrame:
    return write_feature_table(
        transactions_df,
        settings,
        Warehouse.scratch(transactions_df.sparkSession),
        table_type,
    )


def _read_orders_and_regions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table_name)
        for table_name in ("retail_orders", "department_regions")
    ]


def windows_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one window per new customer, anchored on their first purchase date."""
    return windows.first_purchase_windows(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def windows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a window per customer for each date with a full year of lookback and lookahead."""
    return windows.calendar_windows(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def windows_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one window per customer, anchored on the latest date in the log."""
    return windows.latest_windows(_read_transaction_log(spark, data_dir), SHOP_SETTINGS)


def windows_triggered_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows ten days after each lead date, requiring a full year of lookback and lookahead."""
    return windows.calendar_windows(
        _read_transaction_log(spark, data_dir), LEAD_SETTINGS
    )


def windows_triggered_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build windows for leads due for scoring on the latest date in the log."""
    return windows.latest_windows(_read_transaction_log(spark, data_dir), LEAD_SETTINGS)


def train_table_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled row per new customer as of their first purchase, holding out March 2024."""
    return _stored(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "train_first_purchase"
    )


def train_table_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled row per customer and day, using a one-year lookback and lookahead."""
    return _stored(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "train_rolling"
    )


def train_table_triggered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled rows for lead scoring, anchored ten days after each lead date."""
    return _stored(
        _read_transaction_log(spark, data_dir), LEAD_SETTINGS, "train_rolling"
    )


def train_table_any_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a first-purchase training table from wholesale orders, inferring features from the schema."""
    return _stored(
        read_table(spark, data_dir, "orders"),
        WHOLESALE_SETTINGS,
        "train_first_purchase",
    )


def web_events_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten web events and build one row per new visitor with first-day features and a next-month label."""
    warehouse = Warehouse.scratch(spark)
    flat_events_df = store_flat_events(
        read_table(spark, data_dir, "web_events"), warehouse
    )
    return write_feature_table(
        flat_events_df, WEB_VISITOR_SETTINGS, warehouse, "train_first_purchase"
    )


def score_table_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one unlabelled row per new customer as of their first purchase."""
    return _stored(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "score_first_purchase"
    )


def score_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest features for each customer active in the last year of the log."""
    return _stored(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "score_latest"
    )


def score_table_triggered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for leads due for scoring on the latest date in the log."""
    return _stored(
        _read_transaction_log(spark, data_dir), LEAD_SETTINGS, "score_latest"
    )


def daily_window_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-year value labels per customer and calendar day, including inactive customers."""
    return feature_tables.label_table(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS
    )


def custom_aggregate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest features using custom aggregates: count, standard deviation and variance."""
    settings = replace(
        SHOP_SETTINGS,
        numeric_transforms=("count", "stddev", "var_pop"),
        text_transforms=(),
        exclude_columns=(WINDOW_DATE, *WINDOW_BOUNDS, *RECENCY_FREQUENCY_COLUMNS),
    )
    return feature_tables.latest_scoring_table(
        _read_transaction_log(spark, data_dir), settings
    )


def rolling_custom_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily training table with standard deviation and median features.

    Standard deviations can be merged from daily partial aggregates; medians cannot.
    """
    settings = replace(
        SHOP_SETTINGS, numeric_transforms=("stddev", "median"), text_transforms=()
    )
    return _stored(_read_transaction_log(spark, data_dir), settings, "train_rolling")


def free_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and full list of distinct search texts for each active customer."""
    return feature_tables.latest_free_text_table(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "search_text"
    )


def free_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each active customer's distinct search texts into numbered chunks of at most 1,000."""
    return feature_tables.latest_free_text_parts(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "search_text"
    )


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of search texts for each active customer."""
    return sketches.approx_distinct_feature(
        _read_transaction_log(spark, data_dir), SHOP_SETTINGS, "search_text"
    )


def split_by_customer_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's hash bucket and resulting train/validation/test split."""
    customer_id_col = col(CUSTOMER_ID)
    customers_df = (
        _read_transaction_log(spark, data_dir)
        .select(customer_id_col)
        .dropna()
        .distinct()
    )
    return customers_df.select(
        customer_id_col.cast("string"),
        hash_bucket(customer_id_col).alias("bucket"),
        split_by_customer(customer_id_col).alias(SPLIT),
    )


def sample_monthly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample at most ten monthly windows per customer so frequent buyers are not overrepresented."""
    transactions_df = _read_transaction_log(spark, data_dir)
    settings = replace(
        SPEND_ONLY_SETTINGS,
        days_lookback=180,
        days_lookahead=90,
        window_stride="month",
        max_windows_per_customer=10,
    )
    calendar = windows.training_calendar(
        get_history_range(transactions_df, settings), settings
    )
    sample_columns = feature_tables.SAMPLE_COLUMNS
    training_df = feature_tables.build_training_rows(
        transactions_df, settings, calendar, extra=(*sample_columns, FUTURE_VALUE)
    )
    return training_df.select(
        CUSTOMER_ID,
        *sample_columns,
        WINDOW_DATE,
        COUNT_TRANSACTIONS,
        "sum_value",
        FUTURE_VALUE
    )


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily training table from rows loaded before 2025, then incrementally merge later rows."""
    transactions_df = _read_transaction_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    excluded_columns = (
        *WINDOW_BOUNDS,
        FUTURE_CLASS,
        SPLIT,
        DAYS_SINCE_LAST,
        DAYS_SINCE_FIRST,
    )
    settings = replace(SPEND_ONLY_SETTINGS, exclude_columns=excluded_columns)
    initial_df = transactions_df.filter(is_initial_load())
    incremental_df = transactions_df.filter(~is_initial_load())
    maintenance.refresh_training_table(initial_df, initial_df, settings, warehouse)
    refreshed_df = maintenance.refresh_training_table(
        transactions_df, incremental_df, settings, warehouse
    )
    return refreshed_df.select(
        *WINDOW_KEY, COUNT_TRANSACTIONS, "sum_value", FUTURE_VALUE, ROW_STATUS
    )


def backfill_scoring_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time scoring tables for each month end of 2024, using only rows loaded by then."""
    settings = replace(VALUE_ONLY_SETTINGS, exclude_columns=WINDOW_BOUNDS)
    scoring_df = maintenance.backfill_scoring_tables(
        _read_transaction_log(spark, data_dir),
        settings,
        Warehouse.scratch(spark),
        maintenance.get_month_ends(2024),
    )
    return scoring_df.select(*WINDOW_KEY, *scoring_df.drop(*WINDOW_KEY).columns)


def orders_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate raw retail orders, then build a daily training table."""
    orders_df, regions_df = _read_orders_and_regions(spark, data_dir)
    return retail.orders_to_training_table(
        orders_df, regions_df, Warehouse.scratch(spark)
    )


def first_order_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training row from each retail customer's first order, labelled with the next 90 days' spend."""
    orders_df, regions_df = _read_orders_and_regions(spark, data_dir)
    return retail.first_order_training_table(
        orders_df, regions_df, Warehouse.scratch(spark)
    ).table


def first_order_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring row from each retail customer's first order, with unprefixed feature names."""
    orders_df = read_table(spark, data_dir, "retail_orders")
    return retail.first_order_scoring_table(orders_df, Warehouse.scratch(spark))
