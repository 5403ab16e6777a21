"""Queries that load, clean and profile raw data."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.operators import orders
from spendcast.operators.events import EventSpec, flatten_events
from spendcast.operators.profiling import profile_columns
from spendcast.plans import ingest
from spendcast.queries.inputs import SHOP_SETTINGS, is_initial_load
from spendcast.sources.datasets import read_table
from spendcast.sources.order_csv import parse_landed_orders
from spendcast.sources.warehouse import Warehouse

SEARCH_AND_CHECKOUT_EVENTS = EventSpec(
    event_name=("session_start", "scroll"),
    event_params={
        "view_search_results": ("search_term",),
        "purchase": ("payment_type", "page_title"),
    },
    user_properties=("language",),
)
EXCLUDE_REFUNDS_SQL = "SELECT * FROM working_log WHERE value IS NULL OR value >= 0"


def load_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV order files into a typed table and quarantine malformed lines."""
    parsed_df = parse_landed_orders(read_table(spark, data_dir, "order_csv_lines"))
    return ingest.load_orders(parsed_df, Warehouse.scratch(spark))


def load_transaction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with standard column names as an initial load followed by an incremental append."""
    transactions_df = read_table(spark, data_dir, "transaction_log")
    warehouse = Warehouse.scratch(spark)
    initial_df = transactions_df.filter(is_initial_load()).drop("loaded_at")
    incremental_df = transactions_df.filter(~is_initial_load()).drop("loaded_at")
    ingest.load_transactions(initial_df, SHOP_SETTINGS, warehouse)
    return ingest.load_transactions(
        incremental_df, SHOP_SETTINGS, warehouse, append=True
    )


def flatten_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested web events using the default spec and write them as a transaction table."""
    events_df = read_table(spark, data_dir, "web_events")
    return ingest.store_flat_events(events_df, Warehouse.scratch(spark))


def flatten_events_custom_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the web events using a search and checkout spec that selects no nested fields."""
    return flatten_events(
        read_table(spark, data_dir, "web_events"), SEARCH_AND_CHECKOUT_EVENTS
    )


def sql_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter refunds out of a working copy of the log using SQL that overwrites its source table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("working_log", read_table(spark, data_dir, "transaction_log"))
    return ingest.sql_to_table(warehouse, "working_log", EXCLUDE_REFUNDS_SQL)


def first_order_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retail orders to the first order per customer and day."""
    return orders.first_order_per_day(read_table(spark, data_dir, "retail_orders"))


def profile_order_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and distinct count of each raw order column."""
    return profile_columns(read_table(spark, data_dir, "retail_orders"))


def area_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaned area codes and their regions to identify orders unmatched by the lookup."""
    return orders.area_code_coverage(
        read_table(spark, data_dir, "retail_orders"),
        read_table(spark, data_dir, "department_regions"),
    )
