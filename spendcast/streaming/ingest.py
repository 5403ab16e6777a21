"""Stateless streams that apply the batch operators to each incoming row."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendcast.columns import PREDICTED_VALUE
from spendcast.operators.events import SHOP_EVENTS, EventSpec, flatten_events
from spendcast.operators.orders import prepare_orders
from spendcast.plans import tables
from spendcast.plans.scoring import append_to_log, clipped, load_model
from spendcast.sources.warehouse import Warehouse
from spendcast.streaming.arrivals import append_to_table, for_each_batch

STREAMED_WEB_TRANSACTIONS = "streamed_web_transactions"
STREAMED_ORDERS = "streamed_orders"


def start_web_events_stream(
    events_df: DataFrame,
    warehouse: Warehouse,
    spec: EventSpec = SHOP_EVENTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Flatten incoming events and append them to the web transactions table."""
    flattened_df = flatten_events(events_df, spec)
    return append_to_table(flattened_df, warehouse, STREAMED_WEB_TRANSACTIONS, interval)


def start_orders_stream(
    orders_df: DataFrame,
    regions_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming orders and enrich them with regions from a static lookup table."""
    return append_to_table(
        prepare_orders(orders_df, regions_df), warehouse, STREAMED_ORDERS, interval
    )


def start_scoring_stream(
    features_df: DataFrame,
    warehouse: Warehouse,
    model_id: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming feature rows with a saved model and append them to the batch prediction log."""
    predictions_df = clipped(
        load_model(warehouse, model_id).predict(features_df, PREDICTED_VALUE)
    )

    def log_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_to_log(
            batch_df, warehouse, tables.BATCH_PREDICTIONS, f"stream-{batch_id}"
        )

    return for_each_batch(
        predictions_df, warehouse, tables.BATCH_PREDICTIONS, log_batch, interval
    )
