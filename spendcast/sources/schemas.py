"""Explicit schemas for the standard tables that are read as file streams."""

from spendcast.sources.order_csv import ORDER_FIELDS

TRANSACTION_LOG = """
    customer_id bigint, tx_time timestamp_ntz, value decimal(12, 2), quantity bigint, promo boolean,
    channel string, search_text string, lead_date date, loaded_at timestamp_ntz
"""

_KEY_VALUE_ARRAY_TYPE = (
    "array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>"
)
WEB_EVENTS = f"""
    user_pseudo_id string, event_date string, event_timestamp timestamp_ntz, event_name string,
    event_value_in_usd double, event_params {_KEY_VALUE_ARRAY_TYPE}, user_properties {_KEY_VALUE_ARRAY_TYPE},
    device struct<category: string, web_info: struct<browser: string>>,
    geo struct<city: string>, traffic_source struct<medium: string>
"""

RETAIL_ORDERS = ", ".join(
    f"{name.lower()} {dtype}" for name, dtype in ORDER_FIELDS.items()
)

SCORING_WINDOWS = """
    customer_id string, window_date date, lookback_start date, lookahead_start date,
    lookahead_stop date, days_since_last_transaction bigint, days_since_first_transaction bigint,
    count_transactions bigint, avg_value double, max_value double, min_value double,
    sum_value double, avg_delivery_days double, max_delivery_days bigint, min_delivery_days bigint,
    sum_delivery_days bigint, avg_promo double, max_promo bigint, min_promo bigint,
    sum_promo bigint, n_distinct_channel bigint, unique_list_channel string,
    n_distinct_region bigint, unique_list_region string, n_distinct_currency bigint,
    unique_list_currency string
"""

SCHEMAS_BY_TABLE = {
    "transaction_log": TRANSACTION_LOG,
    "web_events": WEB_EVENTS,
    "retail_orders": RETAIL_ORDERS,
    "scoring_windows": SCORING_WINDOWS,
}
