"""DuckDB reference SQL for the ingestion and cleaning queries."""

from spendcast.operators.events import SHOP_EVENTS
from spendcast.queries.shared_sql import (
    AMOUNT_COLUMNS,
    PREPARED_ORDERS_CTE,
    nan_to_null_sql,
)
from spendcast.sources.order_csv import ORDER_FIELDS

_TYPES = {name.lower(): dtype for name, dtype in ORDER_FIELDS.items()}

_CAST_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {dtype}) AS {name}"
    for position, (name, dtype) in enumerate(_TYPES.items(), start=1)
)
_FIELDS_VALID = " AND ".join(
    f"(fields[{position}] IS NULL OR {name} IS NOT NULL"
    + (
        f" AND regexp_full_match(fields[{position}], '[-+]?[0-9]+'))"
        if dtype == "bigint"
        else ")"
    )
    for position, (name, dtype) in enumerate(_TYPES.items(), start=1)
)
PARSED_ORDER_LINES = f"""
WITH split AS (
    SELECT line_text, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM order_csv_lines WHERE line_no > 1 AND line_text <> ''
),
typed AS (SELECT *, {_CAST_FIELDS} FROM split),
judged AS (SELECT *, len(fields) = {len(_TYPES)} AND {_FIELDS_VALID} AS good FROM typed)
SELECT {", ".join(f"CASE WHEN good THEN {name} END AS {name}" for name in _TYPES)},
    CASE WHEN NOT good THEN line_text END AS bad_line
FROM judged
"""

PREPARED_ORDERS = f"WITH {PREPARED_ORDERS_CTE} SELECT * FROM prepared"

STANDARDIZED_TRANSACTIONS = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(tx_time AS DATE) AS date, value,
    quantity, promo, channel, search_text, lead_date
FROM transaction_log
"""

LOG_WITHOUT_REFUNDS = "SELECT * FROM transaction_log WHERE coalesce(value, 0) >= 0"


def _first_string_value_sql(array_column: str, key: str) -> str:
    return f"[entry FOR entry IN {array_column} IF entry.key = '{key}'][1].value.string_value"


def _event_param_sql(event: str, key: str) -> str:
    value_sql = _first_string_value_sql("event_params", key)
    return f"CASE WHEN event_name = '{event}' THEN {value_sql} END AS {event}_{key}"


def _user_property_sql(key: str) -> str:
    return f"coalesce('{key}_' || {_first_string_value_sql('user_properties', key)}, '(not set)') AS user_{key}"


_EVENT_STANDARD_COLUMNS = """
    user_pseudo_id AS customer_id,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}')
        THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS date,
    CASE WHEN isnan(event_value_in_usd) THEN 0 ELSE coalesce(event_value_in_usd, 0) END AS value
"""

FLAT_SHOP_EVENTS = f"""
SELECT {_EVENT_STANDARD_COLUMNS},
    {", ".join(f"event_name = '{name}' AS event_is_{name}" for name in SHOP_EVENTS.event_name)},
    {_event_param_sql("page_view", "page_title")},
    {_user_property_sql("dimension10")},
    device.category AS device_category,
    device.web_info.browser AS device_web_info_browser,
    geo.city AS geo_city,
    traffic_source.medium AS traffic_source_medium
FROM web_events
"""

FLAT_SEARCH_AND_CHECKOUT_EVENTS = f"""
SELECT {_EVENT_STANDARD_COLUMNS},
    event_name = 'session_start' AS event_is_session_start,
    event_name = 'scroll' AS event_is_scroll,
    {_event_param_sql("view_search_results", "search_term")},
    {_event_param_sql("purchase", "payment_type")},
    {_event_param_sql("purchase", "page_title")},
    {_user_property_sql("language")}
FROM web_events
"""

_NAN_TO_NULL_COLUMNS = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}"
    for name in ("days_to_next_order", *AMOUNT_COLUMNS, "total")
)
FIRST_ORDER_PER_DAY = f"""
SELECT * REPLACE ({_NAN_TO_NULL_COLUMNS})
FROM retail_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY order_number) = 1
"""

ORDER_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, CAST({position} AS BIGINT) AS column_position,
        '{dtype}' AS data_type, count(*) AS row_count, count(cell) AS non_null_count,
        count(DISTINCT cell) AS distinct_count
    FROM (SELECT {nan_to_null_sql(name) if dtype == "double" else name} AS cell FROM retail_orders)
    """ for position, (name, dtype) in enumerate(_TYPES.items(), start=1))

AREA_CODE_COVERAGE = f"""
WITH {PREPARED_ORDERS_CTE},
raw AS (SELECT DISTINCT order_number, shipping_address_dept AS spelling FROM retail_orders)
SELECT shipping_address_dept, shipping_address_reg, count(*) AS order_rows,
    count(DISTINCT spelling) AS raw_spellings
FROM prepared JOIN raw USING (order_number)
GROUP BY ALL
"""
