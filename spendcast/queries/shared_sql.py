"""DuckDB fragments that the statements of several modules share.

The statements use plain joins and whole-table windows on purpose. They say what a result is,
independently of the plans that compute it at scale.
"""

AMOUNT_COLUMNS = ("cat1", "cat2", "cat3", "cat4", "cat5", "cat6", "uncategorized")

TRANSACTIONS_CTE = """
tx AS (SELECT *, CAST(tx_time AS DATE) AS day FROM transaction_log),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM tx)
"""

_FILLED_AMOUNTS = ", ".join(
    f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0 ELSE {name} END AS value_{name}"
    for name in AMOUNT_COLUMNS
)
PREPARED_ORDERS_CTE = f"""
cleaned AS (
    SELECT customer_id, order_date, order_number, CAST(order_index AS VARCHAR) AS order_index,
        days_to_next_order,
        CASE split_part(shipping_address_dept, '.', 1)
            WHEN '0' THEN NULL
            WHEN 'FR75' THEN '75'
            ELSE string_split(shipping_address_dept, '.')[1]
        END AS shipping_address_dept,
        shipping_address_zip, {_FILLED_AMOUNTS}
    FROM retail_orders
),
prepared AS (
    SELECT cleaned.*, {" + ".join(f"value_{name}" for name in AMOUNT_COLUMNS)} AS value,
        code AS shipping_address_reg
    FROM cleaned LEFT JOIN department_regions ON department = lpad(
        shipping_address_dept, CAST(greatest(2, length(shipping_address_dept)) AS INTEGER), '0'
    )
)
"""

DATED_ORDERS_CTE = rf"""
{PREPARED_ORDERS_CTE},
dated AS (
    SELECT * REPLACE (CAST(value AS DECIMAL(18, 6)) AS value),
        CASE WHEN regexp_full_match(order_date, '\d{{4}}-\d\d-\d\d')
            THEN try_cast(order_date AS DATE) END AS day
    FROM prepared
),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM dated)
"""

RETAINED_PREDICTIONS_CTE = """
kept AS (
    SELECT model_id, customer_id, lookahead_start, lookahead_stop,
        predicted_future_value.value AS predicted_value
    FROM service_predictions
    WHERE isfinite(predicted_future_value.value)
    QUALIFY row_number() OVER (
        PARTITION BY model_id, customer_id, lookahead_start, lookahead_stop
        ORDER BY scored_at DESC, predicted_future_value.value DESC
    ) = 1
)
"""


def nan_to_null_sql(column: str) -> str:
    """The column with null for NaN. Comparing with NaN would trust file statistics that omit it."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"
