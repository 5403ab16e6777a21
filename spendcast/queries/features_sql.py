"""DuckDB reference SQL for the window and feature table queries."""

from collections.abc import Iterable

from spendcast.operators.events import SHOP_EVENTS
from spendcast.queries.ingest_sql import FLAT_SHOP_EVENTS
from spendcast.queries.shared_sql import (
    AMOUNT_COLUMNS,
    DATED_ORDERS_CTE,
    TRANSACTIONS_CTE,
    nan_to_null_sql,
)

_WHITESPACE_PATTERN = r"[\s\v\x{85}\p{Z}]+"
_HASH_BUCKET = "CAST('0x' || md5(CAST(customer_id AS VARCHAR))[1:8] AS BIGINT) % 100"
_CUSTOMER_HASH_SPLIT = f"""
    CASE WHEN {_HASH_BUCKET} < 16 THEN 'TEST' WHEN {_HASH_BUCKET} < 31 THEN 'VALIDATE' ELSE 'TRAIN' END
"""


def _month_holdout_split_sql(holdout_month: str) -> str:
    return f"""
    CASE WHEN strftime(w, '%Y-%m') = '{holdout_month}' THEN 'TEST'
        WHEN {_HASH_BUCKET} < 16 THEN 'VALIDATE' ELSE 'TRAIN' END
    """


def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _numeric_features_sql(
    columns: Iterable[str], result_type: str = "DOUBLE", input_cast: str = ""
) -> str:
    return ", ".join(
        f"CAST({agg_func}({column}{input_cast}) AS {'DOUBLE' if agg_func == 'avg' else result_type}) AS {agg_func}_{column}"
        for column in columns
        for agg_func in ("avg", "max", "min", "sum")
    )


def _text(*columns: str) -> str:
    return ", ".join(
        f"""count(DISTINCT {column}) AS n_distinct_{column},
        {_trim_sql(f"string_agg(DISTINCT {column}, ' ' ORDER BY {column})")} AS unique_list_{column}"""
        for column in columns
    )


def _window_columns_sql(back: int = 365, ahead: int = 365) -> str:
    return f"""
    CAST(customer_id AS VARCHAR) AS customer_id, w AS window_date, w - {back} AS lookback_start,
    w + 1 AS lookahead_start, w + {ahead} AS lookahead_stop
    """


def _labelled_cte(ahead: int) -> str:
    return f"""
    labelled AS (
        SELECT windows.customer_id, w, coalesce(sum(tx.value), 0) AS future
        FROM windows LEFT JOIN tx
            ON tx.customer_id = windows.customer_id AND tx.day BETWEEN w + 1 AND w + {ahead}
        GROUP BY ALL
    )
    """


_LABEL_COLUMNS = """
    CAST(future AS DOUBLE) AS future_value,
    CAST(future > 1 AS BIGINT) AS future_value_classification
"""


def _feature_table_sql(
    source_ctes: str,
    window_dates_sql: str,
    features_sql: str,
    split_sql: str = "",
    back: int = 365,
    ahead: int = 365,
) -> str:
    """Build a feature table query over the ``tx`` CTE in ``source_ctes``, with labels if ``split_sql`` is set."""
    labels_sql = (
        f"{_LABEL_COLUMNS}, {split_sql} AS predefined_split_column,"
        if split_sql
        else ""
    )
    return f"""
    WITH {source_ctes}, windows AS ({window_dates_sql}), {_labelled_cte(ahead)},
    features AS (
        SELECT customer_id, w, w - max(day) AS days_since_last_transaction,
            w - min(day) AS days_since_first_transaction, count(*) AS count_transactions, {features_sql}
        FROM windows JOIN tx USING (customer_id)
        WHERE day BETWEEN w - {back} AND w
        GROUP BY customer_id, w
    )
    SELECT {_window_columns_sql(back, ahead)}, {labels_sql} features.* EXCLUDE (customer_id, w)
    FROM features JOIN labelled USING (customer_id, w)
    """


def _first_purchase_dates_sql(back: int = 365) -> str:
    return f"""
    SELECT customer_id, min(day) AS w FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING min(day) >= (SELECT first_day + {back} FROM span)
    """


def _daily_dates_sql(back: int = 365, ahead: int = 365) -> str:
    return f"""
    SELECT customer_id, unnest((
        SELECT [first_day + CAST(n AS INTEGER)
            FOR n IN range({back}, last_day - first_day - {ahead} + 1)]
        FROM span
    )) AS w
    FROM (SELECT DISTINCT customer_id FROM tx WHERE customer_id IS NOT NULL)
    """


_LATEST_DATES = """
    SELECT DISTINCT customer_id, (SELECT last_day FROM span) AS w
    FROM tx WHERE customer_id IS NOT NULL AND (SELECT last_day FROM span) IS NOT NULL
"""
_TRIGGER_DATES = """
    SELECT DISTINCT customer_id, lead_date + 10 AS w FROM tx WHERE customer_id IS NOT NULL
"""
_TRAINING_TRIGGER_DATES = f"""
    {_TRIGGER_DATES} AND lead_date + 10
        BETWEEN (SELECT first_day + 365 FROM span) AND (SELECT last_day - 365 FROM span)
"""
_SCORING_TRIGGER_DATES = (
    f"{_TRIGGER_DATES} AND lead_date + 10 = (SELECT last_day FROM span)"
)


def _windows_sql(window_dates_sql: str) -> str:
    return f"WITH {TRANSACTIONS_CTE} SELECT {_window_columns_sql()} FROM ({window_dates_sql})"


FIRST_PURCHASE_WINDOWS = _windows_sql(_first_purchase_dates_sql())
DAILY_WINDOWS = _windows_sql(_daily_dates_sql())
LATEST_WINDOWS = _windows_sql(_LATEST_DATES)
TRIGGERED_TRAINING_WINDOWS = _windows_sql(_TRAINING_TRIGGER_DATES)
TRIGGERED_SCORING_WINDOWS = _windows_sql(_SCORING_TRIGGER_DATES)

_SHOP_FEATURES = f"""
    {_numeric_features_sql(["value"])}, {_numeric_features_sql(["quantity", "promo"], "BIGINT", "::BIGINT")}, {_text("channel")}
"""
FIRST_PURCHASE_TRAINING = _feature_table_sql(
    TRANSACTIONS_CTE,
    _first_purchase_dates_sql(),
    _SHOP_FEATURES,
    _month_holdout_split_sql("2024-03"),
)
ROLLING_TRAINING = _feature_table_sql(
    TRANSACTIONS_CTE, _daily_dates_sql(), _SHOP_FEATURES, _CUSTOMER_HASH_SPLIT
)
TRIGGERED_TRAINING = _feature_table_sql(
    TRANSACTIONS_CTE, _TRAINING_TRIGGER_DATES, _SHOP_FEATURES, _CUSTOMER_HASH_SPLIT
)
_STDDEV_AND_MEDIAN_FEATURES = ", ".join(
    f"""CASE WHEN count({column}) > 1 AND min({column}) = max({column}) THEN 0
        ELSE stddev_samp({column}::DOUBLE) END AS stddev_{column}, median({column}::DOUBLE) AS median_{column}"""
    for column in ("value", "quantity", "promo")
)
ROLLING_CUSTOM_AGGREGATES = _feature_table_sql(
    TRANSACTIONS_CTE,
    _daily_dates_sql(),
    _STDDEV_AND_MEDIAN_FEATURES,
    _CUSTOMER_HASH_SPLIT,
)
FIRST_PURCHASE_SCORING = _feature_table_sql(
    TRANSACTIONS_CTE, _first_purchase_dates_sql(), _SHOP_FEATURES
)
LATEST_SCORING = _feature_table_sql(TRANSACTIONS_CTE, _LATEST_DATES, _SHOP_FEATURES)
TRIGGERED_SCORING = _feature_table_sql(
    TRANSACTIONS_CTE, _SCORING_TRIGGER_DATES, _SHOP_FEATURES
)

_SHOP_NUMERIC_FEATURES = f"{_numeric_features_sql(['value'])}, {_numeric_features_sql(['quantity', 'promo'], 'BIGINT', '::BIGINT')}"
NEXT_QUARTER_TRAINING = _feature_table_sql(
    TRANSACTIONS_CTE,
    _daily_dates_sql(30, 90),
    _SHOP_NUMERIC_FEATURES,
    _CUSTOMER_HASH_SPLIT,
    back=30,
    ahead=90,
)
NEXT_QUARTER_SCORING = _feature_table_sql(
    TRANSACTIONS_CTE, _LATEST_DATES, _SHOP_NUMERIC_FEATURES, back=30, ahead=90
)

_SPAN_CTE = "span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM tx)"

WHOLESALE_TRAINING = _feature_table_sql(
    f"""
    tx AS (
        SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS day, o_orderstatus,
            o_orderpriority, {nan_to_null_sql("orders.o_totalprice")} AS value, value AS o_totalprice
        FROM orders
    ), {_SPAN_CTE}
    """,
    _first_purchase_dates_sql(180),
    f"{_numeric_features_sql(['o_totalprice'])}, {_text('o_orderstatus', 'o_orderpriority')}",
    _month_holdout_split_sql("1995-09"),
    back=180,
)

_EVENT_FLAG_FEATURES = _numeric_features_sql(
    (f"event_is_{event_name}" for event_name in SHOP_EVENTS.event_name),
    "BIGINT",
    "::BIGINT",
)
_EVENT_TEXT_FEATURES = _text(
    "page_view_page_title",
    "user_dimension10",
    *(field_path.replace(".", "_") for field_path in SHOP_EVENTS.other),
)
_VISITS_CTES = f"""
tx AS (
    SELECT * REPLACE (CAST(value AS DECIMAL(18, 6)) AS value), date AS day FROM ({FLAT_SHOP_EVENTS})
), {_SPAN_CTE}
"""
_VISIT_FEATURES = f"{_numeric_features_sql(['value'])}, {_EVENT_FLAG_FEATURES}, {_EVENT_TEXT_FEATURES}"
WEB_VISITOR_TRAINING = _feature_table_sql(
    _VISITS_CTES,
    _first_purchase_dates_sql(7),
    _VISIT_FEATURES,
    _month_holdout_split_sql("2025-02"),
    back=7,
    ahead=30,
)
WEB_ROLLING_TRAINING = _feature_table_sql(
    _VISITS_CTES,
    _daily_dates_sql(7, 30),
    _VISIT_FEATURES,
    _CUSTOMER_HASH_SPLIT,
    back=7,
    ahead=30,
)
WEB_LATEST_SCORING = _feature_table_sql(
    _VISITS_CTES, _LATEST_DATES, _VISIT_FEATURES, back=7, ahead=30
)

_CATEGORY_VALUE_COLUMNS = [f"value_{column}" for column in AMOUNT_COLUMNS]

RETAIL_TRAINING = _feature_table_sql(
    f"{DATED_ORDERS_CTE}, tx AS (FROM dated)",
    _daily_dates_sql(180),
    f"{_numeric_features_sql(_CATEGORY_VALUE_COLUMNS)}, {_text('order_index', 'shipping_address_reg')}",
    _CUSTOMER_HASH_SPLIT,
    back=180,
)

_FIRST_ORDERS_CTES = f"""
{DATED_ORDERS_CTE},
tx AS (
    SELECT * FROM dated WHERE customer_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, day ORDER BY order_number) = 1
),
windows AS (SELECT *, day AS w FROM tx QUALIFY day = min(day) OVER (PARTITION BY customer_id))
"""

FIRST_ORDER_TRAINING = f"""
WITH {_FIRST_ORDERS_CTES}, {_labelled_cte(90)}
SELECT {_window_columns_sql(0, 90)}, {_LABEL_COLUMNS}, {_month_holdout_split_sql("2024-03")} AS predefined_split_column,
    {", ".join(f"{column} AS avg_{column}" for column in _CATEGORY_VALUE_COLUMNS)},
    order_index AS unique_list_order_index, shipping_address_reg AS unique_list_shipping_address_reg
FROM windows JOIN labelled USING (customer_id, w)
"""

FIRST_ORDER_SCORING = f"""
WITH {_FIRST_ORDERS_CTES}
SELECT {_window_columns_sql(0, 90)}, CAST(value AS DOUBLE) AS value, {", ".join(_CATEGORY_VALUE_COLUMNS)},
    {_trim_sql("shipping_address_zip")} AS shipping_address_zip, order_index
FROM windows
"""

DAILY_LABELS = f"""
WITH {TRANSACTIONS_CTE}, windows AS ({_daily_dates_sql()}), {_labelled_cte(365)}
SELECT {_window_columns_sql()}, {_LABEL_COLUMNS} FROM labelled
"""


def _last_year_features_sql(features_sql: str) -> str:
    return f"""
    WITH {TRANSACTIONS_CTE}
    SELECT CAST(customer_id AS VARCHAR) AS customer_id, {features_sql}
    FROM tx WHERE customer_id IS NOT NULL AND day >= (SELECT last_day - 365 FROM span)
    GROUP BY tx.customer_id
    """


DISPERSION_FEATURES = _last_year_features_sql(
    ", ".join(
        f"{agg_func}(CAST({column} AS DOUBLE)) AS {agg_func}_{column}"
        for column in ("value", "quantity", "promo")
        for agg_func in ("count", "stddev", "var_pop")
    )
)
SEARCH_TEXT_FEATURES = _last_year_features_sql(_text("search_text"))
SEARCH_TEXT_PARTS = f"""
WITH {TRANSACTIONS_CTE}, texts AS (
    SELECT customer_id, search_text,
        (row_number() OVER (PARTITION BY customer_id ORDER BY search_text) - 1) // 1000 AS part
    FROM tx
    WHERE customer_id IS NOT NULL AND search_text IS NOT NULL AND day >= (SELECT last_day - 365 FROM span)
    GROUP BY customer_id, search_text
)
SELECT CAST(customer_id AS VARCHAR) AS customer_id, part, count(*) AS n_texts,
    string_agg(search_text, ' ' ORDER BY search_text) AS texts
FROM texts GROUP BY ALL
"""

CUSTOMER_SPLITS = f"""
SELECT DISTINCT CAST(customer_id AS VARCHAR) AS customer_id, {_HASH_BUCKET} AS bucket,
    {_CUSTOMER_HASH_SPLIT} AS predefined_split_column
FROM transaction_log WHERE customer_id IS NOT NULL
"""


def _spend_table_sql(condition: str) -> str:
    source_ctes = f"""
    tx AS (SELECT *, CAST(tx_time AS DATE) AS day FROM transaction_log WHERE {condition}), {_SPAN_CTE}
    """
    return _feature_table_sql(
        source_ctes,
        _daily_dates_sql(),
        "CAST(sum(value) AS DOUBLE) AS sum_value",
        _CUSTOMER_HASH_SPLIT,
    )


REFRESHED_TRAINING = f"""
SELECT customer_id, window_date, later.count_transactions, later.sum_value, later.future_value,
    CASE WHEN earlier.count_transactions IS NULL THEN 'added'
        WHEN earlier.count_transactions = later.count_transactions
            AND earlier.sum_value IS NOT DISTINCT FROM later.sum_value
            AND earlier.future_value = later.future_value THEN 'same'
        ELSE 'changed' END AS row_status
FROM ({_spend_table_sql("true")}) later
LEFT JOIN ({_spend_table_sql("loaded_at < '2025-01-01'")}) earlier USING (customer_id, window_date)
"""

MONTH_END_SCORING = f"""
WITH {TRANSACTIONS_CTE},
ends AS (SELECT last_day(make_date(2024, month, 1)) AS w FROM range(1, 13) months(month))
SELECT CAST(customer_id AS VARCHAR) AS customer_id, w AS window_date,
    w - max(day) AS days_since_last_transaction, w - min(day) AS days_since_first_transaction,
    count(*) AS count_transactions, {_numeric_features_sql(["value"])}
FROM tx JOIN ends ON day BETWEEN w - 365 AND w AND loaded_at <= w + INTERVAL 25 HOUR
WHERE customer_id IS NOT NULL
GROUP BY tx.customer_id, w
"""
