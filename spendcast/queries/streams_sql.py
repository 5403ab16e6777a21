"""DuckDB reference SQL for the streaming output tables after all input is processed.

Streams that apply row-level transformations reuse the SQL of their batch counterparts.
"""

from spendcast.queries.evaluation_sql import PREDICTION_OUTCOMES
from spendcast.queries.features_sql import LATEST_SCORING
from spendcast.queries.shared_sql import TRANSACTIONS_CTE

DAILY_METRICS = """
SELECT CAST(tx_time AS DATE) AS tx_date, count(*) AS number_of_rows,
    count(DISTINCT customer_id) AS number_of_customers,
    count(*) FILTER (value > 0) AS number_of_transactions,
    count(*) FILTER (value < 0) AS number_of_refunds, CAST(sum(value) AS DOUBLE) AS value_sum,
    CAST(min(value) AS DOUBLE) AS value_min, CAST(max(value) AS DOUBLE) AS value_max
FROM (SELECT DISTINCT customer_id, tx_time, value FROM transaction_log WHERE tx_time IS NOT NULL)
GROUP BY ALL
"""

NEW_CUSTOMERS = f"""
WITH {TRANSACTIONS_CTE},
firsts AS (SELECT customer_id, min(day) AS w FROM tx WHERE day IS NOT NULL GROUP BY customer_id)
SELECT CAST(customer_id AS VARCHAR) AS customer_id, w AS window_date,
    count(*) FILTER (day = w) AS count_transactions,
    CAST(sum(value) FILTER (day = w) AS DOUBLE) AS sum_value,
    CAST(coalesce(sum(value) FILTER (day BETWEEN w + 1 AND w + 90), 0) AS DOUBLE) AS future_value,
    CAST(future_value > 1 AS BIGINT) AS future_value_classification
FROM firsts JOIN tx USING (customer_id)
GROUP BY firsts.customer_id, w
"""

CURRENT_FEATURES = f"""
SELECT * EXCLUDE (lookback_start, lookahead_start, lookahead_stop) FROM ({LATEST_SCORING})
"""

ACTUAL_VS_PREDICTED_SPEND = f"""
WITH {PREDICTION_OUTCOMES}
SELECT * EXCLUDE (transactions, spent), transactions AS count_transactions,
    coalesce(spent, 0) AS actual_value
FROM outcomes WHERE transactions > 0
"""
