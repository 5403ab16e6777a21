"""DuckDB reference SQL for the data check queries."""

from spendcast.queries.shared_sql import DATED_ORDERS_CTE, TRANSACTIONS_CTE

_DEDUPLICATED_CTES = f"""
{TRANSACTIONS_CTE},
merged AS (SELECT DISTINCT customer_id, tx_time, value, day FROM tx),
visits AS (SELECT DISTINCT customer_id, day FROM tx)
"""


def _return_counts_sql(lookahead: int) -> str:
    return f"""
    SELECT merged.*, (
        SELECT count(*) FROM visits
        WHERE visits.customer_id = merged.customer_id
            AND visits.day BETWEEN merged.day + 1 AND merged.day + {lookahead}
    ) AS returns
    FROM merged
    """


def _return_metrics_sql(lookahead: int, prefix: str = "") -> str:
    return f"""
    SELECT CAST({lookahead} AS BIGINT) AS days_lookahead, count(*) AS eligible_rows,
        avg(CAST(returns > 0 AS INTEGER)) AS {prefix}return_rate,
        avg(returns) AS {prefix}mean_returns,
        avg(nullif(returns, 0)) AS {prefix}conditional_mean_returns
    FROM ({_return_counts_sql(lookahead)})
    WHERE day <= (SELECT last_day FROM span) - {lookahead}
    """


def _summary_statistics_sql(prefix: str) -> str:
    quartiles = (
        f"quantile_cont(x, 0.{percentile}) AS {prefix}_{percentile}_quantile"
        for percentile in (25, 50, 75)
    )
    return f"""
        avg(x) AS {prefix}_mean, stddev_samp(x) AS {prefix}_std, min(x) AS {prefix}_min,
        {", ".join(quartiles)}, max(x) AS {prefix}_max
    """


DATA_SUMMARY = f"""
WITH {_DEDUPLICATED_CTES}
SELECT * EXCLUDE (days_lookahead, eligible_rows)
FROM (
    SELECT count(*) AS number_of_rows, count(DISTINCT customer_id) AS number_of_customers,
        count(*) FILTER (value > 0) AS number_of_transactions,
        max(day) - min(day) AS total_analysis_days,
        count(DISTINCT day) AS number_of_days_with_data,
        CAST(max(day) AS VARCHAR) AS max_transaction_date,
        CAST(min(day) AS VARCHAR) AS min_transaction_date
    FROM merged
)
POSITIONAL JOIN ({_return_metrics_sql(365, "lookahead_customer_")})
POSITIONAL JOIN (SELECT {_summary_statistics_sql("value")} FROM (SELECT CAST(value AS DOUBLE) AS x FROM merged))
POSITIONAL JOIN (
    SELECT {_summary_statistics_sql("transactions_per_customer")}
    FROM (
        SELECT CAST(count(*) AS DOUBLE) AS x
        FROM merged WHERE customer_id IS NOT NULL GROUP BY customer_id
    )
)
"""

FUTURE_PURCHASE_DATES = f"""
WITH {_DEDUPLICATED_CTES}
SELECT customer_id, tx_time, value, day + 1 AS lookahead_start, day + 365 AS lookahead_stop,
    returns AS future_purchase_dates
FROM ({_return_counts_sql(365)})
"""

RETURN_RATES = f"""
WITH {_DEDUPLICATED_CTES}
{" UNION ALL ".join(_return_metrics_sql(lookahead) for lookahead in (30, 90, 180, 365))}
"""


def _window_setting_sql(lookback: int, lookahead: int) -> str:
    return f"""
    SELECT CAST({lookback} AS BIGINT) AS days_lookback, CAST({lookahead} AS BIGINT) AS days_lookahead,
        (SELECT count(*) FROM merged) >= 1000
            AND coalesce(last_day - first_day >= {lookback + lookahead}, false) AS passes_checks,
        greatest(0, last_day - first_day + 1 - {lookback + lookahead}) AS calendar_days,
        (
            SELECT count(DISTINCT (customer_id, w))
            FROM (
                SELECT customer_id, day + CAST(unnest(range({lookback + 1})) AS INTEGER) AS w
                FROM visits WHERE customer_id IS NOT NULL
            )
            WHERE w BETWEEN (SELECT first_day + {lookback} FROM span)
                AND (SELECT last_day - {lookahead} FROM span)
        ) AS rolling_rows,
        (
            SELECT count(customer_id)
            FROM (SELECT customer_id, min(day) AS w FROM visits GROUP BY customer_id)
            WHERE w >= first_day + {lookback}
        ) AS first_purchase_rows
    FROM span
    """


WINDOW_SETTING_REPORT = f"""
WITH {_DEDUPLICATED_CTES}
{_window_setting_sql(365, 365)} UNION ALL {_window_setting_sql(180, 365)}
UNION ALL {_window_setting_sql(0, 90)} UNION ALL {_window_setting_sql(730, 365)}
"""

MONTHLY_COHORTS = f"""
WITH {TRANSACTIONS_CTE},
firsts AS (SELECT customer_id, min(day) AS w FROM tx GROUP BY customer_id),
spend AS (
    SELECT customer_id, w,
        coalesce(sum(value) FILTER (day = w), 0) AS first_value,
        coalesce(sum(value) FILTER (day BETWEEN w + 1 AND w + 365), 0) AS future_value
    FROM firsts JOIN tx USING (customer_id)
    WHERE w BETWEEN (SELECT first_day + 180 FROM span) AND (SELECT last_day - 365 FROM span)
    GROUP BY ALL
)
SELECT CAST(date_trunc('month', w) AS DATE) AS cohort_month, count(*) AS customers,
    count(*) FILTER (future_value > 1) AS returning_customers,
    avg(first_value) AS mean_first_day_value, avg(future_value) AS mean_future_value,
    median(CAST(future_value AS DOUBLE)) AS median_future_value
FROM spend GROUP BY ALL
"""

REGIONAL_COHORTS = f"""
WITH {DATED_ORDERS_CTE},
firsts AS (
    SELECT * FROM dated WHERE customer_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY day, order_number) = 1
),
spend AS (
    SELECT firsts.*, (
        SELECT coalesce(sum(later.value), 0) FROM dated later
        WHERE later.customer_id = firsts.customer_id
            AND later.day BETWEEN firsts.day + 1 AND firsts.day + 90
    ) AS future_value
    FROM firsts WHERE day <= (SELECT last_day - 90 FROM span)
)
SELECT shipping_address_reg, count(*) AS customers,
    count(*) FILTER (future_value > 1) AS returning_customers,
    avg(value) AS mean_first_order_value, avg(future_value) AS mean_future_value
FROM spend GROUP BY ALL
"""
