"""DuckDB reference SQL for the evaluation queries."""

from spendcast.queries.shared_sql import RETAINED_PREDICTIONS_CTE, TRANSACTIONS_CTE

_PAIRS_CTE = """
pairs AS (
    SELECT model_id, customer_id, window_date, future_value AS y, predicted_value AS p
    FROM holdout_scores WHERE isfinite(future_value) AND isfinite(predicted_value)
)
"""
_RANKED_CTE = """
ranked AS (
    SELECT *, count(*) OVER model AS n,
        row_number() OVER (model ORDER BY p DESC, customer_id, window_date) AS r,
        row_number() OVER (model ORDER BY y DESC) AS best_r,
        rank() OVER (model ORDER BY y) + (count(*) OVER (PARTITION BY model_id, y) - 1) / 2 AS y_rank,
        rank() OVER (model ORDER BY p) + (count(*) OVER (PARTITION BY model_id, p) - 1) / 2 AS p_rank
    FROM pairs WINDOW model AS (PARTITION BY model_id)
)
"""


def _gini_sql(rank_column: str) -> str:
    return (
        f"(sum(y * (n - {rank_column} + 1)) / nullif(sum(y), 0) - (count(*) + 1) / 2)"
    )


def _top_share_sql(percent: int) -> str:
    return f"coalesce(sum(y) FILTER (r <= {percent} * n // 100), 0) / nullif(sum(y), 0)"


_RANKING_METRICS = f"""
    nullif(corr(y_rank, p_rank), 'NaN') AS spearman_correlation,
    CASE WHEN min(y) < max(y) THEN {_gini_sql("r")} / {_gini_sql("best_r")} END AS gini_normalized,
    avg(abs(y - p)) / nullif(avg(y), 0) AS normalised_mae
"""
_ERROR_METRICS = """
    avg(abs(p - y)) AS mae, avg(abs((p - y) / nullif(y, 0))) AS mape,
    count(*) FILTER (y = 0) AS zero_actuals, sqrt(avg((p - y) ** 2)) AS rmse,
    CASE WHEN min(y) < max(y) THEN 1 - avg((p - y) ** 2) / var_pop(y) END AS r2
"""
_TOP_SHARES = ", ".join(
    f"{_top_share_sql(percent)} AS top_{percent}_percent_predicted_customers_value_share"
    for percent in (1, 5, 10)
)

EVALUATION_REPORT = f"""
WITH {_PAIRS_CTE}, {_RANKED_CTE}
SELECT '01/04/2025 01:00:00' AS time_run, model_id, count(*) AS test_set_rows, {_RANKING_METRICS},
    {_TOP_SHARES}
FROM ranked GROUP BY model_id
"""

PAST_SPEND_BASELINE = f"""
WITH {TRANSACTIONS_CTE},
aged AS (SELECT *, (SELECT last_day FROM span) - day AS age FROM tx WHERE customer_id IS NOT NULL),
pairs AS (
    SELECT 0 AS model_id, customer_id, 0 AS window_date,
        CAST(coalesce(sum(value) FILTER (age < 365), 0) AS DOUBLE) AS y,
        CAST(coalesce(sum(value) FILTER (age >= 365), 0) AS DOUBLE) AS p
    FROM aged WHERE age <= 730 GROUP BY customer_id HAVING max(age) >= 365
),
{_RANKED_CTE}
SELECT count(*) AS customers, {_RANKING_METRICS}, {_top_share_sql(10)} AS top_10_percent_value_share
FROM ranked
"""

PREDICTION_BINS = f"""
WITH {_PAIRS_CTE},
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY model_id) AS n,
        row_number() OVER (PARTITION BY model_id ORDER BY p, customer_id, window_date) AS r
    FROM pairs
)
SELECT model_id,
    CASE WHEN r = 1 THEN 10 ELSE 11 - CAST(ceil(10 * (r - 1) / (n - 1)) AS BIGINT) END AS bin,
    count(*) AS row_count, avg(p) AS mean_predicted_value, avg(y) AS mean_future_value
FROM ranked GROUP BY ALL
"""

GAINS_CURVE = f"""
WITH {_PAIRS_CTE}, {_RANKED_CTE}
SELECT model_id, top_percent, top_percent * n // 100 AS top_rows,
    coalesce(sum(y) FILTER (r <= top_percent * n // 100), 0) AS top_value,
    top_value / nullif(sum(y), 0) AS value_share
FROM (SELECT *, unnest(range(1, 101)) AS top_percent FROM ranked)
GROUP BY model_id, top_percent, n
"""

REGRESSION_METRICS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, count(*) AS row_count, {_ERROR_METRICS},
    sqrt(avg((ln(1 + greatest(p, 0)) - ln(1 + greatest(y, 0))) ** 2)) AS rmsle
FROM pairs GROUP BY model_id
"""

ERROR_HISTOGRAM = f"""
WITH {_PAIRS_CTE},
limits AS (SELECT model_id, min(p - y) AS lo, max(p - y) AS hi FROM pairs GROUP BY model_id),
counts AS (
    SELECT model_id,
        CASE WHEN hi = lo THEN 1 ELSE least(30, 1 + floor(30 * (p - y - lo) / (hi - lo))) END AS bin,
        count(*) AS found
    FROM pairs JOIN limits USING (model_id) GROUP BY ALL
),
bins AS (SELECT *, unnest(range(1, 31)) AS bin FROM limits)
SELECT model_id, bins.bin, lo + (bins.bin - 1) * (hi - lo) / 30 AS lower_edge,
    lo + bins.bin * (hi - lo) / 30 AS upper_edge, coalesce(found, 0) AS row_count
FROM bins LEFT JOIN counts USING (model_id, bin)
"""

SMALL_VALUE_PAIRS = f"""
WITH {_PAIRS_CTE}
SELECT model_id, customer_id, window_date, y AS actual_value, p AS predicted_value, p - y AS error
FROM pairs WHERE y < 300
"""

MODEL_COMPARISON = f"""
WITH {_PAIRS_CTE},
common AS (
    SELECT customer_id, window_date, min(abs(p - y)) AS closest FROM pairs GROUP BY ALL
    HAVING count(*) = (SELECT count(DISTINCT model_id) FROM pairs)
)
SELECT model_id, count(*) AS common_windows, avg(abs(p - y)) AS mae, sqrt(avg((p - y) ** 2)) AS rmse,
    count(*) FILTER (abs(p - y) = closest) AS closest_windows,
    rank() OVER (ORDER BY rmse) AS rmse_rank
FROM pairs JOIN common USING (customer_id, window_date) GROUP BY model_id
"""

_OUTCOMES_CTE = """
outcomes AS (
    SELECT model_id, future_value > 1 AS positive, return_probability AS q
    FROM holdout_scores WHERE isfinite(future_value) AND return_probability BETWEEN 0 AND 1
)
"""

CLASSIFICATION_METRICS = f"""
WITH {_OUTCOMES_CTE},
counts AS (
    SELECT model_id, count(*) FILTER (positive AND q > 0.5) AS tp,
        count(*) FILTER (NOT positive AND q > 0.5) AS fp,
        count(*) FILTER (positive AND q <= 0.5) AS fn,
        count(*) FILTER (NOT positive AND q <= 0.5) AS tn
    FROM outcomes GROUP BY model_id
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
    tp / nullif(tp + fp, 0) AS class1_precision, tp / nullif(tp + fn, 0) AS class1_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS class1_f1,
    (coalesce(class1_f1, 0) * (tp + fn) + 2 * tn / greatest(2 * tn + fp + fn, 1) * (tn + fp))
        / (tp + fp + fn + tn) AS weighted_f1
FROM counts
"""

CLASSIFIER_OBJECTIVES = f"""
WITH {_OUTCOMES_CTE},
compared AS (
    SELECT *,
        (
            SELECT avg(CASE WHEN own.q > other.q THEN 1 WHEN own.q = other.q THEN 0.5 ELSE 0 END)
            FROM outcomes other WHERE other.model_id = own.model_id AND NOT other.positive
        ) AS wins,
        avg(CAST(positive AS INTEGER)) OVER (PARTITION BY model_id ORDER BY q DESC) AS precise
    FROM outcomes own
)
SELECT model_id, count(*) AS row_count, count(*) FILTER (positive) AS positives,
    avg(wins) FILTER (positive) AS roc_area, avg(precise) FILTER (positive) AS pr_area,
    avg(-ln(greatest(CASE WHEN positive THEN q ELSE 1 - q END, 1e-15))) AS log_loss
FROM compared GROUP BY model_id
"""

REALIZED_VALUE = f"""
WITH {TRANSACTIONS_CTE},
periods AS (SELECT DISTINCT customer_id, lookahead_start, lookahead_stop FROM service_predictions)
SELECT concat_ws('_', customer_id, lookahead_start, lookahead_stop) AS window_key,
    CAST(customer_id AS VARCHAR) AS customer_id, lookahead_start, lookahead_stop,
    CAST(sum(value) AS DOUBLE) AS actual_value
FROM periods JOIN tx USING (customer_id)
WHERE day BETWEEN lookahead_start AND lookahead_stop
GROUP BY ALL
"""

PREDICTION_OUTCOMES = f"""
{TRANSACTIONS_CTE}, {RETAINED_PREDICTIONS_CTE},
outcomes AS (
    SELECT model_id, CAST(kept.customer_id AS VARCHAR) AS customer_id, lookahead_start,
        lookahead_stop, predicted_value, count(day) AS transactions,
        CAST(sum(value) AS DOUBLE) AS spent
    FROM kept LEFT JOIN tx
        ON tx.customer_id = kept.customer_id AND day BETWEEN lookahead_start AND lookahead_stop
    GROUP BY ALL
)
"""

PREDICTION_ERRORS = f"""
WITH {PREDICTION_OUTCOMES}
SELECT * EXCLUDE (transactions, spent), transactions > 0 AS returned,
    coalesce(spent, 0) AS actual_value, predicted_value - actual_value AS error
FROM outcomes WHERE lookahead_stop <= (SELECT last_day FROM span)
"""

BACKTEST_METRICS = f"""
WITH {PREDICTION_OUTCOMES}
SELECT model_id, lookahead_start, lookahead_stop, count(*) AS pairs, {_ERROR_METRICS}
FROM (SELECT *, predicted_value AS p, spent AS y FROM outcomes WHERE spent IS NOT NULL)
GROUP BY model_id, lookahead_start, lookahead_stop
"""
