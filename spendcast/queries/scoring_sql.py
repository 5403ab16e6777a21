"""DuckDB reference SQL for the scoring queries."""

from spendcast.queries.features_sql import LATEST_SCORING
from spendcast.queries.shared_sql import RETAINED_PREDICTIONS_CTE, nan_to_null_sql

_RFM_FEATURES = f"""
    days_since_last_transaction AS r, count_transactions AS f,
    coalesce({nan_to_null_sql("sum_value")}, 0) AS m
"""
_COVARIANCES = ", ".join(
    f"covar_pop({left}, {right}) AS {left}{right}"
    for left, right in ("rr", "rf", "rm", "ff", "fm", "mm", "ry", "fy", "my")
)


def _determinant_sql(first: str, second: str, third: str) -> str:
    columns = (f"array_value({column})" for column in (first, second, third))
    return "array_inner_product({}, array_cross_product({}, {}))".format(*columns)


def _predicted(source_sql: str, prediction_expr: str) -> str:
    """Build SQL that scores ``source_sql`` with a least-squares RFM model solved by Cramer's rule."""
    r = "rr, rf, rm"
    f = "rf, ff, fm"
    m = "rm, fm, mm"
    y = "ry, fy, my"
    return f"""
    WITH train AS (
        SELECT {_RFM_FEATURES}, future_value AS y FROM training_windows
        WHERE predefined_split_column = 'TRAIN'
    ),
    moments AS (
        SELECT avg(r) AS r0, avg(f) AS f0, avg(m) AS m0, avg(y) AS y0, {_COVARIANCES} FROM train
    ),
    scored AS (
        SELECT *, (
            SELECT y0 + (
                (r - r0) * {_determinant_sql(y, f, m)} + (f - f0) * {_determinant_sql(r, y, m)}
                + (m - m0) * {_determinant_sql(r, f, y)}
            ) / {_determinant_sql(r, f, m)}
            FROM moments
        ) AS p
        FROM (SELECT *, {_RFM_FEATURES} FROM ({source_sql}))
    )
    SELECT customer_id, lookahead_start, lookahead_stop, {prediction_expr} FROM scored
    """


_ROUNDED_PREDICTION = "round_even(p * 100, 0) / 100 AS predicted_value"

CLIPPED_PREDICTIONS = _predicted(
    "FROM scoring_windows", "greatest(p, 0) AS future_value_predicted"
)
ROUNDED_TEST_PREDICTIONS = _predicted(
    "FROM training_windows WHERE predefined_split_column = 'TEST'", _ROUNDED_PREDICTION
)
DAILY_PREDICTIONS = _predicted(LATEST_SCORING, _ROUNDED_PREDICTION)

LOGGED_SERVICE_PREDICTIONS = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, lookahead_start, lookahead_stop,
    CASE WHEN predicted_future_value.value < 0 THEN 0
        ELSE nullif(predicted_future_value.value, 'NaN') END AS future_value_predicted
FROM service_predictions
"""

CURRENT_PREDICTIONS = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, model_id, lookahead_start, lookahead_stop,
    scored_at, predicted_future_value.value AS predicted_value
FROM service_predictions
WHERE isfinite(predicted_future_value.value)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY lookahead_start DESC, scored_at DESC, predicted_value DESC, lookahead_stop DESC,
        model_id DESC
) = 1
"""

TOP_AUDIENCES = f"""
WITH {RETAINED_PREDICTIONS_CTE},
ranked AS (
    SELECT *, count(*) OVER run AS n,
        row_number() OVER (run ORDER BY predicted_value DESC, customer_id) AS value_rank
    FROM kept WINDOW run AS (PARTITION BY model_id, lookahead_start, lookahead_stop)
)
SELECT * EXCLUDE (n) REPLACE (CAST(customer_id AS VARCHAR) AS customer_id),
    CAST(CASE WHEN value_rank <= n // 100 THEN 1 WHEN value_rank <= n // 20 THEN 5 ELSE 10 END
        AS BIGINT) AS top_percent
FROM ranked WHERE value_rank <= n // 10
"""
