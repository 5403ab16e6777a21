"""DuckDB reference SQL for the feature profiling, encoding and selection queries."""

from spendcast.queries.shared_sql import nan_to_null_sql

_NUMERIC_FEATURES = (
    "days_since_last_transaction",
    "days_since_first_transaction",
    "count_transactions",
    *(
        f"{agg}_{name}"
        for name in ("value", "delivery_days", "promo")
        for agg in ("avg", "max", "min", "sum")
    ),
    "n_distinct_channel",
    "n_distinct_region",
    "n_distinct_currency",
)
_CATEGORICAL_COLUMNS = ("channel", "region", "currency")

_UNPIVOTED_NUMERIC = " UNION ALL ".join(
    f"SELECT *, '{name}' AS feature, CAST({nan_to_null_sql(name)} AS DOUBLE) AS x FROM valid"
    for name in _NUMERIC_FEATURES
)
_UNPIVOTED_CATEGORICAL = " UNION ALL ".join(
    f"SELECT *, {position} AS place, 'unique_list_{name}' AS source, unique_list_{name} AS text FROM valid"
    for position, name in enumerate(_CATEGORICAL_COLUMNS)
)
_FEATURE_CTES = f"""
valid AS (
    SELECT *, predefined_split_column = 'TRAIN' AS trains FROM training_windows
    WHERE predefined_split_column IN ('TRAIN', 'VALIDATE', 'TEST')
),
numbers AS ({_UNPIVOTED_NUMERIC}),
scales AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) < max(x) THEN stddev_pop(x) END AS deviation
    FROM numbers WHERE trains GROUP BY feature
),
scaled AS (
    SELECT *, coalesce((x - mean) / deviation, 0) AS z FROM numbers LEFT JOIN scales USING (feature)
),
texts AS ({_UNPIVOTED_CATEGORICAL}),
categories AS (
    SELECT *, row_number() OVER (ORDER BY place, category NULLS LAST) - 1 AS slot
    FROM (
        FROM (SELECT DISTINCT place, text AS category FROM texts WHERE trains)
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY category NULLS LAST) > 1
    )
),
indicators AS (
    SELECT customer_id, window_date, future_value,
        source || coalesce('=' || category, ':null') AS feature,
        CAST(text IS NOT DISTINCT FROM category AS INTEGER) AS z
    FROM texts JOIN categories USING (place) WHERE trains
),
encoded AS (
    SELECT feature, z, future_value FROM scaled WHERE trains
    UNION ALL SELECT feature, z, future_value FROM indicators
)
"""
_TOP_TEN_FLAG = """
    row_number() OVER (ORDER BY CAST(printf('%.8e', score) AS DOUBLE) DESC, feature) <= 10 AS selected
"""

SPLIT_SUMMARY = """
WITH named AS (
    SELECT *, CASE WHEN predefined_split_column IN ('TRAIN', 'VALIDATE', 'TEST')
        THEN predefined_split_column ELSE 'INVALID' END AS split_name
    FROM training_windows
),
shared AS (SELECT customer_id FROM named GROUP BY ALL HAVING count(DISTINCT split_name) > 1)
SELECT split_name, count(*) AS row_count, count(*) / (SELECT count(*) FROM named) AS row_share,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (customer_id IN (FROM shared)) AS shared_customers,
    avg(future_value) AS mean_future_value,
    avg(CAST(future_value_classification = 1 AS INTEGER)) AS return_rate
FROM named GROUP BY split_name
"""

FEATURE_STATISTICS = f"""
WITH {_FEATURE_CTES}
SELECT predefined_split_column, feature, count(*) AS row_count,
    count(*) - count(x) AS missing_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, median(x) AS median_value, max(x) AS max_value
FROM numbers GROUP BY ALL
"""

STANDARDIZED_FEATURES = f"""
WITH {_FEATURE_CTES}
SELECT customer_id, window_date, predefined_split_column,
    {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in _NUMERIC_FEATURES)}
FROM scaled GROUP BY ALL
"""

ONE_HOT_INDICES = f"""
WITH {_FEATURE_CTES}
SELECT customer_id, window_date, predefined_split_column,
    {", ".join(f"max(slot) FILTER (texts.place = {i}) AS {name}_slot" for i, name in enumerate(_CATEGORICAL_COLUMNS))},
    (SELECT count(*) FROM categories) AS indicator_count
FROM texts LEFT JOIN categories
    ON categories.place = texts.place AND text IS NOT DISTINCT FROM category
GROUP BY customer_id, window_date, predefined_split_column
"""

VARIANCE_SELECTION = f"""
WITH {_FEATURE_CTES}
SELECT feature, var_pop(z) AS score, score > 0 AS selected FROM encoded GROUP BY feature
"""

F_SCORE_SELECTION = f"""
WITH {_FEATURE_CTES},
fits AS (
    SELECT feature, count(*) AS n,
        CASE WHEN min(z) < max(z) AND min(future_value) < max(future_value)
            THEN corr(z, future_value) ELSE 0 END AS r
    FROM encoded GROUP BY feature
),
scores AS (SELECT feature, (n - 2) * r * r / (1 - r * r) AS score FROM fits)
SELECT *, {_TOP_TEN_FLAG} FROM scores
"""

MUTUAL_INFORMATION_SELECTION = f"""
WITH {_FEATURE_CTES},
outcomes AS (
    SELECT customer_id, window_date,
        10 * (rank() OVER (ORDER BY future_value) - 1) // count(*) OVER () AS outcome
    FROM valid WHERE trains
),
binned AS (
    SELECT customer_id, window_date, feature, CASE WHEN x IS NULL THEN -1 ELSE
        10 * (rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST) - 1)
            // count(*) OVER (PARTITION BY feature) END AS bin
    FROM numbers WHERE trains
    UNION ALL SELECT customer_id, window_date, feature, z FROM indicators
),
joint AS (
    SELECT feature, count(*) AS together,
        sum(count(*)) OVER (PARTITION BY feature) AS n,
        sum(count(*)) OVER (PARTITION BY feature, bin) AS in_bin,
        sum(count(*)) OVER (PARTITION BY feature, outcome) AS in_outcome
    FROM binned JOIN outcomes USING (customer_id, window_date)
    GROUP BY feature, bin, outcome
),
scores AS (
    SELECT feature, sum(together / n * ln(together * n / (in_bin * in_outcome))) AS score
    FROM joint GROUP BY feature
)
SELECT *, {_TOP_TEN_FLAG} FROM scores
"""
