"""Test data builders. All customers, texts and injected faults are synthetic."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendcast.operators.frames import small_frame
from spendcast.settings import Settings
from tests.support import connect_duckdb

TEN_DAY_SETTINGS = Settings(days_lookback=10, days_lookahead=10)
LOG_SCHEMA = "customer_id string, date date, value double, promo boolean, channel string, signup date"

# Transactions before, exactly on and one day past the boundaries of a ten-day lookback and lookahead.
_BOUNDARY_ROWS = [
    ("A", "02-01", 10.0, True, "web"),
    ("A", "02-11", 20.0, False, "app"),
    ("A", "03-11", 5.0, False, "web"),
    ("B", "02-11", 30.0, True, "web"),
    ("B", "02-11", 30.0, False, "app"),
    ("B", "02-12", 4.0, False, "web"),
    ("B", "02-21", 6.0, True, "web"),
    ("B", "02-22", 100.0, False, "store"),
    ("C", "03-01", 8.0, None, None),
    ("C", "03-05", 1.0, False, "web"),
    ("D", "03-08", 50.0, True, "app"),
    ("D", "03-09", -20.0, False, "app"),
    ("D", "03-10", None, False, "web"),
]
_SIGNUPS = {"A": "02-01", "B": "02-11", "C": "03-01", "D": "03-08"}


def day(month_day: str) -> date:
    """Parse an ``MM-DD`` string as a date in 2024."""
    return date.fromisoformat(f"2024-{month_day}")


def make_boundary_log(spark: SparkSession) -> DataFrame:
    """Build a log of thirteen transactions for four customers that exercises window boundaries."""
    rows = [
        (customer_id, day(month_day), *rest, day(_SIGNUPS[customer_id]))
        for customer_id, month_day, *rest in _BOUNDARY_ROWS
    ]
    return small_frame(spark, rows, LOG_SCHEMA)


def make_linear_dataset(num_rows: int = 900, noise: float = 0.0) -> pd.DataFrame:
    """Build a training table with target ``5 + 3 * x1 - 2 * x2``; one segment occurs only in TEST."""
    rng = np.random.default_rng(7)
    x1, x2 = rng.uniform(-3, 3, (2, num_rows))
    split = np.array(["TRAIN", "TRAIN", "TRAIN", "TRAIN", "VALIDATE", "TEST"])[
        np.arange(num_rows) % 6
    ]
    segment = rng.choice(np.array(["north", "south", "west", None]), num_rows)
    target = 5 + 3 * x1 - 2 * x2 + noise * rng.normal(size=num_rows)
    return pd.DataFrame(
        {
            "customer_id": [f"c{i}" for i in range(num_rows)],
            "window_date": day("01-01"),
            "lookahead_start": day("01-02"),
            "lookahead_stop": day("12-31"),
            "future_value": target,
            "future_value_classification": (target > 1).astype("int64"),
            "predefined_split_column": split,
            "x1": x1,
            "x2": x2,
            "noise": np.where(
                rng.random(num_rows) < 0.1, np.nan, rng.normal(size=num_rows)
            ),
            "constant": 0.1,
            "segment": np.where((split == "TEST") & (x1 > 2), "abroad", segment),
        }
    )


def to_spark_df(spark: SparkSession, pandas_df: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to a Spark DataFrame, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pandas_df, preserve_index=False))


def _inject_faults_sql(column: str, *cases: tuple[int, str]) -> str:
    when_clauses = " ".join(
        f"WHEN n % {period} = 0 THEN {value}" for period, value in cases
    )
    return f"CASE {when_clauses} ELSE {column} END AS {column}"


_NAN = "CAST('NaN' AS DOUBLE)"
_INFINITY = "CAST('Infinity' AS DOUBLE)"
# Values injected into every nth row of each table: a hot key on a third of the rows, nulls and malformed text.
_FAULTS = {
    "transaction_log": [
        _inject_faults_sql("customer_id", (3, "77"), (29, "NULL")),
        _inject_faults_sql("tx_time", (31, "NULL")),
        _inject_faults_sql("value", (11, "NULL"), (13, "1"), (17, "0")),
        _inject_faults_sql(
            "channel", (19, "chr(160) || 'shop' || chr(12288)"), (23, "chr(10)")
        ),
        _inject_faults_sql("search_text", (37, "''"), (41, "chr(133) || chr(128512)")),
    ],
    "service_predictions": [
        _inject_faults_sql("customer_id", (3, "77")),
        _inject_faults_sql(
            "predicted_future_value",
            (7, f"{{'value': {_NAN}}}"),
            (11, f"{{'value': {_INFINITY}}}"),
        ),
    ],
    "web_events": [
        _inject_faults_sql("event_value_in_usd", (7, _NAN)),
        _inject_faults_sql(
            "event_date", (11, "'2025011'"), (13, "event_date || chr(10)")
        ),
        _inject_faults_sql("event_params", (5, "list_concat([NULL], event_params)")),
    ],
    "retail_orders": [
        _inject_faults_sql("customer_id", (3, "'hot'"), (29, "NULL")),
        _inject_faults_sql("order_date", (17, "'2024-3-4'"), (19, "order_date || ' '")),
        _inject_faults_sql(
            "shipping_address_dept", (7, "'.5'"), (11, "'0.0'"), (13, "'FR75.1'")
        ),
        _inject_faults_sql("cat1", (5, _NAN), (23, "-CAST(0 AS DOUBLE)")),
    ],
    "order_csv_lines": [
        _inject_faults_sql(
            "line_text",
            (7, "line_text || ','"),
            (11, "' '"),
            (13, "repeat(',', 14)"),
            (19, "repeat(',', 14) || '12f'"),
            (23, "',,99999999999999999999' || repeat(',', 12)"),
            (29, "',,+7' || repeat(',', 12) || '-.5e1'"),
            (17, """'#1,"",1,2,,"a""b"," \\,",,,,,,,,'"""),
        )
    ],
    "department_regions": [_inject_faults_sql("code", (7, "NULL"))],
    "training_windows": [
        _inject_faults_sql("sum_value", (7, _NAN), (11, "NULL")),
        _inject_faults_sql("avg_promo", (1, "NULL")),
        _inject_faults_sql(
            "unique_list_region",
            (3, "NULL"),
            (13, "''"),
            (17, "chr(65367)"),
            (19, "chr(128241)"),
        ),
        _inject_faults_sql("predefined_split_column", (23, "'VALIDATE'"), (29, "NULL")),
    ],
    "scoring_windows": [_inject_faults_sql("sum_value", (7, _NAN), (11, "NULL"))],
    "holdout_scores": [
        _inject_faults_sql("model_id", (600, "'one-row'")),
        _inject_faults_sql(
            "predicted_value",
            (3, "0"),
            (5, "-CAST(0 AS DOUBLE)"),
            (7, _NAN),
            (11, _INFINITY),
        ),
        _inject_faults_sql("future_value", (13, _NAN)),
        _inject_faults_sql(
            "return_probability",
            (4, "0.5"),
            (17, _NAN),
            (19, "1.5"),
            (23, "1"),
            (29, "0"),
        ),
    ],
    "orders": [
        _inject_faults_sql("o_custkey", (3, "77"), (29, "NULL")),
        _inject_faults_sql("o_totalprice", (7, _NAN), (11, "NULL")),
        _inject_faults_sql("o_orderdate", (31, "NULL")),
    ],
}
_TABLES_ALLOWING_DUPLICATES = (
    "transaction_log",
    "service_predictions",
    "web_events",
    "retail_orders",
)


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the standard tables with injected faults, heavily duplicating one row where duplicates are allowed."""
    with connect_duckdb(source_dir) as connection:
        for table, faults in _FAULTS.items():
            index_column = "order_number" if table == "retail_orders" else "place"
            faulty_rows_sql = f"""
                SELECT * REPLACE ({", ".join(faults)})
                FROM (SELECT *, row_number() OVER () AS place, {index_column} AS n FROM {table})
            """
            copy_count_sql = (
                "CASE place WHEN 100 THEN 500 ELSE 1 END"
                if table in _TABLES_ALLOWING_DUPLICATES
                else "1"
            )
            connection.execute(f"""
                COPY (
                    SELECT * EXCLUDE (place, n, turn)
                    FROM (SELECT *, unnest(range({copy_count_sql})) AS turn FROM ({faulty_rows_sql}))
                ) TO '{output_dir}/{table}.parquet'
                """)
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as the standard tables."""
    with connect_duckdb(source_dir) as connection:
        for table in _FAULTS:
            connection.execute(
                f"COPY (FROM {table} LIMIT 0) TO '{output_dir}/{table}.parquet'"
            )
    return str(output_dir)
