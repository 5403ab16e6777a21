"""Helpers that compare DataFrames with expected rows and with DuckDB's results."""

import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendcast.operators.frames import small_frame


def get_data_dir(name: str) -> str:
    """One of the folders of standard tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """The result of a DuckDB statement over the folder's tables."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sorted by the exact columns first, so that rounding noise cannot reorder the rows."""
    keys = {}
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        column = table[field.name]
        keys[field.name] = (
            pc.round(column, 6) if pa.types.is_floating(field.type) else column
        )
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_tables_match(
    found: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """The same columns, types and rows in any order, with doubles equal to within ``tolerance``."""
    assert found.column_names == expected.column_names
    assert found.schema.types == expected.schema.types
    assert found.num_rows == expected.num_rows
    found = _sort_table(found)
    expected = _sort_table(expected)
    for name in found.column_names:
        left, right = found[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{name} differs: {[(a, b) for a, b in pairs if a != b][:5]}"
            )


def assert_matches_sql(rows: DataFrame, data_dir: str, statement: str) -> None:
    """``rows`` are what the statement returns over the folder's tables."""
    assert_tables_match(rows.toArrow(), run_sql(data_dir, statement))


def assert_same_rows(found: DataFrame, expected: DataFrame) -> None:
    """Two frames hold the same rows."""
    assert_tables_match(found.toArrow(), expected.toArrow())


def assert_rows(
    found: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """A frame holds exactly the given rows."""
    wanted = small_frame(found.sparkSession, expected, found.schema.toNullable())
    assert_tables_match(found.toArrow(), wanted.toArrow(), tolerance)


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    """The chance that a random positive outscores a random negative, from the rank sum."""
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def rmse(errors: pd.Series | np.ndarray) -> float:
    """The root of the mean square."""
    return float(np.sqrt(np.mean(np.square(errors))))


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    """A small result as a pandas frame."""
    return rows.toArrow().to_pandas()
