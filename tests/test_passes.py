"""Tests for how often jobs scan their input and recompute steps. All transaction logs here are synthetic."""

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest

from spendcast.columns import SPLIT, TRAIN
from spendcast.models.named import ModelChoice
from spendcast.operators import feature_tables
from spendcast.operators.training_rows import filter_by_splits
from spendcast.plans.features import write_feature_table
from tests.samples import TEN_DAY_SETTINGS, to_spark_df, make_linear_dataset
from tests.support import assert_rows, assert_same_rows

SCHEMA = "customer_id string, date date, value double, receipt string"
# These 60 days span the Unix epoch, so they cover both negative and positive day numbers.
DAYS = [date(1969, 12, 1) + timedelta(days=offset) for offset in range(60)]
EDGE_CASE_ROWS = [
    (None, DAYS[20], 1.0, "no customer"),
    ("rare", None, 1.0, "no day"),
    *[("rare", DAYS[21], None, "twice")] * 2,
    ("rare", DAYS[30], 2.0, ""),
    ("rare", DAYS[31], 2.0, "twice"),
    ("silent", DAYS[25], 3.0, None),
]
ROWS = [
    *((f"c{i % 7}", DAYS[i % 60], float(i), f"r{i % 97}") for i in range(1200)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture
def watched(spark):
    """Return a function that wraps a DataFrame and returns it with an accumulator counting the rows read."""

    def track_reads(df):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return track_reads


def test_high_cardinality_text_scans_windows_twice_and_computes_intervals_once(
    frame, warehouse, capsys
):
    table = feature_tables.rolling_training_table(
        warehouse.replace("log", frame(ROWS, SCHEMA)), TEN_DAY_SETTINGS
    )
    table.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Scan ExistingRDD"), plan.count("Window [lead(")) == (2, 1)
    table.collect()
    table.explain()
    final_plan = re.split(
        r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
    )[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("lookback", "rows_per_salt"), [(0, 1000), (10, 1000), (10, 4)]
)
def test_high_cardinality_text_features_match_brute_force_on_edge_cases(
    frame, monkeypatch, lookback, rows_per_salt
):
    monkeypatch.setattr(feature_tables, "ROWS_PER_SALT", rows_per_salt)
    expected = []
    for customer in {row[0] for row in ROWS} - {None}:
        customer_rows = [
            (tx_date, receipt)
            for customer_id, tx_date, _, receipt in ROWS
            if customer_id == customer and tx_date
        ]
        for window_date in DAYS[lookback:-10]:
            if window_receipts := {
                receipt
                for tx_date, receipt in customer_rows
                if 0 <= (window_date - tx_date).days <= lookback
            }:
                receipts = sorted(window_receipts - {None})
                expected.append(
                    (
                        customer,
                        window_date,
                        len(receipts),
                        " ".join(receipts).strip() if receipts else None,
                    )
                )
    table = feature_tables.rolling_training_table(
        frame(ROWS, SCHEMA), replace(TEN_DAY_SETTINGS, days_lookback=lookback)
    )
    assert_rows(
        table.select(
            "customer_id", "window_date", "n_distinct_receipt", "unique_list_receipt"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_partitioning_by_split_preserves_rows_and_enables_partition_pruning(
    frame, warehouse, capsys, rows
):
    log = frame(rows, SCHEMA).drop("receipt")
    expected = feature_tables.rolling_training_table(log, TEN_DAY_SETTINGS)
    table = write_feature_table(
        log, TEN_DAY_SETTINGS, warehouse, "train_rolling", by_split=True
    )
    assert_same_rows(table.select(*expected.columns), expected)
    filter_by_splits(table, TRAIN).explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*{SPLIT}\S* = {TRAIN}", capsys.readouterr().out
    )


def test_named_linear_model_scans_input_twice_and_rejects_empty_table(spark, watched):
    dataset = make_linear_dataset().drop(columns="segment")
    train_df, rows_read = watched(to_spark_df(spark, dataset).repartition(4))
    ModelChoice("linear").fit(train_df)
    assert rows_read.value < 2.5 * len(dataset)
    with pytest.raises(ValueError, match="no training rows"):
        ModelChoice("linear").fit(filter_by_splits(train_df, "no such split"))
