"""Tests for query plan scalability: scan pruning, shuffle counts and skew handling."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, date_add, lit, spark_partition_id

from spendcast.operators import feature_tables
from spendcast.operators.frames import repartition_by_keys
from spendcast.operators.timeline import build_constant_spans
from spendcast.operators.transactions import (
    aggregate_customer_days,
    get_history_range,
    get_valid_purchases,
)
from spendcast.queries.features import sample_monthly_windows
from spendcast.queries.inputs import LEAD_SETTINGS, SHOP_SETTINGS
from spendcast.sources.datasets import read_table
from tests.samples import TEN_DAY_SETTINGS, day
from tests.support import assert_same_rows


@pytest.fixture
def table(spark, folders):
    return lambda name: read_table(spark, folders["small"], name)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_plan_nodes(plan, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("kind", "shuffles"), [("train_rolling", 2), ("score_latest", 1)]
)
def test_feature_table_scans_once_and_aggregates_before_shuffle(
    table, plan_of, kind, shuffles
):
    plan = plan_of(
        feature_tables.feature_table(table("transaction_log"), SHOP_SETTINGS, kind)
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    assert (
        plan.index("partial_")
        < re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE).start()
    )
    assert "search_text" not in plan and "Join" not in plan


@pytest.mark.parametrize("kind", ["train_first_purchase", "score_first_purchase"])
def test_first_purchase_features_are_aggregated_after_joining_first_purchase_dates(
    table, plan_of, kind
):
    plan = plan_of(
        feature_tables.feature_table(table("transaction_log"), SHOP_SETTINGS, kind)
    )
    assert (
        plan.index("collect_set")
        > re.search(r"^\(\d+\) \w+Join", plan, re.MULTILINE).start()
    )
    assert ["channel" in schema for schema in re.findall("ReadSchema: .*", plan)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("kind", ["train_rolling", "score_latest"])
def test_triggered_tables_filter_customers_before_aggregation(
    table, plan_of, configure, kind
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(
        feature_tables.feature_table(table("transaction_log"), LEAD_SETTINGS, kind)
    )
    assert re.search(
        r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE
    ).start() < plan.index("partial_sum")


def test_distinct_count_avoids_collect_when_no_list_is_requested(table, plan_of):
    transactions_df = table("transaction_log")
    count_only_df = feature_tables.latest_scoring_table(
        transactions_df, replace(SHOP_SETTINGS, text_transforms=("n_distinct",))
    )
    assert "collect_" not in plan_of(count_only_df)
    assert_same_rows(
        count_only_df,
        feature_tables.latest_scoring_table(transactions_df, SHOP_SETTINGS).drop(
            "unique_list_channel"
        ),
    )


def test_rolling_median_does_not_explode_rows_per_window(spark, plan_of):
    transactions_df = spark.range(600).select(
        (col("id") % 7).alias("customer_id"),
        date_add(lit(day("01-01")), (col("id") % 60).cast("int")).alias("date"),
        col("id").alias("value"),
    )
    median_plan, sum_plan = (
        plan_of(
            feature_tables.rolling_training_table(
                transactions_df,
                replace(TEN_DAY_SETTINGS, numeric_transforms=(transform,)),
            )
        )
        for transform in ("median", "sum")
    )
    assert count_plan_nodes(median_plan, "Generate") == count_plan_nodes(
        sum_plan, "Generate"
    )
    assert (
        count_plan_nodes(median_plan, r"\w+Join") == 1
        and "percentile" not in median_plan
    )


def test_window_bounds_are_pushed_down_to_scan(table, plan_of):
    plan = plan_of(
        feature_tables.latest_scoring_table(table("transaction_log"), LEAD_SETTINGS)
    )
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(tx_time" in pushed_filters
        and "GreaterThanOrEqual(lead_date" in pushed_filters
    )


def test_hot_key_timeline_size_is_bounded_by_date_range(spark):
    transactions_df = spark.range(300_000).select(
        lit("hot").alias("customer_id"),
        date_add(lit(day("01-01")), (col("id") % 30).cast("int")).alias("date"),
        lit(1).alias("value"),
    )
    date_range = get_history_range(transactions_df, TEN_DAY_SETTINGS).trimmed(10, 10)
    spans_df = build_constant_spans(
        aggregate_customer_days(get_valid_purchases(transactions_df, TEN_DAY_SETTINGS)),
        date_range,
        TEN_DAY_SETTINGS,
    )
    assert [row.future_value for row in spans_df.collect()] == [100_000] * 10


@pytest.mark.usefixtures("many_slices")
def test_hot_key_list_features_are_built_across_partitions(spark, plan_of):
    transactions_df = spark.range(9000).select(
        lit("hot").alias("customer_id"),
        date_add(lit(day("01-01")), (col("id") % 60).cast("int")).alias("date"),
        lit(1).alias("value"),
        col("id").cast("string").alias("receipt"),
    )
    features_df = feature_tables.rolling_training_table(
        transactions_df, TEN_DAY_SETTINGS
    )
    rows = features_df.select(
        "n_distinct_receipt", spark_partition_id().alias("task")
    ).collect()
    assert [row.n_distinct_receipt for row in rows] == [11 * 150] * 40
    assert len({row.task for row in rows}) > 4
    assert not re.search(r"collect_\w+\(.*windowspec", plan_of(features_df))
    count_only_df = feature_tables.rolling_training_table(
        transactions_df, replace(TEN_DAY_SETTINGS, text_transforms=("n_distinct",))
    )
    assert not re.search(r"collect_\w+\(_input", plan_of(count_only_df))


def test_repartition_uses_shuffle_partitions_or_falls_back_to_default_parallelism(
    spark, configure, plan_of
):
    configure("spark.sql.shuffle.partitions", "5000")
    assert re.search(
        r"hashpartitioning\(\S+, 5000\)",
        plan_of(repartition_by_keys(spark.range(10), "id")),
    )
    spark.conf.unset("spark.sql.shuffle.partitions")
    default_parallelism = spark.sparkContext.defaultParallelism
    assert re.search(
        rf"hashpartitioning\(\S+, {default_parallelism}\)",
        plan_of(repartition_by_keys(spark.range(10), "id")),
    )


@pytest.mark.parametrize(
    "build", [feature_tables.rolling_training_table, feature_tables.label_table]
)
def test_timeline_partition_count_scales_with_input_size(
    table, plan_of, monkeypatch, build
):
    transactions_df = table("transaction_log")
    monkeypatch.setattr(
        "spendcast.operators.frames.SPREAD_ROWS_PER_TASK",
        transactions_df.count() / 36.5,
    )
    assert re.search(
        r"hashpartitioning\(_customer\S+, 37\)",
        plan_of(build(transactions_df, SHOP_SETTINGS)),
    )


def test_all_shuffles_use_scaled_partition_count_for_large_input(
    spark, folders, table, plan_of, monkeypatch
):
    expected_df = sample_monthly_windows(spark, folders["small"])
    monkeypatch.setattr(
        "spendcast.operators.frames.SPREAD_ROWS_PER_TASK",
        table("transaction_log").count() / 36.5,
    )
    monkeypatch.setattr(feature_tables, "outgrows_cores", lambda *_: True)
    actual_df = sample_monthly_windows(spark, folders["small"])
    assert re.findall(r"hashpartitioning\([^)]+, (\d+)\)", plan_of(actual_df)) == [
        "37",
        "37",
    ]
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize(
    "build", [feature_tables.rolling_training_table, feature_tables.label_table]
)
def test_partial_daily_aggregation_produces_same_windows(spark, monkeypatch, build):
    transactions_df = spark.range(0, 600, 1, 5).selectExpr(
        "nullif(id % 4, 3) AS customer_id",
        "date_add(DATE '2024-01-01', int(nullif(id % 31, 7))) AS tx_time",
        "CAST(nullif(id % 13, 0) / 4 AS decimal(12, 2)) AS value",
        "string(nullif(id % 7, 0)) AS channel",
    )
    settings = replace(
        SHOP_SETTINGS,
        days_lookback=5,
        days_lookahead=5,
        numeric_transforms=("avg", "max", "sum", "stddev"),
    )
    expected_df = build(transactions_df.union(transactions_df), settings)
    monkeypatch.setattr(feature_tables, "outgrows_cores", lambda *_: True)
    assert expected_df.count()
    assert_same_rows(
        build(transactions_df.union(transactions_df), settings), expected_df
    )


def test_monthly_window_sampling_reuses_customer_partitioning(
    spark, folders, table, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "spendcast.operators.frames.SPREAD_ROWS_PER_TASK",
        table("transaction_log").count() / 36.5,
    )
    plan = plan_of(sample_monthly_windows(spark, folders["small"]))
    assert re.findall(r"hashpartitioning\(_customer\S+, (\d+)\)", plan) == ["37"]
