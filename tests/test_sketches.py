"""Tests for sketch accuracy on large and sparse inputs."""

import pytest
from pyspark.sql.functions import col, date_add, exp, lit, rand, randn, when

from spendcast.operators import sketches
from spendcast.operators.scores import ScoreColumns
from spendcast.settings import Settings
from tests.samples import day
from tests.support import assert_rows, to_pandas


@pytest.mark.parametrize(
    ("lookback", "expected"),
    [(2, [2, 2, 2, 1, 0, 0, 0, 0, 1]), (0, [2, 1, 0, 0, 0, 0, 0, 0, 1])],
)
def test_days_without_active_customers_have_zero_count(frame, lookback, expected):
    visits = [
        ("", "01-01"),
        ("b", "01-01"),
        ("b", "01-02"),
        (None, "01-06"),
        ("b", "01-09"),
    ]
    transactions_df = frame(
        [(customer_id, day(month_day), 1.0) for customer_id, month_day in visits],
        "customer_id string, date date, value double",
    )
    active_df = sketches.approx_active_customers(
        transactions_df, Settings(days_lookback=lookback)
    )
    assert_rows(
        active_df,
        [
            (day(f"01-0{day_of_month}"), count)
            for day_of_month, count in enumerate(expected, start=1)
        ],
    )


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(300_000).select(
        when(col("id") < 100_000, -1).otherwise(col("id")).alias("customer_id"),
        date_add(lit(day("01-01")), (col("id") % 4).cast("int")).alias("date"),
        col("id").alias("value"),
    )
    active_pdf = to_pandas(
        sketches.approx_active_customers(
            transactions_df, Settings(days_lookback=1)
        ).sort("window_date")
    )
    assert list(active_pdf.active_customers) == pytest.approx(
        [50_000, 100_000, 100_000, 100_000], rel=0.03
    )
    hot_key_row = sketches.approx_distinct_feature(
        transactions_df.where("customer_id = -1"), Settings(), "value"
    ).first()
    assert hot_key_row.n_distinct_value == pytest.approx(100_000, rel=0.03)


def test_approx_ranking_metrics_are_accurate_on_zero_inflated_heavy_tailed_values(
    spark,
):
    scores_df = spark.range(200_000).select(
        lit("m").alias("model_id"), randn(1).alias("p")
    )
    spend = when(rand(2) < 0.05, exp(col("p") + 2 * randn(3))).otherwise(0.0)
    scores_df = scores_df.withColumn("y", spend)
    metrics = sketches.approx_ranking_metrics(
        scores_df, ScoreColumns("y", "p", key=())
    ).first()
    scores_pdf = to_pandas(scores_df)
    y_rank = scores_pdf.y.rank()
    p_rank = scores_pdf.p.rank()
    assert metrics.spearman_correlation == pytest.approx(y_rank.corr(p_rank), abs=0.003)
    assert metrics.gini_normalized == pytest.approx(
        scores_pdf.y.cov(p_rank) / scores_pdf.y.cov(y_rank), abs=0.003
    )
