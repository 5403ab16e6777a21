"""Tests for row numbers, running totals and joins on groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, desc, spark_partition_id, when
from spendcast.operators.joins import broadcast_if_small, salted_join
from spendcast.operators.ranking import with_row_number, with_running_totals
from tests.samples import to_spark_df
from tests.support import assert_rows, to_pandas

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(scope="module")
def numbers():
    """Return skewed data with large, small, null and single-row groups; about a third of the values are 0."""
    rng = np.random.default_rng(1)
    groups = rng.choice(np.array(["large", "large", "large", "small", None]), 500)
    groups[0] = "single"
    values = np.where(rng.random(500) < 1 / 3, 0.0, rng.normal(size=500).round(1) + 0.0)
    return pd.DataFrame({"group": groups, "id": np.arange(500), "value": values})


def test_row_numbers_match_pandas_sort(spark, numbers):
    ranked_df = with_row_number(
        to_spark_df(spark, numbers), ["group"], [desc("value"), "id"]
    )
    groups = numbers.sort_values(["value", "id"], ascending=[False, True]).groupby(
        "group", dropna=False
    )
    expected = [
        (row_id, row_number, len(group_pdf))
        for _, group_pdf in groups
        for row_number, row_id in enumerate(group_pdf.id, start=1)
    ]
    assert_rows(ranked_df.select("id", "position", "group_size"), expected)
    assert (
        ranked_df.where("group = 'large'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 2
    )


def test_running_totals_match_pandas_cumsum(spark, numbers):
    totals_df = with_running_totals(
        to_spark_df(spark, numbers), ["group"], ["id"], ["value"]
    )
    grouped_values = numbers.groupby("group", dropna=False).value
    expected = zip(numbers.id, grouped_values.cumsum(), grouped_values.transform("sum"))
    assert_rows(totals_df.select("id", "running_value", "total_value"), expected)


def test_salted_join_distributes_hot_key_and_preserves_all_rows(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    lookup_df = skewed_df.groupBy("key").count().withColumn("double", col("key") * 2)
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "count", rows_per_task=100)
    result_pdf = to_pandas(joined_df.withColumn("task", spark_partition_id()))
    assert sorted(result_pdf.id) == list(range(9000))
    assert (result_pdf.double == result_pdf.key * 2).all()
    assert result_pdf.task.value_counts().max() < 2500


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_hint_is_applied_only_within_row_limit(spark, limit, is_broadcast):
    lookup_df = spark.range(10)
    result_df = broadcast_if_small(lookup_df, limit)
    assert (result_df is not lookup_df) == is_broadcast
    assert result_df.count() == 10


def test_row_numbers_are_correct_after_task_retries(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    def inject_task_failures(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    ranked_df = with_row_number(
        inject_task_failures(spark.range(0, 5000, 1, 2)), [], [desc("id")]
    )
    expected = [(row_id, 5000 - row_id, 5000) for row_id in range(5000)]
    assert_rows(
        inject_task_failures(ranked_df.select("id", "position", "group_size")), expected
    )
