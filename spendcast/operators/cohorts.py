"""Cohort analysis of new customers' spend, limited to customers with a complete lookahead window."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, min_by, struct, trunc

from spendcast.columns import FUTURE_VALUE
from spendcast.functions.numbers import exceeds_threshold, zero_if_missing
from spendcast.operators.distributions import MEDIAN, describe
from spendcast.operators.orders import ORDER_NUMBER, REGION
from spendcast.operators.timeline import get_first_purchase_days
from spendcast.operators.transactions import (
    DAY,
    SPEND,
    aggregate_customer_days,
    get_history_range,
    get_valid_purchases,
)
from spendcast.operators.windows import new_customer_day_range
from spendcast.settings import Settings
from spendcast.sources.scratch import checkpoint_dataframe


def _get_new_customers(
    customer_days: DataFrame, transactions: DataFrame, settings: Settings
) -> DataFrame:
    eligible_range = new_customer_day_range(
        get_history_range(transactions, settings),
        replace(settings, require_full_lookahead=True),
    )
    return get_first_purchase_days(customer_days, settings.days_lookahead).filter(
        eligible_range.holds(col(DAY))
    )


def _customer_count_aggregates(settings: Settings) -> list[Column]:
    is_returning = exceeds_threshold(col(FUTURE_VALUE), settings.return_threshold)
    return [
        count("*").alias("customers"),
        count_if(is_returning).alias("returning_customers"),
    ]


def monthly_cohorts(transactions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate new customers' first-day and future value by month of first purchase."""
    customers = checkpoint_dataframe(
        _get_new_customers(
            aggregate_customer_days(get_valid_purchases(transactions, settings)),
            transactions,
            settings,
        ).select(trunc(DAY, "month").alias("cohort_month"), SPEND, FUTURE_VALUE)
    )
    means = customers.groupBy("cohort_month").agg(
        *_customer_count_aggregates(settings),
        avg(zero_if_missing(col(SPEND))).alias("mean_first_day_value"),
        avg(FUTURE_VALUE).alias("mean_future_value"),
    )
    medians = describe(customers, ["cohort_month"], FUTURE_VALUE, MEDIAN)
    return means.join(
        medians.select("cohort_month", col("median").alias("median_future_value")),
        "cohort_month",
    )


def regional_cohorts(orders: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate new customers' first-order and future value by region of first order."""
    purchases = get_valid_purchases(orders, settings, [col(ORDER_NUMBER), col(REGION)])
    customer_days = aggregate_customer_days(
        purchases, min_by(struct(REGION, SPEND), ORDER_NUMBER).alias("first_order")
    )
    first_order = col("first_order")
    return (
        _get_new_customers(customer_days, orders, settings)
        .groupBy(first_order[REGION].alias(REGION))
        .agg(
            *_customer_count_aggregates(settings),
            avg(first_order[SPEND]).alias("mean_first_order_value"),
            avg(FUTURE_VALUE).alias("mean_future_value"),
        )
    )
