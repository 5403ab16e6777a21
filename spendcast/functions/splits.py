"""Deterministic train, validation and test splits based on a hash of the customer id.

MD5 is used because every database and language has it, so other systems can reproduce the splits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import conv, lit, md5, substring, trunc, when

from spendcast.columns import TEST, TRAIN, VALIDATE

# Buckets 0-15 are the first holdout set and 16-30 the second; the rest are used for training.
NUM_BUCKETS = 100
FIRST_HOLDOUT_END = 15
SECOND_HOLDOUT_END = 30


def hash_bucket(customer_id: Column) -> Column:
    """Return the first eight hex digits of the MD5 of the id as a string, modulo 100."""
    hash_prefix = substring(md5(customer_id.cast("string")), 1, 8)
    return conv(hash_prefix, 16, 10).cast("long") % NUM_BUCKETS


def split_by_customer(customer_id: Column) -> Column:
    """Assign about 16% TEST, 15% VALIDATE and 69% TRAIN, keeping each customer's windows in one split."""
    bucket = hash_bucket(customer_id)
    return (
        when(bucket <= FIRST_HOLDOUT_END, TEST)
        .when(bucket <= SECOND_HOLDOUT_END, VALIDATE)
        .otherwise(TRAIN)
    )


def split_by_holdout_month(
    customer_id: Column, window_date: Column, month: str
) -> Column:
    """Assign windows in ``month`` (yyyy-MM) to TEST; split the rest by customer, about 16% to VALIDATE."""
    return (
        when(trunc(window_date, "month") == lit(f"{month}-01").cast("date"), TEST)
        .when(hash_bucket(customer_id) <= FIRST_HOLDOUT_END, VALIDATE)
        .otherwise(TRAIN)
    )
