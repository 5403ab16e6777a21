"""Join helpers that handle data skew."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from spendcast.functions.names import named, quoted

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 100_000
# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
FILTER_BUCKETS = 1 << 22


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize ``lookup`` and mark it for broadcast if it is within the row and byte limits.

    A larger lookup is returned unchanged, for a shuffle join in which AQE splits skewed partitions.
    """
    head = lookup.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return lookup
    return broadcast(lookup.sparkSession.createDataFrame(head, lookup.schema))


def prefilter_by_key_hash(
    rows: DataFrame, target_keys: DataFrame, key: str
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``target_keys``, without shuffling ``rows``.

    Only the target keys' hash buckets are broadcast, which bounds the broadcast size. False positives
    are possible, so an exact join must follow, ideally after aggregating the remaining rows.
    """
    bucket = pmod(xxhash64(key), lit(FILTER_BUCKETS))
    cast_keys = target_keys.select(
        named(key).try_cast(rows.schema[key].dataType).alias(key)
    )
    buckets = cast_keys.select(bucket.alias("_bucket")).distinct()
    return rows.join(broadcast(buckets), bucket == col("_bucket"), "left_semi")


def null_safe_join_on_groups(
    rows: DataFrame, lookup: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to ``lookup`` on ``group_columns`` using null-safe equality."""
    if not group_columns:
        raise ValueError("Name at least one column to group by")
    aliases = {
        name: f"_group_{position}" for position, name in enumerate(group_columns)
    }
    join_condition = reduce(
        and_, (named(name).eqNullSafe(col(alias)) for name, alias in aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join ``rows`` to a lookup of any size, salting each hot key across as many tasks as it needs.

    The lookup's ``count_column`` holds the number of ``rows`` per key. Only lookup rows for hot keys
    are replicated, and only the bounded list of those keys is broadcast. The salt hashes a row's values
    and partition ID, so duplicate rows are also distributed and task retries produce the same salts.
    """
    num_salts = ceil(col(count_column) / rows_per_task)
    hot_keys = (
        lookup.filter(col(count_column) > rows_per_task)
        .select(*keys, num_salts.alias("_pieces"))
        .orderBy(desc("_pieces"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    row_hash = xxhash64(spark_partition_id(), *map(quoted, rows.columns))
    salt = pmod(row_hash, coalesce("_pieces", lit(1)))
    salted_rows = rows.join(broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*keys, "_salt"]).drop(
        "_pieces", "_salt", count_column
    )
