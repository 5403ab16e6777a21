"""File sources and sinks for streaming queries.

None of these streams use a watermark, because late transactions must always be counted. Each query
stores its checkpoint in the warehouse and each sink is idempotent, so a restarted stream neither
loses nor duplicates rows.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spendcast.session import overriding, preferring
from spendcast.sources import files
from spendcast.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000
# Rows stored as aggregation keys take nearly 100 times as much space as they do in Parquet.
FILE_BYTES_PER_STATE_STORE = 4 << 20
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@contextmanager
def state_sized_for(spark: SparkSession, path: str) -> Iterator[None]:
    """Scale the state partitions of streams started in this context to the input size at ``path``.

    Adaptive execution never resizes a stream's partitions, and the checkpoint fixes the initial count.
    The minimum is the session's shuffle partition count or, if that is unset, its default parallelism.
    """
    min_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    num_partitions = max(
        min_partitions,
        math.ceil(files.get_size_bytes(spark, path) / FILE_BYTES_PER_STATE_STORE),
    )
    memory_config = {"spark.sql.files.maxPartitionBytes": "16m"}
    if num_partitions > min_partitions:
        # Otherwise each state store retains its write buffer after its task finishes.
        memory_config["spark.sql.streaming.stateStore.unloadOnCommit"] = "true"
    with overriding(spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions)), preferring(
        spark, memory_config
    ):
        yield


def _build_stream_writer(
    df: DataFrame, warehouse: Warehouse, table: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval`` (e.g. ``"5 minutes"``), or stops once caught up if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = warehouse.file_path("streams", table)
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def append_to_table(
    df: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to a table. This stream must be the table's only writer."""
    writer = _build_stream_writer(df, warehouse, table, interval)
    # Use an external table so that a session without it in its catalog can resume the stream.
    return writer.toTable(
        warehouse.identifier(table), format="parquet", path=warehouse.folder(table)
    )


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``process_batch``, which must be idempotent.

    Projections in ``process_batch`` are not pushed down to the scan, so prune ``df`` to the required columns.
    """
    return (
        _build_stream_writer(df, warehouse, table, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
