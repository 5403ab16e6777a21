"""Run vectorised Python functions over a DataFrame in Arrow batches of bounded size."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendcast.llm.arrays import batch_slices
from spendcast.sources import files
from spendcast.sources.scratch import ensure_checkpoint_dir, unique_name

# Keep batches small: intermediate arrays use tens of times as much memory as the input batch.
BATCH_BYTES = 1 << 20
_CELLS_PER_CHUNK = 4096
_CHUNK_SCHEMA = "start long, cells binary"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including executors added later."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("spendcast"), "spendcast"
        ):
            archive.writestr(name, source)
    path = files.qualify_path(
        spark, f"{ensure_checkpoint_dir(spark)}/{unique_name('spendcast')}.zip"
    )
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def iter_batches[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, batch_bytes: int = BATCH_BYTES
) -> Iterator[Rows]:
    """Split ``rows`` into batches of about ``batch_bytes``. An oversized row gets its own batch."""
    columns = rows.columns if isinstance(rows, pa.RecordBatch) else [rows]
    return (
        rows[batch_slice]
        for batch_slice in batch_slices(
            sum(map(_estimate_row_bytes, columns)), batch_bytes
        )
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch as columns in ``schema`` order."""
    ship_library(df.sparkSession)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def cast_column(column: Iterable, field: pa.Field) -> pa.Array:
        return (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            sub_batch
            for batch in batches
            for sub_batch in iter_batches(batch, batch_bytes)
        ):
            yield pa.record_batch(
                [
                    cast_column(*pair)
                    for pair in zip(columns, arrow_schema, strict=True)
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch of ``df``. It must return columns in ``schema`` order."""
    return map_partitions(
        df, lambda partition: map(func, partition), schema, batch_bytes
    )


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``func`` to every batch and return the element-wise sum of the resulting arrays.

    Each task computes a partial sum. These are split into chunks, shuffled and merged on the
    executors, so the driver collects only the final array regardless of the number of tasks.
    """
    size = math.prod(shape)

    def sum_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        partial_sum = np.ravel(sum(map(func, partition), np.zeros(shape)))
        for start in range(0, size if partial_sum.any() else 0, _CELLS_PER_CHUNK):
            yield [start], [partial_sum[start : start + _CELLS_PER_CHUNK].tobytes()]

    def merge_chunks(partition: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        chunk_sums: dict[int, np.ndarray] = {}
        for chunk in (chunk for batch in partition for chunk in batch.to_pylist()):
            chunk_sums[chunk["start"]] = chunk_sums.get(
                chunk["start"], 0
            ) + np.frombuffer(chunk["cells"])
        yield list(chunk_sums), [
            chunk_sum.tobytes() for chunk_sum in chunk_sums.values()
        ]

    chunks_df = map_partitions(df, sum_partition, _CHUNK_SCHEMA).repartition("start")
    total = np.zeros(size)
    for start, chunk_bytes in map_partitions(
        chunks_df, merge_chunks, _CHUNK_SCHEMA
    ).collect():
        total[start : start + _CELLS_PER_CHUNK] = np.frombuffer(chunk_bytes)
    return total.reshape(shape)
