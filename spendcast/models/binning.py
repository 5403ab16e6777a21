"""Bin training rows and pack them into array blocks, using one byte per feature value."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spendcast.models.draws import sample_positions
from spendcast.operators.frames import small_frame
from spendcast.sources.scratch import checkpoint_dataframe

# As in MLlib, bin edges are computed from a sample of about this size, then applied to every row.
EDGE_SAMPLE_ROWS = 10_000
_BATCHES_PER_BLOCK = 4
# monotonically_increasing_id() stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33


def _compute_feature_edges(
    sample: np.ndarray, expected_size: float, bin_count: int
) -> np.ndarray:
    """Return the midpoints that split ``sample`` into equal-frequency bins.

    Any shortfall from ``expected_size`` is counted as zeros.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 100 * np.finfo(
        float
    ).eps * counts.sum():
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bin_count:
        return midpoints
    edges = []
    target_count = expected_size / bin_count
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / bin_count
    return np.array(edges)


def compute_bin_edges(
    df: DataFrame, features_col: str, bin_count: int, seed: int
) -> list[np.ndarray]:
    """Return the candidate split thresholds for each feature."""
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect())
    row_count = sum(partition_sizes.values())
    fraction = min(1.0, EDGE_SAMPLE_ROWS / row_count)
    if fraction < 1:
        positions = sample_positions(
            seed,
            fraction,
            [
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes) + 1)
            ],
        )
        row_ids = [
            [(partition << _POSITION_BITS) + position]
            for partition, position in positions
        ]
        sampled_ids_df = broadcast(small_frame(df.sparkSession, row_ids, "_row bigint"))
        df = df.withColumn("_row", monotonically_increasing_id()).join(
            sampled_ids_df, "_row", "left_semi"
        )
    sample = df.select(vector_to_array(features_col)).toArrow()[0].combine_chunks()
    feature_matrix = sample.flatten().to_numpy().reshape(len(sample), -1)
    return [
        _compute_feature_edges(column, fraction * row_count, min(bin_count, row_count))
        for column in feature_matrix.T
    ]


@dataclass(frozen=True)
class BinnedRows:
    """Per-feature bin ``edges`` and a DataFrame of ``blocks`` that preserves the input partitioning and row order."""

    edges: list[np.ndarray]
    blocks: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, features_col: str, label_col: str, bin_count: int, seed: int
    ) -> Self:
        """Bin every row of ``df``, which must have deterministic partitioning and row order."""
        edges = compute_bin_edges(df, features_col, bin_count, seed)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in batched(filter(len, batches), _BATCHES_PER_BLOCK):
                features, labels = pa.concat_batches(group).columns
                feature_matrix = features.flatten().to_numpy().reshape(-1, len(edges))
                bins = np.array(
                    [
                        np.searchsorted(feature_edges, column)
                        for feature_edges, column in zip(edges, feature_matrix.T)
                    ],
                    np.uint8,
                )
                block = {
                    "bins": bins.tobytes(),
                    "labels": labels.to_numpy().tobytes(),
                    "size": len(labels),
                }
                yield pa.RecordBatch.from_pylist([block])

        arrays_df = df.select(vector_to_array(features_col).alias("numbers"), label_col)
        return cls(
            edges,
            checkpoint_dataframe(
                arrays_df.mapInArrow(
                    pack_blocks, "bins binary, labels binary, size bigint"
                )
            ),
        )

    def arrays(self, flags: list[Column]) -> RDD:
        """Return an RDD with one tuple per block: feature bins, labels and bit-packed ``flags`` evaluated per row."""
        n_features, n_flags = len(self.edges), len(flags)

        def pack_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = None
            for batch in batches:
                buffer = pa.concat_batches([buffer, batch]) if buffer else batch
                while (last_row := buffer["bins"].is_valid().index(True).as_py()) >= 0:
                    (bins, labels, *masks), buffer = (
                        buffer[: last_row + 1].columns,
                        buffer[last_row + 1 :],
                    )
                    bits = b"".join(
                        np.packbits(mask.to_numpy(zero_copy_only=False)).tobytes()
                        for mask in masks
                    )
                    yield pa.record_batch(
                        {
                            "bins": bins[last_row:],
                            "labels": labels[last_row:],
                            "bits": [bits],
                        }
                    )

        def decode_block(block: tuple[bytes, bytes, bytes]) -> tuple[np.ndarray, ...]:
            bins, labels, bits = map(np.frombuffer, block, (np.uint8, float, np.uint8))
            return (
                bins.reshape(n_features, -1),
                labels,
                bits.reshape(n_flags, (len(labels) + 7) // 8),
            )

        if not flags:
            return self.blocks.select("bins", "labels", lit(b"")).rdd.map(decode_block)
        # Explode each block to its original row count so flags are evaluated per row. Only the last row holds the data.
        null_padding = array_repeat(lit(None), col("size").cast("int") - 1)
        exploded_df = self.blocks.select(
            inline(concat(null_padding, array(struct("bins", "labels"))))
        )
        flagged_df = exploded_df.select(
            "*", *(flag.alias(f"_flag{index}") for index, flag in enumerate(flags))
        )
        return flagged_df.mapInArrow(
            pack_flags, "bins binary, labels binary, bits binary"
        ).rdd.map(decode_block)
