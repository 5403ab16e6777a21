"""Compress a dataset into a few weighted rows with the same least-squares fit."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

WEIGHT = "_weight"
# The cost per row is quadratic in the number of features.
MAX_COMPRESSED_FEATURES = 256


def compress_rows(df: DataFrame, features_col: str, label_col: str) -> DataFrame:
    """Return rows with a ``WEIGHT`` column that preserve the row count (as total weight), means and covariances of ``df``.

    Each partition is reduced to its mean and the triangular factor R of its centred rows
    (tall-skinny QR; Demmel et al., 2012). It emits the mean plus and minus each scaled row of R.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        for batch in filter(len, batches):
            features, labels = (
                column.to_numpy(zero_copy_only=False)
                for column in (batch[0].flatten(), batch[1])
            )
            rows = np.column_stack([features.reshape(len(batch), -1), labels])
            if not count:
                # Shift by the first row so that constant columns stay exactly constant despite rounding.
                origin = rows[0].copy()
                mean = np.zeros(rows.shape[1])
                r_factor = rows[:0]
            rows -= origin
            batch_mean = rows.mean(axis=0)
            batch_fraction = len(rows) / (count + len(rows))
            delta = batch_mean - mean
            r_factor = np.linalg.qr(
                np.vstack(
                    [
                        r_factor,
                        rows - batch_mean,
                        delta * np.sqrt(count * batch_fraction),
                    ]
                ),
                mode="r",
            )
            count = count + len(rows)
            mean = mean + delta * batch_fraction
        if count:
            points = (
                origin
                + mean
                + np.vstack([r_factor, -r_factor]) * np.sqrt(len(r_factor) / count)
            )
            weights = np.full(len(points), count / len(points))
            yield pa.record_batch(
                {
                    "numbers": points[:, :-1].tolist(),
                    "label": points[:, -1],
                    "weight": weights,
                }
            )

    compressed_df = df.select(
        vector_to_array(features_col).alias("numbers"), label_col
    ).mapInArrow(
        compress_partition, "numbers array<double>, label double, weight double"
    )
    return compressed_df.select(
        array_to_vector(col("numbers")), "label", "weight"
    ).toDF(features_col, label_col, WEIGHT)
