"""A sparse matrix with just the operations that TF-IDF vectors need inside a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from spendcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

_ENTRY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SparseRows:
    """Rows of ``lengths`` entries each, end to end, with ``columns`` ascending and below ``width``."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> Self:
        """How often each pair of a row and a column occurs."""
        height, width = shape
        cells, counts = np.unique(rows * width + columns, return_counts=True)
        rows, columns = np.divmod(cells, max(width, 1))
        return cls(columns, counts, np.bincount(rows, minlength=height), width)

    def frequencies(self) -> np.ndarray:
        """In how many rows each column occurs, followed by the number of rows."""
        return np.append(
            np.bincount(self.columns, minlength=self.width), len(self.lengths)
        )

    def weighted(self, idf: np.ndarray) -> Self:
        """Counts times ``idf``, each row scaled to length 1."""
        weights = self.values.astype(idf.dtype) * idf[self.columns]
        norms = np.sqrt(segment_sums(weights * weights, self.lengths)).astype(idf.dtype)
        return type(self)(
            self.columns,
            weights / np.repeat(norms, self.lengths),
            self.lengths,
            self.width,
        )

    def transposed(self) -> Self:
        """Columns as rows: for term vectors, the posting list of each term."""
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        rows = lengths_to_segment_ids(self.lengths)[order]
        return type(self)(
            rows, self.values[order], self.frequencies()[:-1], len(self.lengths)
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Rows of equal length are multiplied together, few enough at a time to stay in the cache."""
        product = np.zeros((len(self.lengths), dense.shape[1]), dense.dtype)
        starts = lengths_to_offsets(self.lengths)
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            alike = np.flatnonzero(self.lengths == length)
            step = max(1, _ENTRY_BATCH_SIZE // length)
            for first in range(0, len(alike), step):
                rows = alike[first : first + step]
                entries = starts[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[entries][:, None]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return product

    def dots(
        self, own_rows: np.ndarray, other: Self, other_rows: np.ndarray
    ) -> np.ndarray:
        """The dot product of each given pair of rows. ``other`` must have an entry."""
        lengths = self.lengths[own_rows]
        entries = concat_ranges(lengths_to_offsets(self.lengths)[own_rows], lengths)
        sought = np.repeat(other_rows, lengths) * self.width + self.columns[entries]
        offered = lengths_to_segment_ids(other.lengths) * self.width + other.columns
        nearest = np.minimum(np.searchsorted(offered, sought), len(offered) - 1)
        return segment_sums(
            self.values[entries] * other.values[nearest] * (offered[nearest] == sought),
            lengths,
        )


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    """Smoothed, always positive IDF weights from the sum of :meth:`SparseRows.frequencies`."""
    return np.log1p((frequencies[-1] + 1) / (frequencies[:-1] + 1))
