"""Latent semantic analysis of passages (Deerwester et al., 1990) using a distributed randomised SVD."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from spendcast.llm.sparse import SparseRows
from spendcast.llm.tasks import sum_over_batches

UNKNOWN_TERM = 0
_OVERSAMPLING = 8


@dataclass(frozen=True)
class Passages:
    """Word windows, each with its source text index (``owners``), word offset (``starts``) and term ``counts``."""

    owners: np.ndarray
    starts: np.ndarray
    counts: SparseRows


def split_passages(
    terms: np.ndarray, lengths: np.ndarray, n_terms: int, window_size: int, stride: int
) -> Passages:
    """Split each text into windows of ``window_size`` words, ``stride`` apart. ``UNKNOWN_TERM`` is not counted."""
    windows_per_text = np.maximum(
        -(-(lengths - window_size) // stride) + 1, lengths > 0
    )
    text_ids = lengths_to_segment_ids(windows_per_text)
    starts = stride * concat_ranges(np.zeros_like(windows_per_text), windows_per_text)
    padded = np.append(terms, np.full(window_size, UNKNOWN_TERM, terms.dtype))
    windows = np.lib.stride_tricks.sliding_window_view(padded, window_size)[
        lengths_to_offsets(lengths)[text_ids] + starts
    ]
    windows[np.arange(window_size) >= (lengths[text_ids] - starts)[:, None]] = (
        UNKNOWN_TERM
    )
    windows.sort(axis=1)
    is_run_start = np.ones(windows.shape, bool)
    is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    columns = windows.ravel()[run_starts]
    counts = np.diff(run_starts, append=windows.size)
    is_known = columns != UNKNOWN_TERM
    n_distinct = is_run_start.sum(axis=1) - (windows[:, 0] == UNKNOWN_TERM)
    return Passages(
        text_ids,
        starts,
        SparseRows(columns[is_known], counts[is_known], n_distinct, n_terms),
    )


def fit_latent_basis(
    df: DataFrame,
    vectorize: Callable[[pa.RecordBatch], SparseRows],
    extra_vectors: SparseRows,
    extra_weight: float,
    rank: int,
    n_iter: int = 2,
    seed: int = 42,
) -> np.ndarray:
    """Return the top right singular vectors, as columns, of the vectorised ``df`` stacked on ``extra_vectors``.

    Uses the randomised subspace iteration of Halko, Martinsson and Tropp (2011). In each iteration,
    every task multiplies the basis by its rows of the matrix and then by their transpose, so tasks
    only return terms-by-rank partial sums. Each row of ``extra_vectors`` counts as ``extra_weight`` rows.
    """
    shape = extra_vectors.width, min(extra_vectors.width, rank + _OVERSAMPLING)
    basis = np.random.default_rng(seed).standard_normal(shape, np.float32)

    def multiply_by_gram(matrix: SparseRows, columns: np.ndarray) -> np.ndarray:
        return matrix.transposed() @ (matrix @ columns)

    def refine_basis(current_basis: np.ndarray) -> np.ndarray:
        broadcast_basis = df.sparkSession.sparkContext.broadcast(current_basis)
        product = sum_over_batches(
            df,
            lambda batch: multiply_by_gram(vectorize(batch), broadcast_basis.value),
            shape,
        )
        product += extra_weight * multiply_by_gram(extra_vectors, current_basis)
        return np.linalg.svd(product, full_matrices=False).U.astype(
            np.float32, order="C"
        )

    for _ in range(n_iter):
        basis = refine_basis(basis)
    return np.ascontiguousarray(basis[:, :rank])


def project_to_latent(vectors: SparseRows, basis: np.ndarray) -> np.ndarray:
    """Project vectors into the latent space and L2-normalise them, so dot products are cosine similarities."""
    latent = vectors @ basis
    latent /= np.maximum(np.sqrt(np.einsum("ij,ij->i", latent, latent)), 1e-12)[:, None]
    return latent
