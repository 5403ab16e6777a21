"""Exact top-k cosine search in a block-max inverted index (Ding and Suel, 2011)."""

import numpy as np

from spendcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from spendcast.llm.sparse import SparseRows

BLOCK_SIZE = 64
_INITIAL_BATCH_BLOCKS = 4
# Round scores so that floating-point error from summation order cannot affect tie-breaking.
_DECIMALS = 10


class BlockMaxIndex:
    """Inverted index that stores each term's maximum weight per block of ``block_size`` examples.

    The maxima give an upper bound on a query's cosine similarity with any example in a block. Blocks are
    scored in descending order of that bound until none of the rest can enter the top k. Only non-empty
    (term, block) pairs are stored, so the index size scales with the postings, not with terms times blocks.
    """

    def __init__(self, examples: SparseRows, block_size: int = BLOCK_SIZE) -> None:
        self._block_size = block_size
        self._postings = examples.transposed()
        self._n_blocks = len(examples.lengths) // block_size + 1
        self._cuts = (
            lengths_to_segment_ids(self._postings.lengths) * self._n_blocks
            + self._postings.columns // block_size
        )
        term_block_keys, starts = np.unique(self._cuts, return_index=True)
        terms, self._blocks = np.divmod(term_block_keys, self._n_blocks)
        self._term_starts = lengths_to_offsets(
            np.bincount(terms, minlength=examples.width)
        )
        self._maxima = np.maximum.reduceat(self._postings.values, starts)

    def _bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        starts = self._term_starts[terms]
        lengths = self._term_starts[terms + 1] - starts
        term_block_idx = concat_ranges(starts, lengths)
        return np.bincount(
            self._blocks[term_block_idx],
            np.repeat(weights, lengths) * self._maxima[term_block_idx],
        )

    def _cosines(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_keys = (terms[:, None] * self._n_blocks + blocks).ravel()
        starts = self._cuts.searchsorted(term_block_keys)
        lengths = self._cuts.searchsorted(term_block_keys, "right") - starts
        posting_idx = concat_ranges(starts, lengths)
        term_idx, block_idx = np.divmod(lengths_to_segment_ids(lengths), len(blocks))
        score_idx = (
            block_idx * self._block_size
            + self._postings.columns[posting_idx] % self._block_size
        )
        cosines = np.bincount(
            score_idx, weights[term_idx] * self._postings.values[posting_idx]
        ).round(_DECIMALS)
        block_idx, offset_in_block = np.divmod(
            np.flatnonzero(cosines), self._block_size
        )
        return (
            blocks[block_idx] * self._block_size + offset_in_block,
            cosines[cosines > 0],
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and cosines of the top ``k`` examples sharing a term with the query, breaking ties by id."""
        upper_bounds = self._bounds(terms, weights)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, np.int64)
        cosines = np.empty(0)
        batch_size = _INITIAL_BATCH_BLOCKS
        while len(pending_blocks):
            batch_ids, batch_cosines = self._cosines(
                terms, weights, pending_blocks[:batch_size]
            )
            ids = np.append(ids, batch_ids)
            cosines = np.append(cosines, batch_cosines)
            top_k = np.lexsort((ids, -cosines))[:k]
            ids = ids[top_k]
            cosines = cosines[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= cosines[-1]
                ]
        return ids, cosines
