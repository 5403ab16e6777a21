"""A tree-structured conditional random field with exact sum-product inference (Pearl, 1982).

The score of a labelling is the sum of a unary potential (weighted features) per node and a pairwise
potential per edge. Trees are concatenated into a batch and processed in one vectorised step per depth.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from spendcast.llm.arrays import lengths_to_offsets


class TreeBatch(NamedTuple):
    """A batch of trees: each node's parent index (-1 for roots) and the node indices per depth, starting at 1."""

    parents: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def joining(cls, parents: np.ndarray, sizes: np.ndarray) -> Self:
        """Build a batch from parent indices that are local to each tree."""
        parents = np.where(
            parents < 0, -1, parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        )
        depths = (parents >= 0).astype(np.int64)
        ancestors = np.where(parents < 0, np.arange(len(parents)), parents)
        while depths[ancestors].any():
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        return cls(
            parents,
            np.split(np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths)))[
                1:-1
            ],
        )


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    max_scores = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_scores)
    total = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / total, (max_scores + np.log(total))[..., 0]


@dataclass(frozen=True)
class TreeCRF:
    """A tree CRF whose ``weights`` have one row per feature, then one per parent state, and one column per state."""

    weights: np.ndarray

    def marginals(
        self, trees: TreeBatch, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's marginal state probabilities and the expected parent-child state pair counts."""
        n_states = self.weights.shape[1]
        subtree_scores = features @ self.weights[:-n_states]
        pairwise_potentials = self.weights[-n_states:]
        conditionals = np.zeros((len(features), n_states, n_states))
        for nodes in reversed(trees.levels):
            conditionals[nodes], messages = _softmax_with_log_norm(
                pairwise_potentials + subtree_scores[nodes, None]
            )
            np.add.at(subtree_scores, trees.parents[nodes], messages)
        marginals = _softmax_with_log_norm(subtree_scores)[0]
        expected_pairs = np.zeros((n_states, n_states))
        for nodes in trees.levels:
            joint = marginals[trees.parents[nodes], :, None] * conditionals[nodes]
            marginals[nodes] = joint.sum(axis=1)
            expected_pairs += joint.sum(axis=0)
        return marginals, expected_pairs

    def gradient(
        self, trees: TreeBatch, features: np.ndarray, states: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient for ``states``: observed minus expected counts, shaped like ``weights``."""
        marginals, expected_pairs = self.marginals(trees, features)
        observed = np.eye(self.weights.shape[1])[states]
        has_parent = trees.parents >= 0
        observed_pairs = observed[trees.parents[has_parent]].T @ observed[has_parent]
        return np.vstack(
            [features.T @ (observed - marginals), observed_pairs - expected_pairs]
        )
