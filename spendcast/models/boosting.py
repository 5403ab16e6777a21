"""Histogram-based gradient-boosted trees (Friedman, 2001) for large datasets.

MLlib traverses several objects per row at every level of every tree. Here, executors cache rows as
byte blocks, each level is one Spark job that aggregates histograms, and histogram subtraction means
only the smaller of two siblings is aggregated (Ke et al., 2017). Bins, samples, losses and gains match
the MLlib estimator, so the trees do too, except where rounding breaks ties between splits.
"""

import gc
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from spendcast.models.binning import BinnedRows
from spendcast.models.draws import sample_feature_subsets, is_sampled
from spendcast.models.forests import StoredForest
from spendcast.operators.frames import small_frame

# Below this row count, Python task startup overhead outweighs the speedup.
MIN_ROWS_FOR_BLOCK_BOOSTING = 250_000
# Re-evaluating a few trees on every pass is cheaper than persisting updated predictions.
_TREES_PER_UPDATE = 6
# Recompute predictions from the binned rows after this many trees to keep the RDD lineage short.
_TREES_PER_LINEAGE = 20 * _TREES_PER_UPDATE
_BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# A node is pure if its sum of squared deviations is at most this fraction of the root's sum of squares.
_ROUNDING_TOLERANCE = 1e-14
# Maximum number of histograms merged by the driver or by a single task.
_FAN_IN = 64
# Above the number of objects a task allocates, but below the number held by imported libraries.
_OBJECT_COUNT_THRESHOLD = 20_000
_NODE_SCHEMA = (
    "part int, tree int, node int, feature int, left int, right int, value double"
)

Booster = GBTRegressor | GBTClassifier


class BoostedValues(StoredForest):
    """Tree ensemble that predicts the sum of its trees' outputs."""

    def _combiner(self) -> Callable[[np.ndarray, int], np.ndarray]:
        return lambda total, trees: total


class BoostedOdds(StoredForest):
    """Tree ensemble whose summed output is half the log odds of label 1."""

    def _combiner(self) -> Callable[[np.ndarray, int], np.ndarray]:
        return lambda total, trees: 1 / (1 + np.exp(-2 * total))


class _TreeNode(NamedTuple):
    """A node that routes rows to ``left`` if their bin is at most ``cut``, else to ``left + 1``.

    For a leaf, ``left`` is the node's own index.
    """

    left: int
    value: float
    feature: int = 0
    cut: int = 0


def _make_leaf_router(tree: list[_TreeNode]) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a block's bins to the leaf index of each row."""
    splits = [
        (node_id, node.left - node_id, node.feature, node.cut)
        for node_id, node in enumerate(tree)
        if node.left != node_id
    ]
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaves(bins: np.ndarray) -> np.ndarray:
        # A vectorised byte comparison at every node is faster than looking up the split for each row.
        node_ids = np.zeros(bins.shape[1], index_type)
        for node_id, left_offset, feature, cut in splits:
            node_ids += (node_ids == node_id).view(np.uint8) * (
                (bins[feature] > cut).view(np.uint8) + index_type(left_offset)
            )
        return node_ids

    return find_leaves


def _make_predictor(
    trees: list[list[_TreeNode]],
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that evaluates ``trees`` on a block's bins and adds the result to existing predictions."""
    compiled_trees = [
        (_make_leaf_router(tree), np.array([node.value for node in tree]))
        for tree in trees
    ]
    return lambda bins, predictions: sum(
        (values.take(find_leaves(bins)) for find_leaves, values in compiled_trees),
        predictions,
    )


def _update_predictions(blocks: RDD, trees: list[list[_TreeNode]]) -> RDD:
    """Add the output of ``trees`` to each block's predictions and persist the result."""
    predict = _make_predictor(trees)
    return blocks.map(lambda block: (*block[:3], predict(block[0], block[3]))).persist(
        _BLOCK_STORAGE_LEVEL
    )


class _BoostingRound(NamedTuple):
    """Training data for tree ``number``. The first tree fits the labels; later ones fit the negative loss gradient.

    The predictions cached in ``blocks`` do not yet include the ``recent`` trees.
    """

    blocks: RDD
    recent: list[list[_TreeNode]]
    number: int
    is_classifier: bool
    width: int
    bins: int

    def totals(
        self, tree: list[_TreeNode], counted: list[int]
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Return each ``counted`` leaf's histogram (counts and sums by feature and bin) and sum of squares."""
        blocks, recent_trees, tree_index, is_classifier, n_features, bin_count = self
        find_leaves = _make_leaf_router(tree)
        predict = _make_predictor(recent_trees)
        slot_by_node = np.full(len(tree), -1)
        slot_by_node[counted] = range(len(counted))
        # Aggregate features in pairs. One complex addition updates both the sum (real) and the count (imaginary).
        feature_pairs = [
            (first, min(first + 1, n_features - 1)) for first in range(0, n_features, 2)
        ]

        def build_histograms(
            partition: Iterator[tuple[np.ndarray, ...]],
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            # Workers run GC after every task. Freeze library objects, since scanning them takes longer than the task.
            if len(gc.get_objects()) > _OBJECT_COUNT_THRESHOLD:
                gc.freeze()
            pair_histograms = np.zeros(
                (len(feature_pairs), len(counted) * bin_count**2), complex
            )
            sum_squares = np.zeros(len(counted))
            for bins, targets, sample_bits, predictions in partition:
                slots = slot_by_node.take(find_leaves(bins))
                mask = slots >= 0
                if len(sample_bits):
                    mask &= np.unpackbits(
                        sample_bits[tree_index], count=len(slots)
                    ).view(bool)
                if not mask.all():
                    row_indices = np.flatnonzero(mask)
                    bins, targets, predictions, slots = (
                        array.take(row_indices, -1)
                        for array in (bins, targets, predictions, slots)
                    )
                if tree_index and is_classifier:
                    targets = (
                        4
                        * targets
                        / (1 + np.exp(2 * targets * predict(bins, predictions)))
                    )
                elif tree_index:
                    targets = 2 * (targets - predict(bins, predictions))
                sum_squares += np.bincount(slots, targets * targets, len(counted))
                offsets = slots * bin_count**2
                increments = targets + 1j
                for pair_histogram, (first, second) in zip(
                    pair_histograms, feature_pairs
                ):
                    np.add.at(
                        pair_histogram,
                        offsets + (bins[first] * np.uint16(bin_count) + bins[second]),
                        increments,
                    )
            pair_histograms = pair_histograms.reshape(
                len(feature_pairs), -1, bin_count, bin_count
            ).swapaxes(0, 1)
            histograms = np.stack(
                [pair_histograms.sum(3), pair_histograms.sum(2)], 2
            ).reshape(len(counted), -1, bin_count)[:, :n_features]
            yield np.stack([histograms.imag, histograms.real], 1), sum_squares

        reduce_depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)))
        return zip(
            *blocks.mapPartitions(build_histograms).treeReduce(
                lambda a, b: (a[0] + b[0], a[1] + b[1]), reduce_depth
            )
        )


def _find_best_split(
    histogram: np.ndarray, features: list[int], min_rows: int
) -> tuple | None:
    """Return the feature, cut and each side's count and sum for the best split, or None if none reduces variance."""
    candidates = histogram[:, features]
    # Histogram subtraction leaves floating-point error in the sums of empty bins, so zero them.
    left = np.where(candidates[0] > 0, candidates, 0).cumsum(axis=2)
    right = left[:, :, -1:] - left
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    gains = np.where(
        np.minimum(left[0], right[0]) >= min_rows, left[0] * right[0] * mean_diff**2, 0
    )
    best_index, cut = map(int, np.unravel_index(gains.argmax(), gains.shape))
    return (
        (features[best_index], cut, left[:, best_index, cut], right[:, best_index, cut])
        if gains[best_index, cut] > 0
        else None
    )


def _grow_tree(booster: Booster, rows: _BoostingRound) -> list[_TreeNode]:
    """Grow one tree level by level. Leaf values are scaled by the learning rate, except in the first tree."""
    learning_rate = booster.getStepSize() if rows.number else 1.0
    feature_subsets = sample_feature_subsets(
        booster.getSeed() + rows.number,
        float(booster.getFeatureSubsetStrategy()),
        rows.width,
    )
    tree = [_TreeNode(0, 0.0)]
    frontier = [0]
    counted = [0]
    derived = []
    node_stats = {}
    for _ in range(booster.getMaxDepth()):
        node_stats.update(zip(counted, rows.totals(tree, counted)))
        for sibling, (node, parent) in zip(counted, derived):
            node_stats[node] = tuple(
                map(np.subtract, node_stats[parent], node_stats[sibling])
            )
        pending = reversed(frontier)
        frontier = []
        counted = []
        derived = []
        for node in pending:
            histogram, sum_squares = node_stats[node]
            count, total = histogram[:, 0].sum(axis=1)
            mean = total / max(count, 1)
            tree[node] = _TreeNode(node, learning_rate * mean)
            if sum_squares - total * mean <= _ROUNDING_TOLERANCE * node_stats[0][1]:
                continue
            if split := _find_best_split(
                histogram, next(feature_subsets), booster.getMinInstancesPerNode()
            ):
                feature, cut, left, right = split
                children = len(tree), len(tree) + 1
                tree[node] = _TreeNode(children[0], 0.0, feature, cut)
                tree += [
                    _TreeNode(child, learning_rate * side[1] / side[0])
                    for child, side in zip(children, (left, right))
                ]
                smaller, larger = (
                    children if left[0] <= right[0] else reversed(children)
                )
                frontier += children
                counted.append(smaller)
                derived.append((larger, node))
        if not frontier:
            break
    return tree


def _iter_node_rows(
    trees: list[list[_TreeNode]], edges: list[np.ndarray]
) -> Iterator[tuple]:
    for tree_index, tree in enumerate(trees):
        for node, (left, value, feature, cut) in enumerate(tree):
            if left == node:
                yield 0, tree_index, node, -1, -1, -1, value
            else:
                yield 0, tree_index, node, feature, left, left + 1, edges[feature][cut]


def fit_boosted_trees(booster: Booster, binned: BinnedRows) -> StoredForest:
    """Fit a model with ``booster``'s parameters. ``binned`` must have been built with the same seed and bin count."""
    is_classifier = isinstance(booster, GBTClassifier)
    tree_indices = range(booster.getMaxIter())
    edges = binned.edges
    subsampling_rate = booster.getSubsamplingRate()
    sample_flags = (
        [
            is_sampled(booster.getSeed() + tree_index, subsampling_rate)
            for tree_index in tree_indices
        ]
        if subsampling_rate < 1
        else []
    )

    def init_block(block: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        bins, labels, sample_bits = block
        return (
            bins,
            2 * labels - 1 if is_classifier else labels,
            sample_bits,
            np.zeros(len(labels), np.uint8),
        )

    initial_rdd = (
        binned.arrays(sample_flags).map(init_block).persist(_BLOCK_STORAGE_LEVEL)
    )
    trees, cached_rdds = [], [initial_rdd]
    try:
        for tree_index in tree_indices:
            n_cached_trees = tree_index - tree_index % _TREES_PER_UPDATE
            if tree_index and tree_index == n_cached_trees:
                base_rdd, trees_to_apply = (
                    (cached_rdds[-1], trees[-_TREES_PER_UPDATE:])
                    if tree_index % _TREES_PER_LINEAGE
                    else (initial_rdd, trees)
                )
                cached_rdds.append(_update_predictions(base_rdd, trees_to_apply))
            boosting_round = _BoostingRound(
                cached_rdds[-1],
                trees[n_cached_trees:],
                tree_index,
                is_classifier,
                len(edges),
                max(map(len, edges)) + 1,
            )
            trees.append(_grow_tree(booster, boosting_round))
            if len(cached_rdds) > 2:
                cached_rdds.pop(1).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    nodes_df = small_frame(
        binned.blocks.sparkSession, _iter_node_rows(trees, edges), _NODE_SCHEMA
    )
    return (BoostedOdds if is_classifier else BoostedValues)(nodes_df)
