"""Train and score random forests that are too large to fit in driver memory as MLlib models.

MLlib keeps every node on the driver, at several hundred bytes each, and the node count of deep trees
grows with the training set. Trees are independent, so the forest can be trained as smaller subforests,
each on the full dataset. Each trained subforest is written to a node table and released from memory.
"""

import gc
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    get,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from spendcast.operators.concurrency import run_concurrently
from spendcast.operators.frames import union_by_name
from spendcast.sources.scratch import ensure_checkpoint_dir, unique_name

# Limit on a subforest's worst-case node count, assuming minimum-size leaves. A single tree may exceed it.
MAX_NODES_AT_ONCE = 1 << 20

ForestEstimator = RandomForestRegressor | RandomForestClassifier


def get_subforest_sizes(forest: ForestEstimator, row_count: int) -> list[int]:
    """Return the number of trees in each subforest."""
    max_leaves = min(
        2 ** forest.getMaxDepth(),
        math.ceil(row_count / forest.getMinInstancesPerNode()),
    )
    num_trees = forest.getNumTrees()
    batch_size = max(1, MAX_NODES_AT_ONCE // (2 * max_leaves))
    return [
        min(batch_size, num_trees - offset)
        for offset in range(0, num_trees, batch_size)
    ]


def _grown_nodes(forest: ForestEstimator, vectors: DataFrame) -> DataFrame:
    """Fit a forest and return its nodes, numbered from 0 within each tree. Leaves have child IDs of -1."""
    spark = vectors.sparkSession
    model_path = f"{ensure_checkpoint_dir(spark)}/{unique_name('forest')}"
    forest.fit(vectors).save(model_path)
    # The writer's handle is in a reference cycle, which would keep the trees alive in the JVM.
    gc.collect()
    leaf_value = col("prediction")
    if isinstance(forest, RandomForestClassifier):
        sample_count = aggregate(
            "impurityStats", lit(0.0), lambda acc, count: acc + count
        )
        leaf_value = zeroifnull(try_divide(get("impurityStats", 1), sample_count))
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    threshold = get("split.leftCategoriesOrThreshold", 0)
    return nodes_df.select(
        col("treeID").alias("tree"),
        col("id").alias("node"),
        col("split.featureIndex").alias("feature"),
        col("leftChild").alias("left"),
        col("rightChild").alias("right"),
        when(col("leftChild") < 0, leaf_value).otherwise(threshold).alias("value"),
    )


def _build_traversal_arrays(
    feature: np.ndarray, left: np.ndarray, right: np.ndarray, value: np.ndarray
) -> tuple:
    """Return a tree's feature indices, (right, left) children, node values and depth.

    Leaves point to themselves, so all rows can take the same number of steps without masking finished ones.
    """
    is_leaf = left < 0
    children = np.column_stack([right, left])
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]
    level_nodes, depth = np.zeros(1, int), 0
    while (level_nodes := children[level_nodes[~is_leaf[level_nodes]]].ravel()).size:
        depth += 1
    return np.maximum(feature, 0), children, value, depth


@dataclass(frozen=True)
class StoredForest:
    """A forest stored as a DataFrame of ``nodes``. ``value`` holds the split threshold or leaf prediction."""

    nodes: DataFrame

    @classmethod
    def grow(
        cls,
        forest: ForestEstimator,
        vectors: DataFrame,
        sizes: list[int],
        at_once: int = 1,
    ) -> Self:
        """Train subforests of the given ``sizes``, each with its own seed.

        The first is trained alone to measure the actual node count. Up to ``at_once`` of the rest then
        train concurrently, driver memory permitting, so executors stay busy while the driver processes one.
        """
        # Clear the metadata so that indicators use threshold splits like all other features.
        vectors = vectors.withMetadata(forest.getFeaturesCol(), {})
        seeds = (
            np.random.default_rng(abs(forest.getSeed()))
            .integers(1 << 31, size=len(sizes))
            .tolist()
        )

        def fit_subforest(part: int) -> DataFrame:
            subforest = forest.copy().setNumTrees(sizes[part]).setSeed(seeds[part])
            return _grown_nodes(subforest, vectors).withColumn("part", lit(part))

        first_df = fit_subforest(0)
        at_once = max(1, min(at_once, MAX_NODES_AT_ONCE // first_df.count()))
        return cls(
            union_by_name(
                [
                    first_df,
                    *run_concurrently(
                        vectors.sparkSession,
                        fit_subforest,
                        range(1, len(sizes)),
                        at_once,
                    ),
                ]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the forest saved at ``path``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the nodes to Parquet without collecting them to the driver."""
        self.nodes.write.partitionBy("part").parquet(path)

    def _trees_of(self, part: int) -> list[tuple]:
        nodes = self.nodes.filter(col("part") == part).toArrow()
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        root_indices = np.flatnonzero(nodes["node"].to_numpy() == 0)
        columns = (
            nodes[name].to_numpy() for name in ("feature", "left", "right", "value")
        )
        return list(
            map(
                _build_traversal_arrays,
                *(np.split(column, root_indices[1:]) for column in columns),
            )
        )

    @cached_property
    def _parts(self) -> list[Broadcast]:
        """Subforests as broadcast arrays, 20 bytes per node. The driver holds each only while broadcasting it."""
        part_ids = sorted(self.nodes.select("part").distinct().collect())
        return [
            self.nodes.sparkSession.sparkContext.broadcast(self._trees_of(part))
            for (part,) in part_ids
        ]

    def _combiner(self) -> Callable[[np.ndarray, int], np.ndarray]:
        """Return the function that maps summed tree predictions to the model output. A forest averages them."""
        return lambda total, num_trees: total / num_trees

    def prediction(self, features_col: str) -> Column:
        """Return the ensemble prediction: a regression value, or the probability of label 1."""
        subforests = self._parts
        combine = self._combiner()

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            flat_features = vectors.flatten().to_numpy()
            total = np.zeros(len(vectors))
            row_offsets = np.arange(len(vectors)) * (
                len(flat_features) // max(len(vectors), 1)
            )
            trees = [tree for subforest in subforests for tree in subforest.value]
            for feature, children, value, depth in trees:
                node_ids = np.zeros(len(vectors), int)
                for _ in range(depth):
                    goes_left = flat_features.take(
                        row_offsets + feature.take(node_ids)
                    ) <= value.take(node_ids)
                    node_ids = children.take(2 * node_ids + goes_left).astype(int)
                total += value.take(node_ids)
            return pa.array(combine(total, len(trees)))

        return predict_batch(vector_to_array(features_col))
