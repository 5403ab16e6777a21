"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``node`` to a smaller ``parent``. The steps preserve connectivity while
flattening each component into a star around its smallest node, in a logarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendcast.llm.tasks import map_partitions
from spendcast.operators.joins import salted_join
from spendcast.sources.scratch import checkpoint_dataframe

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Task-local union-find over a batch of nodes, addressed by their index in the input array."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair of ``left`` and ``right`` indices."""
        left = self._roots[self._ranks[left]]
        right = self._roots[self._ranks[right]]
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes in ascending order, and their roots (the smallest node of each set)."""
        non_root = self._roots != np.arange(len(self._nodes))
        return self._nodes[non_root], self._nodes[self._roots[non_root]]


def _small_star(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply the small-star step to edges sorted by node. A batch's last node may continue in the next batch."""
    nodes = parents = np.empty(0, np.int64)
    for batch in batches:
        nodes = np.append(nodes[-1:], batch["node"].to_numpy())
        parents = np.append(parents[-1:], batch["parent"].to_numpy())
        union_find = UnionFind(np.append(nodes, parents))
        union_find.connect(np.arange(len(nodes)), len(nodes) + np.arange(len(nodes)))
        nodes, parents = union_find.links()
        yield nodes[:-1], parents[:-1]
    yield nodes[-1:], parents[-1:]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with the ``root`` of its component.

    Edges are partitioned by node only, and a node has at most one parent from each earlier batch. To
    limit skew, a parent's children are combined only through a partial aggregation and a salted join.
    """
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = checkpoint_dataframe(
            map_partitions(sorted_edges, _small_star, EDGE_SCHEMA)
        )
        endpoints = edges.selectExpr(
            "stack(2, node, 1, parent, 0) AS (own, is_child)", "parent"
        )
        node_stats = checkpoint_dataframe(
            endpoints.groupBy("own").agg(
                F.min("parent").alias("lowest"),
                F.sum("is_child").alias("parents"),
                F.sum(1 - col("is_child")).alias("children"),
            )
        )
        if node_stats.filter("parents > 1 OR (parents > 0 AND children > 0)").isEmpty():
            return edges.withColumnRenamed("parent", "root")
        parent_stats = node_stats.filter("children > 0").select(
            col("own").alias("parent"), "lowest", "children"
        )
        edges = salted_join(edges, parent_stats, ["parent"], "children").select(
            "node", col("lowest").alias("parent")
        )
