"""Cluster near duplicates into connected components.

A cluster's edge count can be quadratic in its size, so tasks emit only spanning forests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.workers import distribute_library
from shelfwatch.operators.graph import connected_components

EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorized union-find over nodes 0 to ``size`` - 1. ``roots`` maps each node to the smallest node in its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_marked(
        self, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> None:
        """Link the pairs selected by the boolean matrix ``mask``.

        The first match in each row and column is linked first, which leaves few pairs to process if the mask is dense.
        """
        rows = np.flatnonzero(mask.any(axis=1))
        columns = np.flatnonzero(mask.any(axis=0))
        self.link(left[rows], right[mask.argmax(axis=1)[rows]])
        self.link(left[mask.argmax(axis=0)[columns]], right[columns])
        rows, columns = np.nonzero(mask & (self.roots[left, None] != self.roots[right]))
        self.link(left[rows], right[columns])

    def edges(self, node_ids: np.ndarray) -> pa.Table:
        """Return a (source, target) edge from each non-root node to its root, labelled with ``node_ids``."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return pa.table(
            {"source": node_ids[non_roots], "target": node_ids[self.roots[non_roots]]}
        )


def _contract_edges(edges: pa.Table) -> pa.Table:
    node_ids, endpoints = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    forest = UnionFind(len(node_ids))
    forest.link(*endpoints.reshape(2, -1))
    return forest.edges(node_ids)


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Return (node, component) for each node that is connected to a smaller node.

    ``edges`` must be staged and have long columns (source, target). Tasks first contract bounded buckets of edges into
    star graphs, which eliminates most iterations of the distributed algorithm. A node is the source of at most one edge
    per forest, so bucketing by source avoids skew.
    """
    distribute_library(edges.sparkSession)
    bucket = F.pmod(F.xxhash64("source"), F.lit(edges.count() // edges_per_task + 1))
    star_edges_df = (
        edges.withColumn("share", bucket)
        .groupBy("share")
        .applyInArrow(_contract_edges, "source long, target long")
    )
    return connected_components(star_edges_df)
