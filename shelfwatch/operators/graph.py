"""Graph algorithms on edges (source, target) or adjacency lists (node, targets).

Intermediate results are written to the shared folder, which truncates lineage and survives executor loss. Each
adjacency list comes from one document and is short, but in-degree is unbounded, so no step collects a node's
incoming edges in a single task.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.operators.relational import aggregate, union, with_group_totals
from shelfwatch.session import checkpoint
from shelfwatch.sources.buckets import BucketedTable, BucketSpec, bucket_count
from shelfwatch.sources.files import ScratchFolder
from shelfwatch.sources.staging import (
    register_cleanup,
    schedule_deletion,
    restage,
    stage,
)

BIDIRECTIONAL_EDGES = (
    "inline(array(struct(source, target), struct(target AS source, source AS target)))"
)
HIGH_TO_LOW_EDGE = (
    "greatest(source, target) AS source",
    "least(source, target) AS target",
)

_BLOCKED = -1
_STEPS_PER_CHECKPOINT = 4


class BreadthFirstSearch:
    """Multi-source BFS over ``adjacency`` from every ``node`` in ``starts``, to any depth, skipping ``barred`` nodes.

    Iterating yields layers of (node, origin, hops), beginning with the start nodes. Each node appears once, with the
    lowest of its nearest start nodes as ``origin``. The adjacency and visited tables are bucketed identically. Each
    step joins them without a shuffle, shuffles only the current layer's neighbours and appends the unvisited ones as
    a partition, so the query plan is the same at every depth. Barred nodes are treated as already visited.
    """

    def __init__(
        self, adjacency: DataFrame, starts: DataFrame, barred: DataFrame | None = None
    ) -> None:
        spark = adjacency.sparkSession
        id_type = adjacency.schema["node"].dataType.simpleString()
        folder = ScratchFolder(spark)
        buckets = BucketSpec(("node",), bucket_count(spark))
        path = folder.qualified(folder.path)
        self._lists = BucketedTable(
            spark,
            f"{path}/lists",
            f"node {id_type}, targets ARRAY<{id_type}>",
            buckets,
            "part",
        )
        self._lists.insert(
            adjacency.filter("array_size(targets) > 0").select("node", "targets"), 0
        )
        schedule_deletion(folder)
        self._visited = BucketedTable(
            spark,
            f"{path}/visited",
            f"node {id_type}, origin {id_type}",
            buckets,
            "hops",
        )
        for table in (self._lists, self._visited):
            register_cleanup(table.forget)
        if barred is not None:
            self._visited.insert(barred.selectExpr("node", "NULL AS origin"), _BLOCKED)
        self._visited.insert(
            starts.select("node").distinct().selectExpr("node", "node AS origin"), 0
        )
        self._depth = 0

    def _beyond(self, hops: int) -> DataFrame:
        frontier = self._visited.between(hops, hops).join(
            self._lists.between(0, 0), "node"
        )
        neighbours = aggregate(
            frontier.selectExpr("explode(targets) AS node", "origin"),
            ["node"],
            origin="min(origin)",
        )
        return self._visited.buckets.absent_from(
            neighbours, self._visited.between(_BLOCKED, hops)
        )

    def __iter__(self) -> Iterator[DataFrame]:
        for hops in itertools.count():
            if hops > self._depth:
                self._visited.insert(self._beyond(self._depth), hops)
                self._depth = hops
            if (layer := self._visited.between(hops, hops)).isEmpty():
                return
            yield layer

    def finish(self) -> tuple[DataFrame, int]:
        """Run the search to completion and return all layers as one DataFrame, along with the layer count."""
        layer_count = sum(1 for _ in self)
        return self._visited.between(0, layer_count), layer_count


def _propagate_contributions(
    nodes: DataFrame, adjacency: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Return (node, age, echo), where ``echo`` is the contribution received at step ``age`` if all nodes start at 1."""
    # Sort-merge joins keep each step partitioned by node, and steps in a block reuse one shuffle of the adjacency lists.
    out_links = adjacency.filter("array_size(targets) > 0").hint("merge")
    blocks = [nodes.selectExpr("node", "0 AS age", "1D AS echo")]
    for start_step in range(0, steps, _STEPS_PER_CHECKPOINT):
        step_results = [blocks[-1].filter(f"age = {start_step}")]
        for _ in range(min(_STEPS_PER_CHECKPOINT, steps - start_step)):
            contributions = out_links.join(step_results[-1], "node").selectExpr(
                "explode(targets) AS target",
                "age + 1 AS age",
                f"{damping}D * echo / array_size(targets) AS echo",
            )
            # A non-nullable key lets the next step and the checkpoint reuse the same shuffle.
            keyed = contributions.selectExpr(
                "coalesce(target, '') AS node", "age", "echo"
            )
            step_results.append(
                aggregate(keyed, ["node"], age="max(age)", echo="sum(echo)")
            )
        blocks.append(checkpoint(union(step_results[1:])))
    return union(blocks)


def pagerank(
    adjacency: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return (node, rank, in_links, out_links) for every source or target in ``adjacency``. Nodes must be strings.

    Each iteration propagates rank along the links and adds a uniform share for teleportation and dangling nodes.
    That share is a global aggregate, which would block every iteration. Since propagation is linear, it is instead
    run once with a share of 1. The actual shares are derived from the per-step totals, and each rank is the weighted
    sum of the node's contributions. Each iteration then needs only a single shuffle of partial sums.
    """
    occurrences = union(
        [adjacency, adjacency.selectExpr("explode(targets) AS node", "true AS linked")]
    )
    degrees = checkpoint(
        aggregate(
            occurrences,
            ["node"],
            in_links="count(linked)",
            out_links=f"sum({sql.length('targets')})",
        )
    )
    contributions = _propagate_contributions(degrees, adjacency, iterations, damping)
    totals = Counter(
        dict(aggregate(contributions, ["age"], total="sum(echo)").take(iterations + 1))
    )
    # Ordered latest iteration first. Each uniform share is chosen so that the ranks sum to 1.
    shares: list[float] = []
    for _ in range(iterations + 1):
        shares.insert(
            0,
            (1 - sum(share * totals[age] for age, share in enumerate(shares, 1)))
            / max(totals[0], 1),
        )
    return aggregate(
        union([degrees, contributions]),
        ["node"],
        rank=f"sum(echo * {sql.constant(shares, 'ARRAY<DOUBLE>')}[age])",
        in_links="max(in_links)",
        out_links="max(out_links)",
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Orient each edge from the higher to the lower node, dropping self-loops and duplicates."""
    return edges.selectExpr(*HIGH_TO_LOW_EDGE).filter("source <> target").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    directed_edges = edges.selectExpr(BIDIRECTIONAL_EDGES).hint("merge")
    with_lowest = with_group_totals(
        directed_edges, "source", "target", lowest="min(least(source, target))"
    )
    return (
        with_lowest.filter("target > source")
        .selectExpr("target AS source", "lowest AS target")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_lowest = with_group_totals(
        edges.hint("merge"), "source", "target", lowest="min(target)"
    )
    return with_lowest.selectExpr(
        "IF(target = lowest, source, target) AS source", "lowest AS target"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, points)"
    )
    return (
        aggregate(endpoints, ["node"], tangled="bool_or(points) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node except the lowest in each component, which serves as the component id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of steps is logarithmic rather than linear in the length of the longest chain.
    Both steps hint sort-merge joins: edges compress so well that Spark would broadcast millions of them at every step.
    """
    edges = stage(to_undirected(edges))
    while not _is_star_forest(edges):
        edges = restage(edges, _small_star(_large_star(edges)))
    return edges.selectExpr("source AS node", "target AS component")
