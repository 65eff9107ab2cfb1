"""Community detection on an undirected graph by modularity optimization.

Communities are merged greedily, in parallel, until no merge improves modularity. Merges are irreversible and early
ones are often wrong, so a local moving phase then reassigns nodes to their best neighbouring community until
modularity converges. Finally, disconnected communities are split, which can only improve modularity.

Every step joins the edges to a new node table. Large graphs use shuffle joins, so the driver holds none of their
tables. The join keys are numeric ids in the same order as the node names, which keeps the shuffles small.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.graph import (
    BIDIRECTIONAL_EDGES,
    HIGH_TO_LOW_EDGE,
    connected_components,
)
from shelfwatch.operators.relational import aggregate, lookup_join, union
from shelfwatch.sources.staging import StagingLog, release, restage, stage

# Local moving has converged when the sum of the per-node modularity gains falls below this threshold.
TOLERANCE = 1e-3

# The broadcast is repeated at every step, so it is only worthwhile for tables well under a megabyte.
SMALL_GRAPH_NODES = 10_000

_ENDPOINT_COLUMNS = ("source", "target")


def _join_nodes(
    df: DataFrame,
    nodes: DataFrame,
    size: int,
    on: str,
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``nodes``, which has at most ``size`` rows. Spark splits partitions skewed by hub nodes."""
    if size <= SMALL_GRAPH_NODES:
        return lookup_join(df, nodes, size, [on], salt_column, how)
    return df.join(nodes.hint("merge"), on, how)


def _merges(
    edges: DataFrame, nodes: DataFrame, size: int, total_volume: int
) -> DataFrame:
    """Return one level of merges as (node, community).

    Each node picks the neighbour with the highest modularity gain and merges into it unless it was itself picked.
    A merge target never moves, so every community stays connected.
    """
    pairs = edges.filter("source <> target")
    for endpoint, opposite in permutations(_ENDPOINT_COLUMNS):
        node_attrs = nodes.selectExpr(
            f"node AS {endpoint}",
            f"name AS {endpoint}_name",
            f"volume AS {endpoint}_volume",
        )
        pairs = _join_nodes(pairs, node_attrs, size, endpoint, opposite)
    volumes = "source_volume, target_volume"
    gain = f"weight - greatest({volumes}) / {total_volume} * least({volumes}) AS gain"
    pairs = pairs.selectExpr(
        *_ENDPOINT_COLUMNS, gain, "xxhash64(source_name, target_name) AS tie_break"
    )
    candidates = pairs.filter("gain > 0").selectExpr(
        BIDIRECTIONAL_EDGES, "gain", "tie_break"
    )
    roles = aggregate(
        candidates, ["source"], pick="max(struct(gain, tie_break, target)).target"
    ).selectExpr(
        "stack(2, source, pick, NULL, pick, NULL, source) AS (node, pick, picker)"
    )
    picks = aggregate(
        roles,
        ["node"],
        community="max(pick)",
        pickers="count(picker)",
        picker="max(picker)",
    )
    # If two nodes are picked only by each other, the one with the higher id moves.
    moving_nodes = picks.filter(
        "pickers = 0 OR pickers = 1 AND picker = community AND node > picker"
    )
    return moving_nodes.select("node", "community")


def _relabel_nodes(
    df: DataFrame, column: str, salt_column: str, mapping: DataFrame, size: int
) -> DataFrame:
    """Replace each node in ``column`` with its community, if any, from ``mapping``, which has ``size`` rows."""
    mapping = mapping.selectExpr(f"node AS {column}", "community AS new_name")
    joined = _join_nodes(df, mapping, size, column, salt_column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")


def _relabel_endpoints(edges: DataFrame, mapping: DataFrame, size: int) -> DataFrame:
    return _relabel_nodes(
        _relabel_nodes(edges, "source", "target", mapping, size),
        "target",
        "source",
        mapping,
        size,
    )


class _Graph:
    """A graph of staged ``edges`` between numeric node ids.

    A community assignment is a staged table of (node, name, degree, community).
    """

    def __init__(self, edges: DataFrame) -> None:
        degrees = aggregate(
            edges.selectExpr("explode(array(source, target)) AS name"),
            ["name"],
            degree="count(*)",
        )
        indexed_nodes = stage(
            degrees.orderBy("name").selectExpr(
                "monotonically_increasing_id() AS node", "*"
            )
        )
        self._alone = indexed_nodes.selectExpr("*", "node AS community")
        self._size, self._volume = indexed_nodes.selectExpr(
            "count(*)", "coalesce(sum(degree), 1)"
        ).first()
        self.edges = stage(
            _relabel_endpoints(
                edges, self._alone.selectExpr("name AS node", "community"), self._size
            )
        )

    def merged(self) -> DataFrame:
        """Merge communities until no merge improves modularity, and return the assignment.

        Each level contracts every community to a single node and writes only its own merges, so the work shrinks.
        The merges form trees, whose roots are resolved at the end by pointer jumping.
        """
        edges = self.edges.selectExpr("*", "1L AS weight")
        merge_log = StagingLog(self.edges.sparkSession)
        levels = 0
        nodes = self._alone.selectExpr("node", "name", "degree AS volume")
        node_count = self._size
        while merge_count := (
            merges := merge_log.add(_merges(edges, nodes, node_count, self._volume))
        ).count():
            relabelled_edges = _relabel_endpoints(
                edges, merges, merge_count
            ).selectExpr(*HIGH_TO_LOW_EDGE, "weight")
            edges = restage(
                edges,
                aggregate(relabelled_edges, _ENDPOINT_COLUMNS, weight="sum(weight)"),
            )
            relabelled_nodes = _join_nodes(
                nodes, merges, merge_count, "node", "name", "left"
            ).selectExpr(
                "coalesce(community, node) AS node",
                "IF(community IS NULL, name, NULL) AS name",
                "volume",
            )
            nodes = restage(
                nodes,
                aggregate(
                    relabelled_nodes, ["node"], name="max(name)", volume="sum(volume)"
                ),
            )
            node_count = node_count - merge_count
            levels = levels + 1
        release(edges)
        release(nodes)
        pointers = merge_log.rows()
        for _ in range(max(levels - 1, 0).bit_length()):
            pointers = restage(
                pointers,
                _relabel_nodes(pointers, "community", "node", pointers, self._size),
            )
        return restage(
            pointers,
            _relabel_nodes(self._alone, "community", "node", pointers, self._size),
        )

    def _appraised(self, assignment: DataFrame) -> tuple[DataFrame, float, float]:
        """Return the assignment with each node's ``best`` community and ``gain``, its modularity and the total gain."""
        volumes = aggregate(assignment, ["community"], volume="sum(degree)")
        with_volumes = _join_nodes(assignment, volumes, self._size, "community", "node")
        current = with_volumes.selectExpr(
            "node", "community AS option", "volume", "0 AS link"
        )
        directed_edges = self.edges.selectExpr(BIDIRECTIONAL_EDGES)
        adjacent = _join_nodes(
            directed_edges,
            current.withColumnRenamed("node", "target"),
            self._size,
            "target",
            "source",
        )
        adjacent = adjacent.selectExpr(
            "source AS node", "option", "volume", "1 AS link"
        )
        links = aggregate(
            union([adjacent, current]),
            ["node", "option"],
            links="sum(link)",
            volume="max(volume)",
        )
        candidates = _join_nodes(
            links, assignment, self._size, "node", "option"
        ).selectExpr(
            "*",
            "option = community AS is_own",
            f"links - degree / {self._volume} * (volume - IF(option = community, degree, 0)) AS fit",
        )
        nodes = aggregate(
            candidates,
            ["node", "name", "degree", "community"],
            best="max_by(option, struct(fit, is_own, option))",
            gain=f"2 * (max(fit) - max(fit) FILTER (WHERE is_own)) / {self._volume}",
            worth=f"max(links - degree / {self._volume} * volume) FILTER (WHERE is_own) / {self._volume}",
        )
        nodes = stage(nodes)
        return (
            nodes,
            *nodes.selectExpr(
                "coalesce(sum(worth), 0)", "coalesce(sum(gain), 0)"
            ).first(),
        )

    def refined(self, assignment: DataFrame) -> DataFrame:
        """Move nodes to their best community until modularity converges.

        Simultaneous moves can conflict, so the fraction of nodes moved is halved when the gain is lower than expected.
        """
        nodes, modularity, total_gain = self._appraised(assignment)
        release(assignment)
        attempt, sample_divisor = 0, 1
        while total_gain / sample_divisor >= TOLERANCE:
            attempt += 1
            community = f"IF(pmod(xxhash64(node, {attempt}), {sample_divisor}) = 0, best, community) AS community"
            trial = self._appraised(
                nodes.selectExpr("node", "name", "degree", community)
            )
            if trial[1] - modularity < total_gain / sample_divisor / 4:
                sample_divisor *= 2
            release(nodes if trial[1] > modularity else trial[0])
            if trial[1] > modularity:
                nodes, modularity, total_gain = trial
        return nodes.select("node", "name", "degree", "community")

    def inner_edges(self, assignment: DataFrame) -> DataFrame:
        labelled_edges = self.edges.selectExpr("*", "source AS one", "target AS other")
        labelled_edges = _relabel_nodes(
            labelled_edges, "one", "target", assignment, self._size
        )
        return _relabel_nodes(
            labelled_edges, "other", "source", assignment, self._size
        ).filter("one = other")

    def named(self, components: DataFrame) -> DataFrame:
        """Map the numeric ids in (node, component) back to node names, returning (node, community)."""
        names = self._alone.select("node", "name")
        members = _join_nodes(components, names, self._size, "node", "component")
        members = _join_nodes(
            members,
            names.toDF("component", "community"),
            self._size,
            "component",
            "node",
        )
        return members.selectExpr("name AS node", "community")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return (node, community) for every node except the lowest in each community.

    ``edges`` must be the staged output of ``to_undirected``. Every community is connected and is identified by its
    lowest node.
    """
    graph = _Graph(edges)
    assignment = graph.refined(graph.merged())
    components = connected_components(graph.inner_edges(assignment))
    release(graph.edges)
    return graph.named(components)
