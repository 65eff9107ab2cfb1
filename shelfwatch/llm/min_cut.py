"""Binary labelling with smoothness costs, solved exactly as a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises its total gain minus the weight of the edges it cuts.

    A positive gain is the capacity of an arc from the source, a negative gain is the capacity of an arc to the sink,
    and each edge (node, node, weight) is undirected. Each node's excess is pushed along shortest augmenting paths to
    nodes with remaining sink capacity. When a search finds no such path, every node it visited is permanently assigned
    to the source side and skipped afterwards, which keeps searches local.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for left, right, weight in edges:
        residual[left][right] = residual[right][left] = (
            residual[left].get(right, 0) + weight
        )
    on_source_side = [False] * len(gains)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and not on_source_side[neighbour]
                    and neighbour not in parents
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            on_source_side[node] = True
        return []

    for start in range(len(gains)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side
