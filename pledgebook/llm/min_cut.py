"""Minimum-cost binary labelling of graph nodes via a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def find_source_side(
    source_capacities: Sequence[int],
    sink_capacities: Sequence[int],
    edges: Iterable[tuple[int, int, int]],
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    Every node has a capacity from the source and one to the sink, and edges are undirected. Direct source-node-sink
    paths are saturated first. Each node's remaining supply is then pushed to the sink along shortest augmenting paths.
    If there is no such path, all reachable nodes are assigned to the source side and skipped in later searches.
    """
    supply = [
        inflow - outflow
        for inflow, outflow in zip(source_capacities, sink_capacities, strict=True)
    ]
    residual = [Counter() for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment(start, end, predecessors, supply, residual)
    return on_source_side


def _find_augmenting_path(
    start: int, supply: list[int], residual: list[Counter], on_source_side: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with an unsaturated edge to the sink."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            return predecessors, node
        for neighbour, capacity in residual[node].items():
            if (
                capacity > 0
                and neighbour not in predecessors
                and not on_source_side[neighbour]
            ):
                predecessors[neighbour] = node
                queue.append(neighbour)
    return predecessors, None


def _augment(
    start: int,
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[Counter],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(
        supply[start], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[start] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
