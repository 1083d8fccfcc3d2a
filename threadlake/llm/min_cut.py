"""Minimum-cost binary labelling of a small graph's nodes, using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut; ties go to the sink side.

    A positive terminal capacity is a node's capacity from the source, and a negative one is its
    capacity to the sink. Edges are undirected `(u, v, capacity)` tuples.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Once a node cannot reach the sink it never will, so later searches skip it.
    source_side = [False] * len(terminal_residual)
    for start in range(len(terminal_residual)):
        while terminal_residual[start] > 0 and not source_side[start]:
            end, predecessors = _find_augmenting_path(
                start, terminal_residual, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path = [(predecessors[end], end)]
            while (node := path[-1][0]) != start:
                path.append((predecessors[node], node))
            flow = min(
                terminal_residual[start],
                -terminal_residual[end],
                *(residual[a][b] for a, b in path),
            )
            terminal_residual[start] -= flow
            terminal_residual[end] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    terminal_residual: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[int | None, dict[int, int]]:
    """Return the nearest node with residual capacity to the sink, or None, and the BFS tree."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if terminal_residual[neighbour] < 0:
                    return neighbour, predecessors
                queue.append(neighbour)
    return None, predecessors
