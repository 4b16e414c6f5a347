"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the smallest source side.

    A positive terminal capacity connects a node to the source, and a negative one to the sink. Edges are
    undirected `(node, node, capacity)` tuples. Each iteration runs a breadth-first search from the source
    and pushes flow along every augmenting path found, until the sink is unreachable.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        reachable = [
            node for node, capacity in enumerate(terminal_residual) if capacity > 0
        ]
        parents: dict[int, int | None] = dict.fromkeys(reachable)
        for node in reachable:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    reachable.append(neighbour)
        end_nodes = [node for node in reachable if terminal_residual[node] < 0]
        if not end_nodes:
            return [node in parents for node in range(len(terminal_residual))]
        for end_node in end_nodes:
            _augment_path(terminal_residual, residual, parents, end_node)


def _augment_path(
    terminal_residual: list[int],
    residual: list[dict[int, int]],
    parents: dict[int, int | None],
    end_node: int,
) -> None:
    """Push the bottleneck flow to the sink along the BFS path ending at `end_node`."""
    path, start_node = [], end_node
    while (parent := parents[start_node]) is not None:
        # An upstream node with sink capacity remaining has already absorbed all the flow this path can carry.
        if terminal_residual[parent] < 0:
            return
        path.append((parent, start_node))
        start_node = parent
    flow = min(
        terminal_residual[start_node],
        -terminal_residual[end_node],
        *(residual[tail][head] for tail, head in path),
    )
    terminal_residual[start_node] -= flow
    terminal_residual[end_node] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
