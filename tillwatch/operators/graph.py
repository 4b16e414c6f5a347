"""Graph algorithms whose number of Spark passes does not grow with path length on typical graphs.

Every pass is materialized to a table, so losing an executor costs at most one pass.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tillwatch.functions import arrays
from tillwatch.functions.arrays import (
    find_component_roots,
    concat_ranges,
    rebatch_by_key,
)
from tillwatch.functions.columns import aliased_columns
from tillwatch.operators.keyed import lookup_join, union_all
from tillwatch.storage.scratch import materialize

# Pickle the task code by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arrays)

# Maximum number of edges, or memberships of one component, to process in a single task.
MAX_TASK_GRAPH_SIZE = 1_000_000

_LABELS_SCHEMA = "node bigint, component bigint"
_SEARCH_GROUP_ROWS = 200_000


def find_connected_components(
    memberships: DataFrame, max_task_size: int = MAX_TASK_GRAPH_SIZE
) -> DataFrame:
    """Label the nodes of `(node, link)` rows that share a link with the smallest node in their component.

    The members of a link are connected to one hub node rather than pairwise.
    """
    hubs = memberships.groupBy("link").agg(*aliased_columns(other="min(node)"))
    return find_components_from_edges(
        lookup_join(memberships, hubs, "link").where("node != other"), max_task_size
    )


def find_components_from_edges(
    edges: DataFrame, max_task_size: int = MAX_TASK_GRAPH_SIZE
) -> DataFrame:
    """Label both endpoints of `(node, other)` edges with the smallest node in their `component`.

    In each pass, every task merges the nodes connected by its own edges, and the graph is contracted.
    Representatives are chosen by a hash that is reseeded on each pass, so the graph shrinks by a
    constant factor per pass. The last pass runs in one task, once at most `max_task_size` edges remain.
    """
    edges = materialize(edges.select("node", "other"))
    labels_by_pass: list[DataFrame] = []
    while edges.count() > max_task_size:
        labels_by_pass.append(
            materialize(_merge_neighbours(edges, draw=len(labels_by_pass)))
        )
        edges = materialize(_contract_edges(edges, labels_by_pass[-1]))

    ranked_by_id = _symmetrise_edges(edges.coalesce(1)).selectExpr(
        "*", "node AS lot", "other AS other_lot"
    )
    labels = ranked_by_id.mapInArrow(_merge_within_task, _LABELS_SCHEMA)
    for pass_labels in reversed(labels_by_pass):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        labels = lookup_join(pass_labels, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    labels = materialize(labels)
    if not labels_by_pass:
        return labels
    min_nodes = labels.groupBy("component").agg(*aliased_columns(smallest="min(node)"))
    return lookup_join(labels, min_nodes, "component").selectExpr(
        "node", "smallest AS component"
    )


def find_nearest_seeds(
    memberships: DataFrame, seeds: DataFrame, max_task_size: int = MAX_TASK_GRAPH_SIZE
) -> DataFrame:
    """Return each reachable node's nearest `seed` and its distance in `hops`, breaking ties by smallest seed.

    Components of up to `max_task_size` memberships are searched entirely within one task, in bounded
    batches. Larger components use a distributed search that advances one hop per pass.
    """
    labelled = lookup_join(
        memberships, find_connected_components(memberships, max_task_size), "node"
    )
    labelled = materialize(
        lookup_join(
            labelled, seeds.selectExpr("node", "true AS is_seed"), "node"
        ).fillna({"is_seed": False})
    )
    sizes = labelled.groupBy("component").agg(
        *aliased_columns(size="count(*)", has_seed="bool_or(is_seed)")
    )
    reachable = lookup_join(labelled, sizes.where("has_seed"), "component", "inner")

    small_components = (
        reachable.where(f"size <= {max_task_size}")
        .drop("size")
        .repartition("component")
    )
    results = [
        seeds.selectExpr("node", "0 AS hops", "node AS seed"),
        small_components.sortWithinPartitions("component").mapInArrow(
            _search_components, "node bigint, hops int, seed bigint"
        ),
    ]
    if not sizes.where(f"has_seed AND size > {max_task_size}").isEmpty():
        results += _search_with_joins(
            materialize(reachable.where(f"size > {max_task_size}"))
        )
    return union_all(results)


def compute_personalised_pagerank(
    edges: DataFrame, source: str, target: str, steps: int, restart_prob: float
) -> DataFrame:
    """Run personalised PageRank on a bipartite graph and return the `target` nodes with their `score`.

    `edges` has one row per `source` and `target` pair, with the source's `start` value; target
    nodes start at zero. Scores alternate sides at every step, so only the side that ends up at the
    targets is computed, which halves the work. The result also includes each node's `degree` and
    `marked`, the number of its edges with a positive start value.
    """
    if steps < 1:
        raise ValueError("scores need at least one step to reach the targets")

    def propagate(
        nodes: DataFrame, from_column: str, to_column: str, restart_term: str
    ) -> DataFrame:
        contributions = lookup_join(
            edges, nodes.selectExpr(from_column, "score / degree AS share"), from_column
        )
        score = f"{restart_term} + {1 - restart_prob}D * sum(share)"
        return contributions.groupBy(to_column).agg(
            *aliased_columns(
                degree="count(*)", marked="count_if(start > 0)", score=score
            )
        )

    # With an even number of steps, the first propagates the targets' zero scores, leaving only the restart term.
    restart_sql = f"{restart_prob}D * max(start)"
    sources = edges.groupBy(source).agg(
        *aliased_columns(
            degree="count(*)", score="max(start)" if steps % 2 else restart_sql
        )
    )
    targets = propagate(sources, source, target, "0")
    for _ in range((steps - 1) // 2):
        targets = propagate(
            propagate(targets, target, source, restart_sql), source, target, "0"
        )
    return targets


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _merge_neighbours(edges: DataFrame, draw: int) -> DataFrame:
    rebalanced = _symmetrise_edges(edges).hint("rebalance", "node")
    with_priorities = rebalanced.selectExpr(
        "*", f"xxhash64(node, {draw}) AS lot", f"xxhash64(other, {draw}) AS other_lot"
    )
    labels = with_priorities.mapInArrow(_merge_within_task, _LABELS_SCHEMA)
    # A high-degree node can be split across tasks; the label from any of them is valid.
    return labels.groupBy("node").agg(*aliased_columns(component="min(component)"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("node", "other"):
        edges = lookup_join(
            edges,
            labels.selectExpr(f"node AS {endpoint}", f"component AS {endpoint}_merged"),
            endpoint,
        )
    endpoints = aliased_columns(
        node="greatest(node_merged, other_merged)",
        other="least(node_merged, other_merged)",
    )
    return edges.where("node_merged != other_merged").select(endpoints).distinct()


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the lowest priority value (`lot`) in its partition-local component."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    node, other, priority, other_priority = (
        column.to_numpy() for column in pa.Table.from_batches(non_empty_batches).columns
    )
    ids, first_indices, endpoints = np.unique(
        np.concatenate([node, other]), return_index=True, return_inverse=True
    )
    by_priority = np.argsort(
        np.concatenate([priority, other_priority])[first_indices], kind="stable"
    )
    sources, targets = np.split(np.argsort(by_priority)[endpoints], 2)
    roots = find_component_roots(np.arange(len(ids)), sources, targets)
    sources = np.unique(sources)
    yield pa.record_batch(
        {
            "node": ids[by_priority[sources]],
            "component": ids[by_priority[roots[sources]]],
        }
    )


def _search_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a multi-source breadth-first search on each batch of complete components."""
    for group in rebatch_by_key(batches, "component", _SEARCH_GROUP_ROWS):
        ids, nodes = np.unique(group["node"].to_numpy(), return_inverse=True)
        links = group["link"].dictionary_encode().indices.to_numpy()
        hops, seeds = _breadth_first_search(
            nodes,
            links,
            np.unique(nodes[group["is_seed"].to_numpy(zero_copy_only=False)]),
        )
        reached = hops > 0
        yield pa.record_batch(
            {"node": ids[reached], "hops": hops[reached], "seed": ids[seeds[reached]]}
        )


def _breadth_first_search(
    nodes: np.ndarray, links: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's hop count (negative if unreachable) and nearest seed, breaking ties by smallest seed.

    Nodes and links, each indexed from 0, form a bipartite graph in which one hop is two steps.
    """
    node_count = nodes.max() + 1
    sources = np.concatenate([nodes, links + node_count])
    targets = np.concatenate([links + node_count, nodes])
    targets = targets[np.argsort(sources)]
    degrees = np.bincount(sources)
    offsets = np.cumsum(degrees) - degrees

    distances = np.full(len(degrees), -1, np.int32)
    nearest = np.full(len(degrees), node_count)
    frontier, distances[seeds], nearest[seeds] = seeds, 0, seeds
    while len(frontier):
        neighbours = targets[concat_ranges(offsets[frontier], degrees[frontier])]
        unvisited = distances[neighbours] < 0
        np.minimum.at(
            nearest,
            neighbours[unvisited],
            np.repeat(nearest[frontier], degrees[frontier])[unvisited],
        )
        distances[neighbours[unvisited]] = distances[frontier[0]] + 1
        frontier = np.unique(neighbours[unvisited])
    return distances[:node_count] // 2, nearest[:node_count]


def _search_with_joins(memberships: DataFrame) -> list[DataFrame]:
    """Run a breadth-first search using joins. Each hop drops the visited links, which also removes visited nodes."""
    frontiers = [
        memberships.where("is_seed")
        .selectExpr("node", "0 AS hops", "node AS seed")
        .distinct()
    ]
    unvisited = memberships.select("node", "link")
    while not frontiers[-1].isEmpty():
        visited_links = (
            lookup_join(unvisited, frontiers[-1], "node", "inner")
            .groupBy("link")
            .agg(*aliased_columns(seed="min(seed)"))
        )
        labelled = materialize(lookup_join(unvisited, visited_links, "link"))
        unvisited = labelled.where("seed IS NULL").drop("seed")
        next_frontier = (
            labelled.where("seed IS NOT NULL")
            .groupBy("node")
            .agg(*aliased_columns(hops=str(len(frontiers)), seed="min(seed)"))
            .join(frontiers[-1].select("node"), "node", "left_anti")
        )
        frontiers.append(materialize(next_frontier))
    return frontiers[1:]
