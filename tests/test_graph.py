"""Tests for connected components and distances on long chains, checked against a reference breadth-first search."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from tests.support import to_multiset, make_df
from tillwatch.functions.arrays import rebatch_by_key
from tillwatch.operators import graph

SCHEMA = "node bigint, link string"


def make_chain_graph(nodes) -> list[tuple]:
    return [(node, f"{pair}") for pair in pairwise(nodes) for node in pair]


def make_random_graph(seed: int, nodes: range, num_links: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (node, f"link {link}")
        for link in range(num_links)
        for node in rng.sample(nodes, rng.randint(2, 4))
    ]


def distances(memberships: list[tuple], source: int) -> dict[int, int]:
    distance_by_node, frontier = {source: 0}, {source}
    while frontier:
        links = {link for node, link in memberships if node in frontier}
        frontier = {node for node, link in memberships if link in links} - set(
            distance_by_node
        )
        distance_by_node |= dict.fromkeys(frontier, max(distance_by_node.values()) + 1)
    return distance_by_node


@pytest.mark.parametrize(
    "task_size", [10_000, 20], ids=["one pass", "edges scattered over tasks"]
)
def test_connected_components_of_chain_star_and_random_graphs(session_with, task_size):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": False})
    star = [
        (node, f"ray {leaf}") for leaf in range(2001, 2050) for node in (-(2**63), leaf)
    ]
    memberships = (
        make_chain_graph(range(400))
        + star
        + make_random_graph(1, range(1000, 1200), 60)
    )
    nodes_by_component = defaultdict(set)
    for node, component in graph.find_connected_components(
        make_df(spark, memberships, SCHEMA), task_size
    ).collect():
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for node, _ in memberships}
    )
    assert all(
        nodes == set(distances(memberships, min(nodes)))
        for nodes in nodes_by_component.values()
    )
    assert all(
        component == min(nodes) for component, nodes in nodes_by_component.items()
    )


@pytest.mark.parametrize(
    "length, task_size", [(300, 10_000), (9, 20)], ids=["inside tasks", "hop by hop"]
)
def test_nearest_seed_minimizes_distance_and_breaks_ties_by_lowest_id(
    spark, length, task_size
):
    memberships = (
        make_chain_graph(range(length))
        + make_random_graph(2, range(1000, 1060), 45)
        + make_chain_graph([5000, 5001])
    )
    seeds = [0, 8, 1003, 1017, 1040, 9999]
    candidates = sorted(
        (hops, seed, node)
        for seed in seeds
        for node, hops in distances(memberships, seed).items()
    )
    expected = {node: (node, hops, seed) for hops, seed, node in reversed(candidates)}
    seeds_df = make_df(spark, [(seed,) for seed in seeds], "node bigint")
    assert to_multiset(
        graph.find_nearest_seeds(
            make_df(spark, memberships, SCHEMA), seeds_df, task_size
        )
    ) == to_multiset(expected.values())


@pytest.mark.parametrize(
    "task_size", [22, 21], ids=["just fits a task", "just too large"]
)
def test_chain_distances_are_correct_at_task_size_boundary(spark, task_size):
    result_df = graph.find_nearest_seeds(
        make_df(spark, make_chain_graph(range(12)), SCHEMA),
        make_df(spark, [(0,)], "node bigint"),
        task_size,
    )
    assert to_multiset(result_df) == to_multiset((node, node, 0) for node in range(12))


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 50])
def test_rebatch_by_key_bounds_batch_size_without_splitting_components(batch_rows):
    keys = [key for key in range(40) for _ in range(9 if key == 7 else 4)]
    input_batches = pa.table({"component": keys}).to_batches(batch_rows)
    output_batches = [
        batch["component"].to_pylist()
        for batch in rebatch_by_key(input_batches, "component", rows=10)
    ]
    assert [key for batch in output_batches for key in batch] == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(output_batches)
    )
    assert max(map(len, output_batches)) < 10 + 9 + batch_rows
