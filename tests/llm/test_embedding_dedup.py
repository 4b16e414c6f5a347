"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

from dataclasses import replace

import numpy as np
import pytest

from tests.llm.support import (
    NO_BROADCAST,
    reference_components,
    sql,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillwatch.llm.crowds import DenseCells
from tillwatch.llm.embedding_dedup import SearchConfig, cluster_embeddings, fit_index
from tillwatch.llm.multi_index import MultiIndex
from tillwatch.llm.queries import (
    EMBEDDING_NEAR_DUPLICATES_SQL,
    embedding_near_duplicates,
)
from tillwatch.llm.tables import SCHEMAS


def make_clusters(
    sizes: list[int], noise: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vectors around random centroids, with binary labels. Noise of 0.14 puts pairs right at the threshold."""
    rng = np.random.default_rng(seed)
    centroids = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    vectors = (centroids + noise * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (len(centroids), 1)
    )
    return vectors.astype(np.float32), (rng.random(len(centroids)) < 0.1).astype(int)


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels == labels[:, None])
        & ~np.eye(len(normalized), dtype=bool)
    )


def make_embeddings_df(spark, vectors: np.ndarray, labels: np.ndarray):
    return table(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )


def test_traversal_visits_exactly_the_cells_within_slack_in_distance_order():
    vectors = np.random.default_rng(0).normal(size=(200, 7))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distance_matrix = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    for slack in (0, 3, 1000):
        rows, visited = np.hstack(list(index.traverse(vectors, slack)))
        for row, dists in enumerate(distance_matrix):
            assert (
                visited[rows == row].tolist()
                == np.argsort(dists)[: (dists <= dists.min() + slack).sum()].tolist()
            )


def test_meets_target_recall_near_threshold_without_false_positives(spark):
    vectors, labels = make_clusters(
        [2] * 600 + [6] * 100 + [1] * 1200, noise=0.13, seed=1
    )
    adjacency = brute_force_adjacency(vectors, labels)
    embeddings_df = make_embeddings_df(spark, vectors, labels)
    config = SearchConfig(cell_size=16)
    link_counts = np.array(
        [
            row.n_links
            for row in sorted(cluster_embeddings(embeddings_df, config).collect())
        ]
    )
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts.sum() >= 0.98 * adjacency.sum() > 1500

    low_recall_fit = fit_index(embeddings_df, replace(config, target_recall=0.93))
    nearest_cells = next(
        low_recall_fit.index.traverse(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
        )
    )[1]
    assert (
        adjacency & (nearest_cells == nearest_cells[:, None])
    ).sum() < 0.9 * adjacency.sum(), "the nearest cell alone must not be enough"
    assert (
        0.93 <= low_recall_fit.measured_recall < 0.98
        and low_recall_fit.measured_pairs > 100
    )


@pytest.mark.parametrize("noise", [0.001, 0.1], ids=["all alike", "some too far apart"])
def test_skewed_cluster_has_exact_link_counts_across_tiles(session_with, noise):
    vectors, labels = make_clusters([400, 30] + [1] * 700, noise, seed=2)
    vectors[100:200], labels[100:200] = vectors[0], labels[0]
    adjacency = brute_force_adjacency(vectors, labels)
    cluster_ids = reference_components(
        len(adjacency), zip(*np.nonzero(np.triu(adjacency)))
    )
    embeddings_df = make_embeddings_df(session_with(NO_BROADCAST), vectors, labels)
    actual = sorted(
        cluster_embeddings(
            embeddings_df, SearchConfig(target_recall=1, tile_size=24)
        ).collect()
    )
    assert actual == [
        (i, adjacency[i].sum(), cluster_id, cluster_id == i)
        for i, cluster_id in enumerate(cluster_ids)
    ]


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark):
    vectors, _ = make_clusters([500], noise=0.01, seed=3)
    members = [
        (0, 0, node, 1, vector, True) for node, vector in enumerate(vectors.tolist())
    ]
    schema = "space int, cell int, node bigint, copies bigint, embedding array<float>, is_home boolean"
    dense_cells = DenseCells(
        table(spark, members, schema), threshold=0.98, block_size=10
    )
    assert dense_cells.tiles().isEmpty()
    assert sorted(dense_cells.core_links().collect()) == [
        (node, 0, 499) for node in range(500)
    ]


def test_handles_edge_case_rows(spark):
    def unit_vector(degrees: float) -> list[float]:
        return [np.cos(np.radians(degrees)), np.sin(np.radians(degrees)), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        *([1.0, x, 0.0] for x in (None, np.nan, np.inf, -np.inf)),
    ] * 2
    cases = [
        *((100 + i, vector, 1, 0, 100 + i) for i, vector in enumerate(invalid_vectors)),
        *((vec_id, unit_vector(0), None, 0, vec_id) for vec_id in (1, 2)),
        (3, unit_vector(0), 2, 0, 3),
        (9, unit_vector(0), 1, 1, 4),
        (None, unit_vector(11.4), 1, 2, 4),
        (4, unit_vector(22.8), 1, 1, 4),
        (5, unit_vector(34.4), 1, 0, 5),
        *[(6, [0.0, 0.0, 1e-300], 1, 2, 6)] * 2,
        (7, [0.0, -0.0, 1e300], 1, 2, 6),
        *(
            (vec_id, [1.0, 0.0, 0.0, 0.0, value], 1, 1, 10)
            for vec_id, value in [(10, 0.0), (11, 0.1)]
        ),
        *((vec_id, [value], 1, 1, 12) for vec_id, value in [(12, 1.0), (13, 2.0)]),
    ]
    embeddings_df = table(
        spark,
        [case[:3] for case in cases],
        "vec_id bigint, embedding array<double>, label int",
    )
    actual_df = cluster_embeddings(
        with_conflicting_columns(embeddings_df, "node", "cell", "n_links", "content")
    )
    assert to_multiset(actual_df) == to_multiset(
        (vec_id, n_links, cluster_id, vec_id == cluster_id)
        for vec_id, _, _, n_links, cluster_id in cases
    )


def test_handles_empty_table(spark):
    assert cluster_embeddings(table(spark, [], SCHEMAS["embeddings"])).collect() == []


def test_sample_embeddings_match_reference_sql(spark, small_tables):
    assert to_multiset(embedding_near_duplicates(spark, small_tables)) == to_multiset(
        sql(small_tables, EMBEDDING_NEAR_DUPLICATES_SQL)
    )
