"""Tests comparing SimHash with a reference implementation and vantage-point trees with brute-force search."""

from itertools import product
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    random_text,
    reference_components,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillwatch.llm.queries import simhash_near_duplicates
from tillwatch.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    cluster_by_simhash,
)
from tillwatch.llm.vantage import ShardTree, find_close_pairs, build_bit_bands


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(points: np.ndarray, max_distance: int) -> set[tuple[int, int]]:
    return set(
        zip(
            *np.nonzero(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            )
        )
    )


def make_fingerprints(seed: int) -> np.ndarray:
    """Generate sorted fingerprints: isolated points, chains of up to five bit flips per step, and one dense cluster."""
    rng, points = Random(seed), {0, 2**64 - 1}
    for _ in range(500):
        points.add(point := rng.getrandbits(64))
        for _ in range(rng.randint(0, 6)):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            )
    points |= {rng.getrandbits(11) << 20 for _ in range(500)}
    return np.array(sorted(points), np.uint64)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4])
def test_sharded_search_matches_brute_force_regardless_of_sample(max_distance):
    points = make_fingerprints(max_distance)
    actual_pairs = set()
    for band in build_bit_bands(max_distance):
        shards, routed_points = map(
            np.concatenate,
            zip(*ShardTree.fit(points[::20], band, max_distance, 16).route(points)),
        )
        assert np.bincount(shards).max() < 0.4 * len(points)
        for shard in np.unique(shards):
            point_indices = np.searchsorted(
                points, np.sort(routed_points[shards == shard])
            )
            for left, right in find_close_pairs(
                points[point_indices], band, max_distance
            ):
                actual_pairs |= set(zip(point_indices[left], point_indices[right]))
    assert actual_pairs == brute_force_pairs(points, max_distance)


def test_block_partitioning_covers_all_pairs_in_unsplittable_cluster():
    points = np.arange(8, dtype=np.uint64)
    tree = ShardTree(
        np.zeros((1, 4), np.uint64), inner=np.array([0]), blocks=np.array([3])
    )
    shards, routed_points = next(tree.route(points))
    assert tree.shard_count == 6 > shards.max()
    assert (
        len(
            {
                pair
                for shard in range(6)
                for pair in product(routed_points[shards == shard], repeat=2)
            }
        )
        == 64
    )


def test_sharded_edges_preserve_connected_components(spark):
    points = make_fingerprints(9)
    index_by_point = {
        point: i for i, point in enumerate(points.view(np.int64).tolist())
    }
    edges = find_fingerprint_edges(
        table(spark, zip(index_by_point), "node bigint"), shard_size=300
    ).collect()
    reference_pairs = brute_force_pairs(points, 3)
    actual_pairs = [(index_by_point[src], index_by_point[dst]) for src, dst in edges]
    assert reference_components(len(points), actual_pairs) == reference_components(
        len(points), reference_pairs
    )
    assert len(edges) < len(reference_pairs) / 2


def test_sample_documents_match_reference(spark, medium_tables):
    documents = read_parquet_rows(medium_tables, "documents")
    doc_ids, fingerprints = zip(
        *sorted(
            (row["doc_id"], reference_fingerprint(row["text"])) for row in documents
        )
    )
    roots = reference_components(
        len(fingerprints), brute_force_pairs(np.array(fingerprints, np.uint64), 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", doc_ids[root])
        for doc_id, fingerprint, root in zip(doc_ids, fingerprints, roots)
    ]
    assert to_multiset(simhash_near_duplicates(spark, medium_tables)) == to_multiset(
        expected
    )
    assert len(set(roots)) < len(fingerprints)


def test_clusters_and_deduplicates_edge_case_rows(session_with):
    long_text = random_text(Random(0), 150_000)
    canonical_rows = [
        (0, None),
        *list(enumerate(EDGE_CASE_TEXTS))[3:],
        (20, "two shingles tie here"),
        (-5, long_text),
        (None, "alone"),
        (30, "again"),
    ]
    duplicate_rows = [
        (1, "", 0),
        (2, EDGE_CASE_TEXTS[2], 0),
        (21, "TWO\tshingles\x0btie\r\nhere", 20),
        (3, f"{long_text} more", -5),
        (None, "again", 30),
        (None, "alone", None),
        *[(30, "again", 30)] * 100,
        *((doc_id, "again", 30) for doc_id in range(100, 300)),
    ]
    rows = [
        *((doc_id, text, doc_id) for doc_id, text in canonical_rows),
        *duplicate_rows,
    ]
    documents_df = with_conflicting_columns(
        table(session_with(NO_BROADCAST), [row[:2] for row in rows]),
        "fingerprint",
        "key",
        "member",
    )
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in cluster_by_simhash(
            documents_df
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_fingerprint(text), canonical_id)
        for doc_id, text, canonical_id in rows
    )
    assert to_multiset(drop_near_duplicates(documents_df)) == to_multiset(
        (*row, *["clash"] * 4) for row in canonical_rows
    )


def test_handles_empty_input(spark):
    assert cluster_by_simhash(table(spark, [])).collect() == []
