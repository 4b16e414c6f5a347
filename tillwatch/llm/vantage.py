"""Vantage-point trees that find all pairs of 64-bit fingerprints within a Hamming distance.

Each node partitions points by distance to a vantage point. By the triangle inequality, the distances of
two close points differ by at most the radius. The inner branch extends to a threshold and the outer branch
starts one radius below it, so together they contain every close pair and can be searched independently.

The main cost is the overlap between branches at each level, which drops quickly as the radius decreases.
Points that differ in at most three bits differ in at most one bit in one of their two halves. We therefore
build one tree per half (a bit band) with a radius of one, rather than a single tree with a radius of three.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np

from tillwatch.functions.arrays import (
    find_component_roots,
    lengths_to_offsets,
    concat_ranges,
)
from tillwatch.llm.words import mix64

_ALL_BITS = 2**64 - 1
_LEAF_SIZE = 192
_VANTAGE_CANDIDATES = 8
_COMPARISONS_PER_STEP = 1 << 20
# Fraction of pairs left after a split: below `_GOOD_SHARE` stops the search early, below `_USEFUL_SHARE` is required.
_GOOD_SHARE, _USEFUL_SHARE = 0.75, 0.95


class BitBand(NamedTuple):
    """The bit mask a tree computes distances on, and the maximum Hamming distance of a pair within that mask."""

    mask: int
    radius: int


class Split(NamedTuple):
    """A split by distance to `vantage`: up to `threshold` is the inner branch, above `threshold - radius` the outer."""

    vantage: int
    mask: int
    radius: int
    threshold: int


def build_bit_bands(max_distance: int) -> list[BitBand]:
    """Partition the bits into bands so that every close pair differs by at most one bit in at least one band."""
    num_bands = max_distance // 2 + 1
    return [
        BitBand(
            sum(1 << bit for bit in range(i, 64, num_bands)), max_distance // num_bands
        )
        for i in range(num_bands)
    ]


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, fitted to a sample, whose leaves are the shards that tasks search.

    The root is node 0. `inner` holds the index of each node's inner child, or 0 for a leaf; the outer child has
    the next index. A leaf that cannot be split is hash-partitioned into `blocks`, with one shard per pair of blocks.
    """

    splits: np.ndarray
    inner: np.ndarray
    blocks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, band: BitBand, max_distance: int, leaf_samples: int
    ) -> "ShardTree":
        rng = np.random.default_rng(0)
        nodes = [np.sort(sample)]
        splits = []
        inner_children = []
        block_counts = []
        for node_id, points in enumerate(nodes):
            split = (
                _choose_split(points, band, max_distance, rng)
                if len(points) > leaf_samples
                else None
            )
            splits.append(split or Split(0, 0, 0, 0))
            inner_children.append(len(nodes) if split else 0)
            block_counts.append(
                0 if split else max(1, ceil(len(points) / leaf_samples))
            )
            nodes += (
                [points[branch_mask] for branch_mask in _get_split_masks(points, split)]
                if split
                else []
            )
            nodes[node_id] = None
        return cls(
            np.array(splits, np.uint64),
            np.array(inner_children),
            np.array(block_counts),
        )

    @property
    def shard_count(self) -> int:
        return int((self.blocks * (self.blocks + 1) // 2).sum())

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (shard ids, points) arrays such that any two points that are close in the tree's band share a shard."""
        shard_offsets = lengths_to_offsets(self.blocks * (self.blocks + 1) // 2)
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            block_counts = self.blocks[nodes]
            leaf_points = np.repeat(points, block_counts)
            leaves = np.repeat(nodes, block_counts)
            block_ids = (mix64(leaf_points) >> 1).view(np.int64) % self.blocks[leaves]
            low, high = np.sort(
                [block_ids, concat_ranges(np.zeros_like(block_counts), block_counts)],
                axis=0,
            )
            yield shard_offsets[leaves] + high * (high + 1) // 2 + low, leaf_points

            points = points[block_counts == 0]
            nodes = nodes[block_counts == 0]
            inner_mask, outer_mask = _get_split_masks(
                points, Split(*self.splits[nodes].T)
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )


def find_close_pairs(
    points: np.ndarray, band: BitBand, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of points within `max_distance` of each other, in batches of bounded size.

    Every such pair that is also within the band's radius is yielded at least once. There are no false positives.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := _choose_split(values, band, max_distance, rng)
        ):
            stack += [
                indices[branch_mask] for branch_mask in _get_split_masks(values, split)
            ]
            continue
        batch_size = _COMPARISONS_PER_STEP // (len(indices) + 1) + 1
        for start in range(0, len(indices), batch_size):
            is_close = (
                np.bitwise_count(
                    values[start : start + batch_size, None] ^ values[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(indices) - start)
            if (left < right).any():
                yield indices[start + left[left < right]], indices[
                    start + right[left < right]
                ]


def find_spanning_edges(
    points: np.ndarray, band: BitBand, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (point, root) edges of a forest with the same connected components as the close pairs."""
    roots = np.arange(len(points))
    pending_pairs = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for pairs in find_close_pairs(points, band, max_distance):
        pending_pairs.append(pairs)
        num_pending += len(pairs[0])
        if num_pending > _COMPARISONS_PER_STEP:
            roots = find_component_roots(roots, *np.hstack(pending_pairs))
            pending_pairs = pending_pairs[:1]
            num_pending = 0
    roots = find_component_roots(roots, *np.hstack(pending_pairs))
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return points[non_roots], points[roots[non_roots]]


def _get_split_masks(points: np.ndarray, split: Split) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count((points ^ split.vantage) & split.mask)
    return distances <= split.threshold, distances + split.radius > split.threshold


def _choose_split(
    points: np.ndarray, band: BitBand, max_distance: int, rng: np.random.Generator
) -> Split | None:
    """Return the sampled split that leaves the fewest pairs, trying all bits if the band gives no good split."""
    best_split, best_fraction = None, _USEFUL_SHARE
    for mask, radius in (band, BitBand(_ALL_BITS, max_distance)):
        for vantage in points[
            rng.integers(len(points), size=_VANTAGE_CANDIDATES)
        ].tolist():
            inner_fractions = np.cumsum(
                np.bincount(np.bitwise_count((points ^ vantage) & mask), minlength=65)
            ) / len(points)
            outer_fractions = (
                1 - np.concatenate([np.zeros(radius), inner_fractions])[:65]
            )
            pair_fractions = inner_fractions**2 + outer_fractions**2
            if pair_fractions.min() < best_fraction:
                best_split = Split(vantage, mask, radius, int(pair_fractions.argmin()))
                best_fraction = pair_fractions.min()
            if best_fraction < _GOOD_SHARE:
                return best_split
    return best_split
