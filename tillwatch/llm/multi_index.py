"""Inverted multi-index (Babenko and Lempitsky 2012): a grid of cells defined by one codebook per vector half."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_PASSES = 10
_DISTANCES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """A two-codebook index. Cell `i * size + j` pairs codeword `i` of `first` with codeword `j` of `second`.

    A vector's home cell is its nearest cell. Its excess for a cell is its squared distance to that
    cell minus its squared distance to its home cell.
    """

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, codebook_size: int) -> "MultiIndex":
        """Fit a k-means codebook of at most `codebook_size` codewords to each half of the sample vectors."""
        rng = np.random.default_rng(0)
        return cls(
            *(
                _fit_k_means(half, min(codebook_size, len(sample)), rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.first)

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def traverse(
        self, vectors: np.ndarray, slack: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on all vectors at once.

        Step `n` yields the indices of vectors whose `n`-th nearest cell has an excess of at most `slack`,
        along with those cell ids. With both codebooks sorted by distance, the first unvisited cell in
        each grid row is a candidate, and the nearest candidate is visited next.
        """
        row_excess, column_excess = self.excesses(vectors)
        row_codes = np.argsort(row_excess, kind="stable")
        column_codes = np.argsort(column_excess, kind="stable")
        sorted_row_excess = np.take_along_axis(row_excess, row_codes, axis=1)
        sorted_row_excess = sorted_row_excess[
            :, : (sorted_row_excess <= slack).sum(axis=1).max(initial=1)
        ]
        sorted_column_excess = np.take_along_axis(column_excess, column_codes, axis=1)
        sorted_column_excess = np.pad(
            sorted_column_excess, [(0, 0), (0, 1)], constant_values=np.inf
        )

        candidate_excess = sorted_row_excess.copy()
        next_column = np.zeros(sorted_row_excess.shape, np.int64)
        active = np.arange(len(vectors))
        row = np.zeros(len(vectors), np.int64)
        while len(active):
            column = next_column[active, row]
            yield active, row_codes[active, row] * self.size + column_codes[
                active, column
            ]
            next_column[active, row] += 1
            candidate_excess[active, row] = (
                sorted_row_excess[active, row]
                + sorted_column_excess[active, column + 1]
            )
            active = active[candidate_excess[active].min(axis=1) <= slack]
            row = candidate_excess[active].argmin(axis=1)

    def slack_to_meet(
        self, vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return, per index pair, the slack the vector with the lower home cell id needs to probe the other's home cell."""
        row_excess, column_excess = self.excesses(vectors)
        home_cells = row_excess.argmin(axis=1) * self.size + column_excess.argmin(
            axis=1
        )
        probe_indices = np.where(home_cells[left] < home_cells[right], left, right)
        row, column = np.divmod(
            np.maximum(home_cells[left], home_cells[right]), self.size
        )
        return row_excess[probe_indices, row] + column_excess[probe_indices, column]

    def excesses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per half, each vector's squared distance to every codeword minus that to its nearest codeword."""
        halves = zip(np.array_split(vectors, 2, axis=1), (self.first, self.second))
        distances = [_ranking_distances(half, codebook) for half, codebook in halves]
        return [
            half_distances - half_distances.min(axis=1, keepdims=True)
            for half_distances in distances
        ]


def _ranking_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    chunks = np.array_split(points, len(points) * n_clusters // _DISTANCES_PER_STEP + 1)
    for _ in range(_LLOYD_PASSES):
        assignments = np.concatenate(
            [_ranking_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_clusters)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
