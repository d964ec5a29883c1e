"""Inverted multi-index (Babenko and Lempitsky, 2012) for inner-product search.

Each half of a vector is quantised with its own codebook, and a cell is a pair of centroids. The
query-to-centroid distance is the negated inner product, so the distance to a cell is the sum of
two terms and a heap can yield the nearest cells without enumerating all of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized codebooks, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> Codebooks:
        """Fit a k-means codebook on each half of the sample vectors."""
        rng = np.random.default_rng(seed)
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(
            *(
                _fit_kmeans(half, min(num_centroids, len(sample)), rng)
                for half in halves
            )
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of cells, one per centroid pair."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.split(vectors, [self.first.shape[1]], axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of the query to the centroids of its codebook."""
        midpoint = self.first.shape[1]
        return -(self.first @ query[:midpoint]), -(self.second @ query[midpoint:])

    def nearest_cells(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in order of distance, using the multi-sequence algorithm."""
        distances = self.distances(query)
        row_order, column_order = (
            np.argsort(half, kind="stable").tolist() for half in distances
        )
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        num_columns = len(column_order)
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_order[row] * num_columns + column_order[column]
            if column + 1 < num_columns:
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_order):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        fallback_centroids = points[rng.integers(len(points), size=num_clusters)]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), fallback_centroids)
    return centroids
