"""Codebooks and cell traversal for an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, so Euclidean distance and cosine similarity give the same nearest neighbours."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so squaring cannot overflow or underflow. Preserves cosine similarity."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )


@dataclass(frozen=True)
class Codebooks:
    """``size`` centroids for each half of a unit vector. A cell is a centroid pair with id ``first * size + second``."""

    halves: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "Codebooks":
        """Run k-means on each half of the sample's distinct vectors."""
        unique_vectors = (
            np.unique(l2_normalize(sample), axis=0)
            if len(sample)
            else np.zeros((1, sample.shape[1]))
        )
        size = min(size, len(unique_vectors))
        return cls(
            tuple(
                _k_means(half, size)
                for half in np.array_split(unique_vectors, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        return len(self.halves[0])

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the squared distance from every vector to every centroid, for each half."""
        return list(
            map(
                _squared_distances,
                np.array_split(l2_normalize(vectors), 2, axis=1),
                self.halves,
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (
            distances.argmin(axis=1) for distances in self.distances(vectors)
        )
        return first * self.size + second


def nearest_cells(first_dists: np.ndarray, second_dists: np.ndarray) -> Iterator[int]:
    """Lazily yield all cells from a heap, ordered by the sum of the query's distances to their two centroids.

    With both codebooks sorted by distance, a cell always follows its left neighbour, or the cell above if it is
    in the first column. The heap therefore holds at most one cell per row.
    """
    size = len(first_dists)
    rows = np.argsort(first_dists, kind="stable").tolist()
    columns = np.argsort(second_dists, kind="stable").tolist()
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    frontier = [(row_dists[0] + column_dists[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        yield rows[row] * size + columns[column]
        if column + 1 < size:
            heapq.heappush(
                frontier, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < size:
            heapq.heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm until an iteration reduces the error by less than 0.1%."""
    centroids, error = (
        points[np.random.default_rng(0).choice(len(points), n_clusters, replace=False)],
        np.inf,
    )
    while True:
        blocks = np.array_split(points, len(points) // 2048 + 1)
        labels = np.concatenate(
            [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        previous_error = error
        error = ((points - centroids[labels]) ** 2).sum()
        if error >= 0.999 * previous_error:
            return centroids
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
