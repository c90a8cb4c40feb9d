"""Quantizer for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantized independently. A *cell* is a pair of centroids, one per
half, and a vector's squared distance to a cell is the sum of the two halves' squared distances.
"""

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_STEPS = 12
_ROWS_PER_BATCH = 4_096
_CALIBRATION_QUERIES = 1_000


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length, avoiding intermediate overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, 1 + len(points) // _ROWS_PER_BATCH)
    return np.concatenate(
        [_centroid_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _bisection_codes(centroids: np.ndarray, weight: int) -> np.ndarray:
    """Recursively bisect the centroids along their principal axis and encode each one's path.

    A code is the weighted sum of the sides (0 or 1) taken at each split. The first split has weight
    ``weight``, and each later split has a quarter of the previous weight.
    """
    codes = np.zeros(len(centroids), np.int64)
    if len(centroids) > 1 and centroids.size:
        centered = centroids - centroids.mean(axis=0)
        principal_axis = np.linalg.svd(centered, full_matrices=False).Vh[0]
        for side, indices in enumerate(
            np.array_split(np.argsort(centered @ principal_axis), 2)
        ):
            codes[indices] = side * weight + _bisection_codes(
                centroids[indices], weight // 4
            )
    return codes


class Codebooks(NamedTuple):
    """Two equally sized sets of centroids, for the first and second half of the dimensions."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, centroids: int, rng: np.random.Generator
    ) -> "Codebooks":
        """Run k-means on each half of the dimensions. Requires at least ``centroids`` vectors."""
        return cls(
            *(
                _kmeans(half, centroids, rng)
                for half in np.array_split(unit_vectors, 2, axis=1)
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the nearest cell for each vector."""
        first, second = map(
            _nearest_centroids, np.array_split(unit_vectors, 2, axis=1), self
        )
        return first * len(self.second) + second

    def near_cells_together(self) -> np.ndarray:
        """Return all cells in Z-order, interleaving the bisection codes of the two codebooks."""
        first, second = (
            _bisection_codes(codebook, 4 ** len(codebook).bit_length())
            for codebook in self
        )
        return np.argsort(np.add.outer(2 * first, second), axis=None, kind="stable")

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest to ``query`` first. The heap holds only the search frontier."""
        distances = list(map(_centroid_distances, np.array_split(query, 2), self))
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        size = len(columns)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * size + columns[j]
            if j + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[i] + column_distances[j + 1], i, j + 1)
                )
            if j == 0 and i + 1 < size:
                heapq.heappush(
                    frontier, (row_distances[i + 1] + column_distances[0], i + 1, 0)
                )

    def probes_for(
        self, unit_vectors: np.ndarray, k: int, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate how many cells to probe to achieve ``recall`` of the ``k`` nearest neighbors.

        Calibrated by brute-force search over ``unit_vectors``. In a larger table, neighbors are
        closer and need fewer probes.
        """
        cells = self.cells(unit_vectors)
        top_n = min(k + 1, len(unit_vectors))
        query_ids = rng.permutation(len(unit_vectors))[:_CALIBRATION_QUERIES]
        neighbors = (
            np.argpartition(unit_vectors @ -unit_vectors[i], top_n - 1)[:top_n]
            for i in query_ids
        )
        target_cells = (cells[rows[rows != i]] for i, rows in zip(query_ids, neighbors))
        return self.probes_to_reach(unit_vectors[query_ids], target_cells, recall)

    def probes_to_reach(
        self, queries: np.ndarray, target_cells: Iterable[np.ndarray], recall: float
    ) -> int:
        """Return the probes per query needed to visit a fraction ``recall`` of the target cells."""
        ranks = []
        for query, cells in zip(queries, target_cells):
            distances = np.add.outer(
                *map(_centroid_distances, np.array_split(query, 2), self)
            ).ravel()
            ranks += [np.count_nonzero(distances <= distances[cell]) for cell in cells]
        return int(np.quantile(ranks or [1], recall, method="higher"))
