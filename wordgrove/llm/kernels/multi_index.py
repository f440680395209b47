"""Inverted multi-index kernels: product quantisation, cell traversal and candidate reranking."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordgrove.llm.kernels.batches import run_offsets

KMEANS_ROUNDS = 12
ROWS_AT_ONCE = 2048


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized codebooks for the two halves of a vector. A cell is a pair of centroids."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> Codebooks:
        """Run k-means on each half of the vectors. The sample must be in random order."""
        return cls(*(_k_means(half, n_centroids) for half in _split_halves(sample)))

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = map(
            _nearest_centroids, _split_halves(vectors), (self.first, self.second)
        )
        return (first * len(self.second) + second).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negated inner product with each centroid of each codebook.

        A cell's distance is the sum of its two centroid distances.
        """
        first, second = _split_halves(query)
        return -(self.first @ first), -(self.second @ second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first (multi-sequence algorithm, Babenko and Lempitsky 2012)."""
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        first, second = (np.sort(half).tolist() for half in distances)
        n = len(columns)
        frontier = [(first[0] + second[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield rows[i] * n + columns[j]
            if j + 1 < n:
                heapq.heappush(frontier, (first[i] + second[j + 1], i, j + 1))
            if j == 0 and i + 1 < n:
                heapq.heappush(frontier, (first[i + 1] + second[0], i + 1, 0))


def scores_in_cells(
    queries: np.ndarray,
    probe_cells: pa.ChunkedArray,
    vectors: np.ndarray,
    cells: np.ndarray,
) -> np.ndarray:
    """Compute each query's inner products with the vectors in the cells it probes.

    All other scores are -inf. ``cells`` must be sorted in ascending order.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf)
    probes = pc.list_flatten(probe_cells).to_numpy()
    order = np.argsort(probes, kind="stable")
    query_indices = pc.list_parent_indices(probe_cells).to_numpy()[order]
    probes = probes[order]
    for start, stop in pairwise(run_offsets(probes)):
        query_rows = query_indices[start:stop]
        cell = probes[start]
        entries = slice(*np.searchsorted(cells, [cell, cell + 1]))
        scores[query_rows, entries] = queries[query_rows] @ vectors[entries].T
    return scores


def top_k_matches(
    scores: np.ndarray, queries: pa.Table, entries: pa.Table, k: int
) -> pa.Table:
    """Return ``query_id``, ``id``, ``cell`` and ``score`` for each query's top ``k`` matches.

    Self-matches are excluded. Rounding in a matrix product depends on position, so identical
    vectors can score differently. Candidates in or near the top ``k`` are therefore rescored with
    a fixed summation order, which makes ties exact.
    """
    left = as_matrix(queries["vector"])
    right = as_matrix(entries["vector"])
    cutoff_index = max(scores.shape[1] - k - 1, 0)
    tolerance = 1e-12 * np.abs(left).sum(axis=1) * np.abs(right).max()
    threshold = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index] - tolerance
    rows, columns = np.nonzero((scores >= threshold[:, None]) & (scores > -np.inf))
    stable_scores = sum(a[rows] * b[columns] for a, b in zip(left.T, right.T))
    pairs = entries.select(["id", "cell"]).take(columns)
    pairs = pairs.add_column(0, "query_id", queries["id"].take(rows))
    pairs = pairs.append_column("score", [stable_scores]).append_column("row", [rows])
    pairs = pairs.filter(pc.not_equal(pairs["query_id"], pairs["id"]))
    pairs = pairs.sort_by(
        [("row", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    rows = pairs["row"].to_numpy()
    return pairs.filter(
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ).drop_columns("row")


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.array_split(points, len(points) // ROWS_AT_ONCE + 1)
    return np.concatenate(
        [(half_norms - block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(KMEANS_ROUNDS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
