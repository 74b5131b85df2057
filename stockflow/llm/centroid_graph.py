"""The in-memory part of a vector index: balanced centroids and a proximity graph for nearest-centroid search.

All vectors are L2-normalized, so Euclidean distance and cosine distance give the same ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_DEGREE = 24
_SPLIT_PASSES = 8
_GRAPH_ROWS = 512


class CentroidGraph(NamedTuple):
    """Centroids and the indices of each centroid's neighbours."""

    centroids: np.ndarray
    neighbours: np.ndarray

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each vector's ``beam_width`` nearest centroids and their distances by beam search, nearest first."""
        n_centroids = len(self.centroids)
        entry_points = np.linspace(
            0,
            n_centroids,
            min(n_centroids, max(beam_width, math.isqrt(n_centroids))),
            endpoint=False,
        ).astype(int)
        visited = np.zeros((len(vectors), n_centroids), bool)
        visited[:, entry_points] = True
        distances = _cosine_to_euclidean(vectors @ self.centroids[entry_points].T)
        top_k = np.argsort(distances, axis=1)[:, :beam_width]
        beam = entry_points[top_k]
        distances = np.take_along_axis(distances, top_k, 1)
        is_open = np.ones(top_k.shape, bool)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            closest = is_open[active].argmax(axis=1)
            is_open[active, closest] = False
            neighbour_ids = self.neighbours[beam[active, closest]]
            is_new = ~visited[active[:, None], neighbour_ids]
            visited[active[:, None], neighbour_ids] = True
            new_distances = np.where(
                is_new,
                _cosine_to_euclidean(
                    np.einsum(
                        "ij,ikj->ik", vectors[active], self.centroids[neighbour_ids]
                    )
                ),
                np.inf,
            )
            top_k = np.argsort(np.hstack([distances[active], new_distances]), axis=1)[
                :, : beam.shape[1]
            ]
            for current, added in (
                (beam, neighbour_ids),
                (distances, new_distances),
                (is_open, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], added]), top_k, 1
                )
        return beam, distances

    def homes(
        self, vectors: np.ndarray, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector, posting list) assignments: the nearest list and others within ``ratio`` times its distance.

        A list is pruned if its centroid is closer to an already selected centroid than to the vector, since a search
        that probes one will also probe the other.
        """
        beam, distances = self.nearest(vectors, 3 * replicas)
        pairwise_distances = _cosine_to_euclidean(
            self.centroids[beam] @ self.centroids[beam].transpose(0, 2, 1)
        )
        selected = np.zeros(beam.shape, bool)
        for rank in range(beam.shape[1]):
            pruned = (
                selected & (pairwise_distances[:, rank] < distances[:, [rank]])
            ).any(axis=1)
            selected[:, rank] = (
                (distances[:, rank] <= ratio * distances[:, 0])
                & ~pruned
                & (selected.sum(axis=1) < replicas)
            )
        return np.nonzero(selected)[0], beam[selected]

    def probes(
        self, vectors: np.ndarray, min_lists: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, list) probes: the nearest ``min_lists`` and all within ``ratio`` times the best distance."""
        beam, distances = self.nearest(vectors, min_lists)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        query_ids = np.repeat(np.arange(len(vectors)), beam.shape[1])
        list_ids = beam.ravel()
        visited[query_ids, list_ids] = True
        probe_pairs = [(query_ids, list_ids)]
        while len(query_ids):
            frontier = []
            for neighbour_ids in self.neighbours[list_ids].T:
                flat_indices = np.unique(
                    (query_ids * visited.shape[1] + neighbour_ids)[
                        ~visited[query_ids, neighbour_ids]
                    ]
                )
                visited.flat[flat_indices] = True
                new_query_ids, new_list_ids = np.divmod(flat_indices, visited.shape[1])
                new_distances = _cosine_to_euclidean(
                    np.einsum(
                        "ij,ij->i", vectors[new_query_ids], self.centroids[new_list_ids]
                    )
                )
                frontier.append(
                    flat_indices[new_distances <= ratio * distances[new_query_ids, 0]]
                )
            query_ids, list_ids = np.divmod(np.concatenate(frontier), visited.shape[1])
            probe_pairs.append((query_ids, list_ids))
        return tuple(np.hstack(probe_pairs))


def build_centroid_graph(sample: np.ndarray, n_lists: int) -> CentroidGraph:
    """Split a sample into ``n_lists`` equal-sized clusters and connect each centroid to its nearest neighbours."""
    centroids = l2_normalize(np.array(list(_fit_balanced_centroids(sample, n_lists))))
    degree = min(_DEGREE, n_lists)
    neighbours = []
    for rows in np.array_split(np.arange(n_lists), math.ceil(n_lists / _GRAPH_ROWS)):
        similarities = centroids[rows] @ centroids.T
        similarities[np.arange(len(rows)), rows] = -np.inf
        # A ring through all centroids keeps the graph connected.
        similarities[np.arange(len(rows)), (rows + 1) % n_lists] = np.inf
        neighbours.append(
            np.argpartition(-similarities, degree - 1, axis=1)[:, :degree].astype(
                np.int32
            )
        )
    return CentroidGraph(centroids, np.vstack(neighbours))


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length and cast to float32. Zero rows stay zero."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _fit_balanced_centroids(
    points: np.ndarray, n_clusters: int
) -> Iterator[np.ndarray]:
    """Yield centroids by bisecting k-means, sizing each side of a split in proportion to its number of clusters."""
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_SPLIT_PASSES):
        points = points[np.argpartition(points @ direction, split_index)]
        direction = points[split_index:].mean(axis=0) - points[:split_index].mean(
            axis=0
        )
    yield from _fit_balanced_centroids(points[:split_index], n_clusters // 2)
    yield from _fit_balanced_centroids(
        points[split_index:], n_clusters - n_clusters // 2
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
