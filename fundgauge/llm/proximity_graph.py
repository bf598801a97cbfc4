"""Clustering, robust pruning and greedy search on a single bounded block of unit vectors.

The graph and its range search follow Subramanya et al. (2019).
"""

import numpy as np

from fundgauge.llm.text import concat_ranges, sorted_unique

_CHUNK_SIZE = 256


def select_separated_points(points: np.ndarray, threshold: float) -> np.ndarray:
    """Greedily select points with cosine similarity below ``threshold`` to all earlier picks."""
    is_similar = points @ points.T >= threshold
    selected = np.zeros(len(points), bool)
    for i in range(len(points)):
        selected[i] = not is_similar[i, selected].any()
    return points[selected]


def fit_centroids(
    sample: np.ndarray,
    num_clusters: int,
    max_similarity: float,
    num_iterations: int = 10,
) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows of a shuffled ``sample``.

    The centroids have pairwise cosine similarity below ``max_similarity``, which avoids splitting
    a dense group of near-duplicates across clusters.
    """
    centroids = select_separated_points(sample[:num_clusters], max_similarity)
    for _ in range(num_iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest_neighbours(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return select_separated_points(centroids, max_similarity)


def nearest_neighbours(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest targets for each point, most similar first."""
    k = min(k, len(targets))
    results = []
    for start in range(0, len(points), _CHUNK_SIZE):
        distances = -points[start : start + _CHUNK_SIZE] @ targets.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, 1), axis=1)
        results.append(np.take_along_axis(top_k, order, 1))
    return np.concatenate(results)


def robust_edges(
    points: np.ndarray, degree: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return bidirectional edges to each point's robust-pruned neighbours, sorted by source.

    Each point selects its nearest candidate, prunes the candidates that are ``alpha`` times closer
    to that neighbour than to the point, and repeats for up to ``degree`` neighbours. A few random
    long-range candidates keep search paths short.
    """
    points = points.astype(np.float32)
    random_candidates = np.random.default_rng(0).integers(
        len(points), size=(len(points), degree // 2)
    )
    candidates = np.hstack(
        [nearest_neighbours(points, points, 2 * degree), random_candidates]
    )
    adjacency = np.zeros((len(points), len(points)), bool)
    for start in range(0, len(points), _CHUNK_SIZE):
        chunk_candidates = candidates[start : start + _CHUNK_SIZE]
        rows = np.arange(len(chunk_candidates))
        vectors = points[chunk_candidates]
        distances = 1 - np.einsum("pcd,pd->pc", vectors, points[start + rows])
        distances[chunk_candidates == (start + rows)[:, None]] = np.inf
        for _ in range(degree):
            nearest = distances.argmin(axis=1)
            has_candidate = np.isfinite(distances[rows, nearest])
            adjacency[
                start + rows[has_candidate],
                chunk_candidates[rows, nearest][has_candidate],
            ] = True
            neighbour_distances = 1 - np.einsum(
                "pcd,pd->pc", vectors, vectors[rows, nearest]
            )
            distances[alpha**2 * neighbour_distances <= distances] = np.inf
            distances[rows, nearest] = np.inf
    return np.nonzero(adjacency | adjacency.T)


class ProximityGraph:
    """A graph in CSR layout: point ``i`` links to the next ``degrees[i]`` items of ``targets``."""

    def __init__(self, points: np.ndarray, degrees: np.ndarray, targets: np.ndarray):
        self.points = points.astype(np.float32)
        self.degrees, self.targets = degrees, targets
        self.firsts = np.cumsum(degrees) - degrees
        self.medoid = int((self.points @ self.points.mean(axis=0)).argmax())

    def in_range(
        self, queries: np.ndarray, threshold: float, beam: int, own: bool
    ) -> np.ndarray:
        """Return a query-by-point mask of matches found with cosine similarity >= ``threshold``.

        Runs a greedy beam search from the medoid, and expands every match until no new ones are
        found. If ``own`` is set, query ``i`` is point ``i``, which is used as an extra entry point.
        """
        results = []
        for start in range(0, len(queries), _CHUNK_SIZE):
            chunk = queries[start : start + _CHUNK_SIZE].astype(np.float32)
            entry_points = np.zeros((len(chunk), len(self.points)), bool)
            entry_points[:, self.medoid] = True
            if own:
                np.fill_diagonal(entry_points[:, start:], True)
            results.append(self._search(chunk, entry_points, threshold, beam))
        return np.concatenate(results)

    def _search(
        self, queries: np.ndarray, visited: np.ndarray, threshold: float, beam: int
    ) -> np.ndarray:
        is_match = np.zeros_like(visited)
        query_idx, point_idx = np.nonzero(visited)
        best = np.zeros(
            0, [("query", int), ("point", int), ("cosine", float), ("open", bool)]
        )
        while len(query_idx) or best["open"].any():
            candidates = np.empty(len(query_idx), best.dtype)
            candidates["query"], candidates["point"] = query_idx, point_idx
            candidates["cosine"] = self._cosines(queries, query_idx, point_idx)
            candidates["open"] = candidates["cosine"] < threshold
            matches = candidates[~candidates["open"]]
            is_match[matches["query"], matches["point"]] = True

            best = np.concatenate([best, candidates])
            best = best[np.argsort(4 * best["query"] - best["cosine"])]
            best = best[
                np.arange(len(best)) - np.searchsorted(best["query"], best["query"])
                < beam
            ]
            frontier = np.flatnonzero(best["open"])
            to_expand = frontier[np.diff(best["query"][frontier], prepend=-1) != 0]
            best["open"][to_expand] = False

            expanded = np.concatenate([matches, best[to_expand]])
            degrees = self.degrees[expanded["point"]]
            neighbours = self.targets[
                concat_ranges(self.firsts[expanded["point"]], degrees)
            ]
            pairs = (
                np.repeat(expanded["query"], degrees) * len(self.points) + neighbours
            )
            pairs = sorted_unique(pairs[~visited.flat[pairs]])
            visited.flat[pairs] = True
            query_idx, point_idx = np.divmod(pairs, len(self.points))
        return is_match

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, point_idx: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(query_idx))
        chunk_size = max(1, (1 << 20) // queries.shape[1])
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            cosines[chunk] = np.einsum(
                "pd,pd->p", queries[query_idx[chunk]], self.points[point_idx[chunk]]
            )
        return cosines
