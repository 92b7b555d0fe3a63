"""The small, in-memory part of a vector index: centroids of balanced clusters, and a graph for searching them."""

import numpy as np

_SPLIT_ITERATIONS = 6
_GRAPH_NEIGHBOURS = 24
_EXPANSIONS_PER_STEP = 4
_DISTANCES_PER_BLOCK = 2**21


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances using one matrix product. Fast, but rounding error grows with the norms."""
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def row_blocks(num_rows: int, num_columns: int) -> list[slice]:
    """Split the rows of a matrix into blocks that are small enough to compute in memory."""
    block_rows = max(_DISTANCES_PER_BLOCK // max(num_columns, 1), 1)
    return [
        slice(start, start + block_rows) for start in range(0, num_rows, block_rows)
    ]


def find_nearest_targets(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    indices = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    for block in row_blocks(len(points), len(targets)):
        squared = squared_distances(points[block], targets)
        nearest = np.argpartition(squared, k - 1, axis=1)[:, :k]
        indices[block] = np.take_along_axis(
            nearest, np.take_along_axis(squared, nearest, 1).argsort(axis=1), 1
        )
        distances[block] = np.sqrt(np.take_along_axis(squared, indices[block], 1))
    return indices, distances


def balanced_clusters(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    """Return each cluster's row indices, using bisecting k-means with cluster sizes that differ by at most one."""
    if num_clusters == 1:
        return [np.arange(len(points))]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[len(points) // 2] - points.mean(axis=0)
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argpartition(points @ direction, split_index)
        lower = points[order[:split_index]]
        upper = points[order[split_index:]]
        direction = upper.mean(axis=0) - lower.mean(axis=0)
    halves = (order[:split_index], lower, num_clusters // 2), (
        order[split_index:],
        upper,
        num_clusters - num_clusters // 2,
    )
    return [
        indices[cluster]
        for indices, half, num_subclusters in halves
        for cluster in balanced_clusters(half, num_subclusters)
    ]


def balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the mean of each cluster from ``balanced_clusters``."""
    return np.array(
        [
            points[cluster].mean(axis=0)
            for cluster in balanced_clusters(points, num_clusters)
        ]
    )


def homes(
    points: np.ndarray, centroids: np.ndarray, most: int, closure: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``most`` nearest centroids, and a mask of those the point is assigned to.

    A point is assigned to its nearest centroid and to any within ``closure`` times that distance. A centroid is pruned
    if it is closer to an already assigned centroid than to the point, since a query that probes it usually probes the
    assigned one too.
    """
    nearest, distances = find_nearest_targets(points, centroids, most)
    is_assigned = distances <= closure * distances[:, :1]
    for rank in range(1, nearest.shape[1]):
        centroid_distances = np.linalg.norm(
            centroids[nearest[:, :rank]] - centroids[nearest[:, rank, None]], axis=2
        )
        is_assigned[:, rank] &= ~(
            is_assigned[:, :rank] & (centroid_distances < distances[:, rank, None])
        ).any(axis=1)
    is_assigned[:, 0] = True
    return nearest, is_assigned


class CentroidGraph:
    """A nearest-neighbour graph over centroids, with a few long-range links that make every node reachable."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        num_nodes = len(centroids)
        strides = 4 ** np.arange(max(num_nodes.bit_length() // 2, 1))
        long_range_links = (np.arange(num_nodes)[:, None] + strides) % num_nodes
        self._links = np.hstack(
            [
                find_nearest_targets(centroids, centroids, _GRAPH_NEIGHBOURS + 1)[0],
                long_range_links,
            ]
        )
        self._entries = np.arange(0, num_nodes, max(num_nodes // 32, 1))

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam_width`` nearest centroids that beam search finds for each query, and their distances."""
        beam_width = min(beam_width, len(self.centroids))
        nodes = np.empty((len(queries), beam_width), np.int64)
        distances = np.empty((len(queries), beam_width))
        values_per_step = (
            _EXPANSIONS_PER_STEP * self._links.shape[1] * self.centroids.shape[1]
        )
        for block in row_blocks(
            len(queries), max(len(self.centroids), values_per_step)
        ):
            nodes[block], distances[block] = self._search_block(
                queries[block], beam_width
            )
        return nodes, distances

    def _search_block(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        nodes, distances, unexpanded = (
            np.zeros((len(queries), 0), dtype) for dtype in (np.int64, float, bool)
        )
        candidates = np.tile(self._entries, (len(queries), 1))
        while True:
            candidates.sort(axis=1)
            is_new = ~visited[rows, candidates]
            is_new[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
            visited[rows, candidates] = True
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.linalg.norm(
                queries[is_new.nonzero()[0]] - self.centroids[candidates[is_new]],
                axis=1,
            )

            beam = [
                np.hstack(pair)
                for pair in (
                    (nodes, candidates),
                    (distances, candidate_distances),
                    (unexpanded, is_new),
                )
            ]
            best = beam[1].argsort(axis=1, kind="stable")[:, :beam_width]
            nodes, distances, unexpanded = (array[rows, best] for array in beam)
            if not unexpanded.any():
                return nodes, distances
            to_expand = (~unexpanded).argsort(axis=1, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            unexpanded[rows, to_expand] = False
            candidates = self._links[nodes[rows, to_expand]].reshape(len(queries), -1)
