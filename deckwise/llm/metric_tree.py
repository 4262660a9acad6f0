"""An M-tree for exact maximum inner product search (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so each vector is augmented with one extra coordinate that gives
all vectors the same norm. A smaller Euclidean distance to the query then means a larger inner
product (Bachrach et al., 2014), and the triangle inequality applies.
"""

import heapq
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np

PAGE_ENTRIES = 64

# Slack added to pruning bounds, relative to the maximum distance. Rounding error is far smaller.
_DISTANCE_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Leaf entries are vectors; internal entries each route to a child page."""

    leaf: bool
    targets: np.ndarray  # vector IDs or child page indices
    points: np.ndarray  # augmented vectors, with the extra coordinate first
    radii: np.ndarray  # covering radius of each entry's subtree
    to_parent: np.ndarray  # distance from each entry to the parent routing point


def build_tree(
    ids: np.ndarray, vectors: np.ndarray, capacity: int = PAGE_ENTRIES
) -> list[Page]:
    """Bulk-load pages of at most ``capacity`` entries by recursive clustering. The root is last."""
    if capacity < 4:
        raise ValueError(f"a page needs room for at least 4 entries, not {capacity}")
    squared_norms = np.square(vectors).sum(axis=1)
    augmented = np.column_stack((np.sqrt(squared_norms.max() - squared_norms), vectors))
    pages: list[Page] = []

    def build_subtree(indices: np.ndarray, parent_point: np.ndarray | None) -> int:
        is_leaf = len(indices) <= capacity
        if is_leaf:
            targets = ids[indices]
            points = augmented[indices]
            radii = np.zeros(len(indices))
        else:
            entries = [
                build_routing_entry(indices[cluster])
                for cluster in _cluster_points(augmented[indices], capacity)
            ]
            targets, points, radii = map(np.array, zip(*entries, strict=True))
        parent_distances = (
            np.zeros(len(points))
            if parent_point is None
            else _distances(points, parent_point)
        )
        pages.append(Page(is_leaf, targets, points, radii, parent_distances))
        return len(pages) - 1

    def build_routing_entry(indices: np.ndarray) -> tuple[int, np.ndarray, float]:
        members = augmented[indices]
        center = members[_distances(members, members.mean(axis=0)).argmin()]
        return build_subtree(indices, center), center, _distances(members, center).max()

    build_subtree(np.arange(len(ids)), None)
    return pages


def _distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - other, axis=1)


def _cluster_points(points: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Cluster points around pivots chosen by farthest-first traversal.

    A cluster with more than half of the points is split in two, which keeps the tree shallow even
    with many duplicate vectors.
    """
    num_pivots = min(capacity - 1, ceil(2 * len(points) / capacity))
    assignments = np.zeros(len(points), np.int64)
    min_distances = _distances(points, points[0])
    for pivot in range(1, num_pivots):
        pivot_distances = _distances(points, points[min_distances.argmax()])
        assignments[pivot_distances < min_distances] = pivot
        min_distances = np.minimum(min_distances, pivot_distances)
    sorted_indices = np.argsort(min_distances, kind="stable")
    clusters = (
        sorted_indices[assignments[sorted_indices] == pivot]
        for pivot in np.unique(assignments)
    )
    splits = (
        np.array_split(cluster, 2 if 2 * len(cluster) > len(points) else 1)
        for cluster in clusters
    )
    return [part for parts in splits for part in parts]


class BestFirstSearch:
    """Top-``k`` inner product search for a batch of queries that share one tree traversal.

    Pages are visited in order of their lower-bound distance to any query, and only for the queries
    whose results they could still improve. Ties go to the smaller ID, and self-matches are
    excluded. Scores are integer or floating point to match ``queries``; integer scores are exact.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.pages = pages
        self.query_ids = query_ids
        self.queries = queries.astype(np.float64)
        self.integral = queries.dtype.kind == "i"
        self.unfilled = -np.iinfo(np.int64).max if self.integral else -np.inf
        self.scores = np.full((len(queries), k), self.unfilled)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.squares = (
            np.square(self.queries).sum(axis=1) + np.square(pages[-1].points[0]).sum()
        )
        self.reach = np.full(len(queries), np.inf)
        self.products_computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query IDs, vector IDs and scores of all results, best first for each query."""
        all_query_idx = np.arange(len(self.queries))
        zeros = np.zeros(len(self.queries))
        heap = [(0.0, len(self.pages) - 1, all_query_idx, zeros, zeros)]
        while heap:
            _, page_idx, query_idx, lower_bounds, parent_distances = heapq.heappop(heap)
            page = self.pages[page_idx]
            is_active = lower_bounds <= self.reach[query_idx]
            query_idx, entries = self._by_parent_distance(
                page, query_idx[is_active], parent_distances[is_active]
            )
            if len(query_idx) == 0:
                continue
            self.products_computed += len(query_idx) * len(entries)
            if page.leaf:
                self._offer(query_idx, page.targets[entries], page.points[entries, 1:])
                continue
            distances = self._distances(
                query_idx, self.queries[query_idx] @ page.points[entries, 1:].T
            )
            for entry, entry_distances in zip(entries, distances.T, strict=True):
                lower_bounds = entry_distances - page.radii[entry]
                heapq.heappush(
                    heap,
                    (
                        lower_bounds.min(),
                        page.targets[entry],
                        query_idx,
                        lower_bounds,
                        entry_distances,
                    ),
                )
        is_filled = self.scores != self.unfilled
        return (
            np.repeat(self.query_ids, is_filled.sum(axis=1)),
            self.ids[is_filled],
            self.scores[is_filled],
        )

    def _by_parent_distance(
        self, page: Page, query_idx: np.ndarray, parent_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries and entries left after pruning by precomputed parent distances."""
        lower_bounds = np.abs(parent_distances[:, None] - page.to_parent) - page.radii
        is_candidate = lower_bounds <= self.reach[query_idx, None]
        return query_idx[is_candidate.any(axis=1)], np.flatnonzero(
            is_candidate.any(axis=0)
        )

    def _distances(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx, None] - 2.0 * products, 0))

    def _exact_products(self, query_idx: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute inner products, preferring float64: it is much faster and exact for integers
        below 2 ** 53."""
        if self.integral and self.squares[query_idx].max() >= 2**53:
            return self.queries[query_idx].astype(np.int64) @ vectors.astype(np.int64).T
        return (self.queries[query_idx] @ vectors.T).astype(self.scores.dtype)

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = self._exact_products(query_idx, vectors)
        scores[self.query_ids[query_idx, None] == ids] = self.unfilled
        can_improve = (scores >= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[can_improve]
        scores = np.hstack((self.scores[query_idx], scores[can_improve]))
        ids = np.hstack((self.ids[query_idx], np.tile(ids, (len(query_idx), 1))))
        top_k = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        query_idx = query_idx[self.scores[query_idx, -1] != self.unfilled]
        kth_distances = self._distances(query_idx, self.scores[query_idx, -1:])[:, 0]
        self.reach[query_idx] = kth_distances + _DISTANCE_TOLERANCE * np.sqrt(
            self.squares[query_idx]
        )
