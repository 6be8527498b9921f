"""Cover trees over single blocks of vectors, and dual-tree maximum inner product search.

The pruning bound is from Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014).
"""

import io
from typing import NamedTuple

import numpy as np

from lendmart.llm import arrays

# A parent's radius divided by this base gives its children's covering radius and minimum separation.
_BASE = 1.3
# Approximate number of points scored against a query node before the bounds are recomputed.
_POINTS_PER_BATCH = 1024
# Slack added to the bounds, relative to the vector norms. Well above any floating-point rounding error.
_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """Array-backed cover tree. Node ``n`` holds ``sizes[n]`` points starting at its centre, index ``starts[n]``.

    All lie within ``radii[n]`` of it. Child nodes span ``[child_offsets[n], child_offsets[n + 1])``; the root is 0.
    """

    ids: np.ndarray
    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    child_offsets: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "CoverTree":
        order = np.argsort(ids)
        nodes = [(0, len(ids))]
        radii = []
        child_offsets = [1]
        for start, size in nodes:
            indices = order[start : start + size]
            node_points = points[indices]
            radii.append(np.linalg.norm(node_points - node_points[0], axis=1).max())
            if size > leaf_size and 0 < radii[-1] < np.inf:
                sort_keys = _cluster_by_farthest_point(node_points, radii[-1] / _BASE)
                order[start : start + size] = indices[
                    np.argsort(sort_keys, kind="stable")
                ]
                child_sizes = np.bincount(sort_keys // 2)
                nodes.extend(
                    zip(start + arrays.lengths_to_offsets(child_sizes), child_sizes)
                )
            child_offsets.append(len(nodes))
        return cls(
            ids[order],
            points[order],
            *np.array(nodes).T,
            np.array(radii),
            np.array(child_offsets),
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "CoverTree":
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def is_leaf(self, nodes: np.ndarray | int) -> np.ndarray:
        return self.child_offsets[nodes] == self.child_offsets[nodes + 1]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return arrays.concat_ranges(
            self.child_offsets[nodes],
            self.child_offsets[nodes + 1] - self.child_offsets[nodes],
        )


class DualTreeSearch:
    """Track the top ``k`` ``ids`` and ``scores`` for each query in a tree across all visited data trees.

    A query never matches its own id. Unfilled slots have a score of negative infinity.
    """

    def __init__(self, query_tree: CoverTree, k: int):
        self._queries = query_tree
        self.scores = np.full((len(query_tree.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.products_computed = 0

    def visit(self, data_tree: CoverTree) -> None:
        """Traverse both trees, pruning node pairs whose upper bound is below the query node's lowest kth score."""
        query_tree = self._queries
        stack = [(0, np.array([0]))]
        while stack:
            query_node, nodes = stack.pop()
            rows = slice(
                query_tree.starts[query_node],
                query_tree.starts[query_node] + query_tree.sizes[query_node],
            )
            centre_scores, upper_bounds = self._bounds(query_node, data_tree, nodes)
            is_candidate = ~(upper_bounds < self.scores[rows, -1].min())
            nodes = nodes[is_candidate][np.argsort(-centre_scores[is_candidate])]
            if not len(nodes):
                continue
            if not query_tree.is_leaf(query_node):
                should_expand = (
                    data_tree.radii[nodes] > query_tree.radii[query_node]
                ) & ~data_tree.is_leaf(nodes)
                nodes = np.append(
                    nodes[~should_expand], data_tree.children(nodes[should_expand])
                )
                stack.extend(
                    (child, nodes)
                    for child in query_tree.children(np.array([query_node]))
                )
                continue
            # Visit the highest-scoring nodes first so their scores prune the rest. Nothing can be pruned until
            # every query has k scores, so until then take only enough nodes to cover k points.
            batch_size = (
                _POINTS_PER_BATCH
                if np.isfinite(self.scores[rows, -1]).all()
                else self.scores.shape[1]
            )
            batch, remaining = np.split(
                nodes,
                [np.searchsorted(np.cumsum(data_tree.sizes[nodes]), batch_size) + 1],
            )
            leaves = batch[data_tree.is_leaf(batch)]
            if len(leaves):
                self._compare(
                    rows,
                    data_tree,
                    arrays.concat_ranges(
                        data_tree.starts[leaves], data_tree.sizes[leaves]
                    ),
                )
            stack.append((query_node, np.append(remaining, data_tree.children(batch))))

    def _bounds(
        self, query_node: int, data_tree: CoverTree, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each node pair, the inner product of the centres and an upper bound on its points' scores."""
        query_centre = self._queries.points[self._queries.starts[query_node]]
        query_radius = self._queries.radii[query_node]
        centres = data_tree.points[data_tree.starts[nodes]]
        radii = data_tree.radii[nodes]
        query_norm = np.linalg.norm(query_centre)
        norms = np.linalg.norm(centres, axis=1)
        scores = centres @ query_centre
        return (
            scores,
            scores
            + (query_norm + query_radius) * (norms + radii) * (1 + _TOLERANCE)
            - query_norm * norms,
        )

    def _compare(
        self, rows: slice, data_tree: CoverTree, point_indices: np.ndarray
    ) -> None:
        scores = self._queries.points[rows] @ data_tree.points[point_indices].T
        k = self.scores.shape[1]
        self.products_computed += scores.size
        scores[self._queries.ids[rows, None] == data_tree.ids[point_indices]] = -np.inf
        ids = np.hstack(
            [
                self.ids[rows],
                np.broadcast_to(data_tree.ids[point_indices], scores.shape),
            ]
        )
        scores = np.hstack([self.scores[rows], scores])
        candidates = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        ids, scores = ids[candidates], scores[candidates]
        top_k = np.lexsort((ids, -scores, candidates[0]))[
            arrays.positions_in_runs(candidates[0]) < k
        ]
        self.ids[rows], self.scores[rows] = ids[top_k].reshape(-1, k), scores[
            top_k
        ].reshape(-1, k)


def _cluster_by_farthest_point(points: np.ndarray, radius: float) -> np.ndarray:
    """Pick centres by farthest-first traversal from the first point until every point is within ``radius`` of one.

    Return sort keys that group points by nearest centre, with the centre first: ``2 * cluster_id`` for the centre
    and ``2 * cluster_id + 1`` for the other points.
    """
    min_distances = np.full(len(points), np.inf)
    sort_keys = np.zeros(len(points), np.int64)
    cluster_id = 0
    while min_distances[centre := min_distances.argmax()] > radius:
        distances = np.linalg.norm(points - points[centre], axis=1)
        sort_keys[distances < min_distances], sort_keys[centre] = (
            2 * cluster_id + 1,
            2 * cluster_id,
        )
        min_distances = np.minimum(min_distances, distances)
        cluster_id = cluster_id + 1
    return sort_keys
