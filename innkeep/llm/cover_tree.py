"""Dual-tree maximum inner product search within a single block (Curtin and Ram, 2014)."""

from __future__ import annotations

import math

import numpy as np

from innkeep.llm.arrays import concat_ranges

# Ratio between the ball radii of consecutive levels. Distances concentrate in high dimensions,
# so a base of 2 would go from one ball to single points in one step.
SCALE_BASE = 1.15
LEAF_SIZE = 32
NO_SCORE = np.iinfo(np.int64).min
# Bounds are widened by this fraction of the maximum possible product to absorb rounding error.
_TOLERANCE = 1e-9


class CoverTree:
    """Cover tree over integer vectors. Node 0 is the root.

    A node's first child shares its centre. Its children cover it with balls of the next smaller
    scale, and their centres are separated by more than that scale. A node is a leaf if it has at
    most `leaf_size` points or all its points are identical.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.points = points
        self.real = points.astype(np.float64)
        self.norms = np.linalg.norm(self.real, axis=1)
        # Each node's points are a contiguous slice of `order`, with the centre first.
        self.order = np.arange(len(points))
        node_spans = [(0, len(points))]
        radii = []
        children = []
        for start, size in node_spans:
            members = self.order[start : start + size]
            deltas = self.real[members] - self.real[members[0]]
            sq_norms = np.einsum("ij,ij->i", deltas, deltas)
            radii.append(math.sqrt(sq_norms.max()))
            balls = (
                _greedy_cover(deltas, sq_norms, radii[-1])
                if size > leaf_size and radii[-1]
                else []
            )
            children.append((len(node_spans), len(balls)))
            if balls:
                members[:] = members[np.concatenate(balls)]
            for ball in balls:
                node_spans.append((start, len(ball)))
                start += len(ball)
        self.starts, self.sizes = np.array(node_spans).T
        self.first_child, self.n_children = np.array(children).T
        self.centres = self.order[self.starts]
        self.radii = np.array(radii)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.n_children[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.starts[nodes], self.sizes[nodes])]


def _greedy_cover(
    deltas: np.ndarray, sq_norms: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Greedily cover points, given relative to the first, at the next scale below `radius`."""
    scale = SCALE_BASE ** (math.ceil(math.log(radius, SCALE_BASE) - 1e-6) - 1)
    balls, uncovered = [], np.arange(len(deltas))
    while len(uncovered):
        centre = uncovered[0]
        in_ball = (sq_norms - 2 * (deltas @ deltas[centre]))[uncovered] + sq_norms[
            centre
        ] <= scale**2
        balls.append(uncovered[in_ball])
        uncovered = uncovered[~in_ball]
    return balls


class DualTreeSearch:
    """Find the top `k` data points for each query. Ties are broken by the lower point index.

    `self_ids` holds the index of the data point to exclude for each query, or -1. After `run`,
    `scores` and `matches` have one row per query, best first; `NO_SCORE` marks unused slots.
    """

    def __init__(
        self, queries: CoverTree, data: CoverTree, self_ids: np.ndarray, k: int
    ):
        self.queries = queries
        self.data = data
        self.own = self_ids
        self.k = k
        self.scores = np.full((len(self_ids), k), NO_SCORE)
        self.matches = np.zeros((len(self_ids), k), np.int64)
        self.pairs_scored = 0
        self._largest = queries.norms.max() * data.norms.max()

    def run(self) -> None:
        """Traverse both trees, splitting the larger nodes first, and score unpruned leaf pairs."""
        queries, data = self.queries, self.data
        root = np.zeros(1, np.int64)
        self._floors = self._first_guesses()
        stack = [(root, root)]
        while stack:
            query_node, nodes = stack.pop()
            query_ids = queries.members(query_node)
            kth_scores = np.maximum(self._floors[query_ids], self.scores[query_ids, -1])
            bounds = self._bounds(
                queries.centres[query_node], queries.radii[query_node[0]], nodes
            )
            nodes, query_children = nodes[
                bounds[0] >= kth_scores.min()
            ], queries.children(query_node)
            if not len(query_children) and queries.radii[query_node[0]]:
                nodes = nodes[
                    (self._bounds(query_ids, 0, nodes) >= kth_scores[:, None]).any(
                        axis=0
                    )
                ]
            is_internal = data.n_children[nodes] > 0
            to_split = is_internal & (data.radii[nodes] >= queries.radii[query_node])
            if not len(query_children):
                for start in range(0, len(query_ids), LEAF_SIZE):
                    self._offer(
                        query_ids[start : start + LEAF_SIZE],
                        data.members(nodes[~is_internal]),
                    )
                if is_internal.any():
                    stack.append((query_node, data.children(nodes[is_internal])))
            elif to_split.any():
                stack.append(
                    (
                        query_node,
                        np.append(nodes[~to_split], data.children(nodes[to_split])),
                    )
                )
            elif len(nodes):
                stack += [(child, nodes) for child in query_children[:, None]]

    def _first_guesses(self) -> np.ndarray:
        """Return a lower bound on each query's kth best score, using the centres near the root."""
        _, first_indices = np.unique(self.data.centres, return_index=True)
        centres = self.data.centres[np.sort(first_indices)[: 8 * LEAF_SIZE]]
        all_query_ids = np.arange(len(self.own))
        best_centres = centres[self._products(all_query_ids, centres).argmax(axis=1)]
        # The points that follow a centre in tree order are those closest to it.
        count = min(self.k + LEAF_SIZE, len(self.data.order))
        starts = np.minimum(
            np.argsort(self.data.order)[best_centres], len(self.data.order) - count
        )
        lower_bounds = np.full(len(all_query_ids), NO_SCORE)
        for start in np.unique(starts) if count >= self.k else ():
            query_ids = all_query_ids[starts == start]
            products = self._products(query_ids, self.data.order[start : start + count])
            lower_bounds[query_ids] = np.partition(products, -self.k, axis=1)[
                :, -self.k
            ]
        return lower_bounds

    def _bounds(
        self, query_ids: np.ndarray, query_radius: float, nodes: np.ndarray
    ) -> np.ndarray:
        """Return per-node upper bounds on the score of any point within each query's radius."""
        queries, data = self.queries, self.data
        centres = data.centres[nodes]
        radii = data.radii[nodes]
        margin = query_radius * data.norms[centres] + radii * (
            queries.norms[query_ids, None] + query_radius
        )
        return (
            queries.real[query_ids] @ data.real[centres].T
            + margin
            + _TOLERANCE * self._largest
        )

    def _products(self, query_ids: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
        """Compute exact inner products. float64 is faster, and exact for integers below 2**53."""
        if self._largest < 2**52:
            products = (
                self.queries.real[query_ids] @ self.data.real[point_ids].T
            ).astype(np.int64)
        else:
            products = self.queries.points[query_ids] @ self.data.points[point_ids].T
        products[self.own[query_ids, None] == point_ids] = NO_SCORE
        self.pairs_scored += products.size
        return products

    def _offer(self, query_ids: np.ndarray, point_ids: np.ndarray) -> None:
        if not len(point_ids):
            return
        products = self._products(query_ids, point_ids)
        partitioned = np.partition(
            np.hstack([products, self.scores[query_ids]]), -self.k, axis=1
        )
        is_candidate = (products >= partitioned[:, [-self.k]]).any(axis=0)
        scores = np.hstack([self.scores[query_ids], products[:, is_candidate]])
        matches = np.hstack(
            [
                self.matches[query_ids],
                np.tile(point_ids[is_candidate], (len(query_ids), 1)),
            ]
        )
        top_k = np.lexsort([-matches, scores])[:, ::-1][:, : self.k]
        self.scores[query_ids] = np.take_along_axis(scores, top_k, axis=1)
        self.matches[query_ids] = np.take_along_axis(matches, top_k, axis=1)
