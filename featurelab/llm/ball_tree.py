"""Ball tree index for one shard of vectors, with branch-and-bound inner product search (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
import io
from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# float64 represents integers exactly below this limit. Bounds are padded to absorb rounding error.
MAX_EXACT_INTEGER = 2.0**53
BOUND_TOLERANCE = 1e-9


class TopKBuffer:
    """Running top-k (score, id) pairs per query, best first. The last entry is the admission threshold."""

    def __init__(
        self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int
    ) -> None:
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.found = np.zeros(self.ids.shape, bool)

    def beaten_by(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the scores (one row per query) that beat the threshold; the smaller id wins ties."""
        threshold = self.scores[rows, -1:]
        threshold_id = self.ids[rows, -1:]
        return (scores > threshold) | ((scores == threshold) & (ids < threshold_id))

    def offer(
        self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray
    ) -> None:
        """Merge the score matrix of queries `rows` against candidates `ids` into the top k."""
        accepted = self.beaten_by(rows, scores, ids) & allowed
        improved = accepted.any(axis=1)
        rows = rows[improved]
        accepted = accepted[improved]
        scores = np.hstack(
            [self.scores[rows], np.where(accepted, scores[improved], LOWEST)]
        )
        ids = np.hstack([self.ids[rows], np.where(accepted, ids, HIGHEST)])
        order = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, order, 1
        ), np.take_along_axis(ids, order, 1)
        self.found[rows] = np.take_along_axis(
            np.hstack([self.found[rows], accepted]), order, 1
        )


class BallTree(NamedTuple):
    """Array-backed tree: node `n` has children 2n + 1 and 2n + 2 and covers rows `spans[n]` of `ids` and `vectors`."""

    ids: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    least_ids: np.ndarray

    @staticmethod
    def build(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> BallTree:
        """Build a tree by median splits along the axis between two distant points, until leaves are small enough."""
        depth = min(
            (-(-len(ids) // leaf_rows) - 1).bit_length(), len(ids).bit_length() - 1
        )
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        balls = []
        for node, (start, end) in enumerate(spans):
            points = vectors[order[start:end]].astype(float)
            center = points.mean(axis=0)
            distances = np.linalg.norm(points - center, axis=1)
            balls.append((center, distances.max(), ids[order[start:end]].min()))
            if node < 2**depth - 1:
                pivot = points[distances.argmax()]
                split_axis = (
                    points[np.linalg.norm(points - pivot, axis=1).argmax()] - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(points @ split_axis, kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return BallTree(
            ids[order], vectors[order], np.array(spans), *map(np.array, zip(*balls))
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, *self)
        return buffer.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> BallTree:
        return BallTree(*np.load(io.BytesIO(content)).values())

    def search(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None, top_k: TopKBuffer
    ) -> int:
        """Update `top_k` from this tree, skipping each query's excluded id; return the number of scores computed.

        Inner products within a ball are at most q . center + |q| radius. Nodes are visited highest upper
        bound first, and are pruned for queries whose threshold they can no longer beat.
        """
        dim = min(queries.shape[1], self.vectors.shape[1])
        queries, float_queries = queries[:, :dim], queries[:, :dim].astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        num_scores = 0
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, rows, bounds = heapq.heappop(heap)
            rows = rows[
                top_k.beaten_by(
                    rows, np.maximum(bounds, LOWEST / 2)[:, None], self.least_ids[node]
                )[:, 0]
            ]
            if len(rows) == 0:
                continue
            if 2 * node + 1 >= len(self.spans):
                leaf_slice = slice(*self.spans[node])
                scores = _exact_inner_products(
                    queries[rows], self.vectors[leaf_slice, :dim]
                )
                allowed = (
                    True
                    if excluded_ids is None
                    else self.ids[leaf_slice] != excluded_ids[rows, None]
                )
                top_k.offer(rows, scores, self.ids[leaf_slice], allowed)
                num_scores += scores.size
                continue
            for child in (2 * node + 1, 2 * node + 2):
                padded_radius = self.radii[child] + BOUND_TOLERANCE * (
                    self.radii[child] + np.linalg.norm(self.centers[child])
                )
                bounds = np.floor(
                    float_queries[rows] @ self.centers[child, :dim]
                    + norms[rows] * padded_radius
                )
                heapq.heappush(heap, (-bounds.max(), child, rows, bounds))
        return num_scores


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, raising OverflowError if any exceeds 64 bits."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < MAX_EXACT_INTEGER
    ):
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    if np.abs(products).max() > HIGHEST:
        raise OverflowError(
            "An inner product does not fit 64 bits; quantize the vectors with a smaller scale"
        )
    return products.astype(np.int64)
