"""Task-local top-k search using a KD-tree over one shard of integer vectors.

Similarity is the inner product. The best corner of a node's bounding box gives an upper bound on
its vectors' scores, so a node is pruned once that bound cannot beat the query's current kth best.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 256

NO_SCORE = -(2**63) + 1
"""Sentinel below every valid score, used as the kth best until a query has k candidates."""


@dataclass(frozen=True)
class Box:
    """A KD-tree node with a tight bounding box and either two children or its leaf vectors."""

    low: np.ndarray
    high: np.ndarray
    least_id: int
    halves: tuple["Box", ...] = ()
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score within the bounding box."""
        return _as_scores(
            np.maximum(queries * self.low, queries * self.high).sum(axis=1)
        )


def build_kdtree(
    ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> Box:
    """Build a KD-tree by splitting at the median of the widest dimension.

    Splits are by position, so duplicate vectors can also be partitioned.
    """
    low = vectors.min(axis=0)
    high = vectors.max(axis=0)
    if len(ids) <= leaf_rows:
        return Box(low, high, ids.min(), ids=ids, vectors=vectors)
    splits = np.array_split(np.lexsort((ids, vectors[:, np.argmax(high - low)])), 2)
    return Box(
        low,
        high,
        ids.min(),
        tuple(build_kdtree(ids[idx], vectors[idx], leaf_rows) for idx in splits),
    )


class TopKSearch:
    """Track the top ``k`` ``scores`` and ``ids`` for each query, in descending score order.

    Results are initialised with each query's floor, the kth best result from other shards, so
    pruning can start at the first node.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self.scores = np.repeat(floor_scores[:, None], k, axis=1)
        self.ids = np.repeat(floor_ids[:, None], k, axis=1)
        self.n_scored = 0

    def run(self, root: Box) -> None:
        """Search the tree, batching queries that descend to the same leaf."""
        stack = [(root, np.arange(len(self._queries)))]
        while stack:
            node, rows = stack.pop()
            if not node.halves:
                self._scan(
                    node,
                    rows[
                        self._may_improve(node, rows, node.bounds(self._queries[rows]))
                    ],
                )
                self._best_first(root, rows, scanned=node)
                continue
            left, right = (child.bounds(self._queries[rows]) for child in node.halves)
            branches = zip(node.halves, (rows[left >= right], rows[left < right]))
            stack += [
                (child, child_rows) for child, child_rows in branches if len(child_rows)
            ]

    def _best_first(self, root: Box, rows: np.ndarray, scanned: Box) -> None:
        tie_breaker = count()
        heap = [(0, next(tie_breaker), root, rows, root.bounds(self._queries[rows]))]
        while heap:
            *_, node, rows, bounds = heapq.heappop(heap)
            rows = rows[self._may_improve(node, rows, bounds)]
            if node is scanned or not len(rows):
                continue
            if not node.halves:
                self._scan(node, rows)
            for child in node.halves:
                bounds = child.bounds(self._queries[rows])
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), child, rows, bounds)
                )

    def _may_improve(
        self, node: Box, rows: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[rows, -1]
        return (bounds > kth_score) | (
            (bounds == kth_score) & (node.least_id < self.ids[rows, -1])
        )

    def _scan(self, leaf: Box, rows: np.ndarray) -> None:
        scores = _as_scores(self._queries[rows] @ leaf.vectors.T)
        self.n_scored += scores.size
        is_self_match = self._query_ids[rows, None] == leaf.ids
        row, column = np.nonzero((scores >= self.scores[rows, -1:]) & ~is_self_match)
        if not len(row):
            return
        k = self.scores.shape[1]
        query_idx = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
        scores = np.concatenate([self.scores[rows].ravel(), scores[row, column]])
        ids = np.concatenate([self.ids[rows].ravel(), leaf.ids[column]])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], np.arange(len(rows)))[:, None]
            + np.arange(k)
        ]
        self.scores[rows], self.ids[rows] = scores[top_k], ids[top_k]


def _as_scores(products: np.ndarray) -> np.ndarray:
    """Cast inner products to int64 scores, clipping object arrays to the valid range.

    Only Python integers, which are used for large vectors, can exceed 64 bits.
    """
    if products.dtype == object:
        products = products.clip(NO_SCORE + 1, 2**63 - 1)
    return products.astype(np.int64)
