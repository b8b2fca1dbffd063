"""Exact maximum inner product search over sparse non-negative integer vectors, run within a single task.

No vector in a node can score more than ``query . centre + |query| * radius``, so a subtree is pruned when its bound is
below a query's k-th best score (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012). That bound
assumes the full radius is aligned with the query, but texts mostly deviate from their centre on terms absent from the
query. Each node therefore also has a per-axis radius, which gives the bound ``query . (centre + radii)``, and the
tighter of the two is used. Bounds are computed in floating point and rounded outwards; scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np

from tonebridge.plans.arrays import concat_ranges

LEAF_ROWS = 96
# Minimum fraction of the rows on each side of a split, which bounds the tree depth.
SMALLEST_SHARE = 1 / 16


@dataclass(frozen=True, eq=False)
class SparseRows:
    """A sparse matrix with ``width`` columns, stored as ``columns`` and ``values`` in row-major order."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        entries = concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.columns[entries], self.values[entries], self.width
        )

    def only_columns(self, columns: np.ndarray) -> SparseRows:
        """Select the given distinct columns and reindex them in that order."""
        index_map = np.full(self.width, -1)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns]
        mask = reindexed >= 0
        return SparseRows(
            self.row_sums(mask.astype(np.int64)),
            reindexed[mask],
            self.values[mask],
            len(columns),
        )

    def transposed(self) -> SparseRows:
        order = np.argsort(self.columns)
        lengths = np.bincount(self.columns, minlength=self.width)
        return SparseRows(lengths, self.owners()[order], self.values[order], len(self))

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum ``entries``, which has one value per stored entry, by row."""
        sums = np.zeros(len(self), entries.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(entries, self.starts[non_empty])
        return sums

    def column_sums(self) -> np.ndarray:
        return np.bincount(self.columns, self.values, self.width).astype(
            np.float64, copy=False
        )

    def column_maxima(self) -> np.ndarray:
        maxima = np.zeros(self.width, self.values.dtype)
        np.maximum.at(maxima, self.columns, self.values)
        return maxima

    def squared_norms(self) -> np.ndarray:
        return self.row_sums(np.square(self.values, dtype=np.float64))

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return self.row_sums(self.values * dense.take(self.columns))

    def times(self, other: SparseRows) -> np.ndarray:
        """Return the dense matrix product, computed in exact integer arithmetic."""
        matched_rows = other.take(self.columns)
        product = np.zeros(len(self) * other.width, np.int64)
        flat_indices = (
            np.repeat(self.owners() * other.width, matched_rows.lengths)
            + matched_rows.columns
        )
        np.add.at(
            product,
            flat_indices,
            np.repeat(self.values, matched_rows.lengths) * matched_rows.values,
        )
        return product.reshape(len(self), other.width)


class BallTreeNode:
    """Vectors and their ``ids``, all within ``radius`` of ``centre``. Nodes are split lazily during the search."""

    def __init__(
        self,
        vectors: SparseRows,
        ids: np.ndarray,
        squared_norms: np.ndarray | None = None,
    ) -> None:
        self.vectors, self.ids = vectors, ids
        self._squared_norms = (
            vectors.squared_norms() if squared_norms is None else squared_norms
        )
        # At least twice the relative error of any sum of ``width`` non-negative products.
        self._rounding = (vectors.width + 8) * np.finfo(np.float64).eps
        self.centre = vectors.column_sums() / len(vectors)
        self._from_centre = self._squared_distances(self.centre)
        # A squared distance is a difference of terms that total at most four times the largest squared norm.
        self.radius = np.sqrt(
            self._from_centre.max() + 4 * self._rounding * self._squared_norms.max()
        )
        # Equals the centre plus the per-axis radii, but avoids the rounding error of subtracting and adding back.
        self.corner = vectors.column_maxima().astype(np.float64)

    def bounds(self, queries: SparseRows, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's scores within this node."""
        tightest = np.minimum(
            queries.dot(self.centre) + norms * self.radius, queries.dot(self.corner)
        )
        return tightest * (1 + 2 * self._rounding)

    def parts(self) -> list[BallTreeNode]:
        """Split along the axis from the outermost vector to the one farthest from it, maximising separation."""
        pivot_distances = self._squared_distances(
            self._vector(self._from_centre.argmax())
        )
        coords = pivot_distances - self._squared_distances(
            self._vector(pivot_distances.argmax())
        )
        order = np.argsort(coords)
        min_rows = math.ceil(len(coords) * SMALLEST_SHARE)
        splits = np.arange(min_rows, len(coords) - min_rows + 1)
        separation = np.cumsum(coords[order] - coords.mean())[splits - 1] ** 2 / (
            splits * (len(coords) - splits)
        )
        child_rows = np.split(
            order, [splits[separation.argmax()] if np.ptp(coords) else len(coords) // 2]
        )
        return [
            BallTreeNode(
                self.vectors.take(rows), self.ids[rows], self._squared_norms[rows]
            )
            for rows in child_rows
        ]

    def _vector(self, row: int) -> np.ndarray:
        return self.vectors.take(slice(row, row + 1)).column_sums()

    def _squared_distances(self, point: np.ndarray) -> np.ndarray:
        return (
            self._squared_norms - 2 * self.vectors.dot(point) + np.square(point).sum()
        )


class BestFirstSearch:
    """Track the top ``k`` positive ``scores`` and their ``ids`` for each query, across any number of trees.

    Ties are broken by ascending id, and a score of 0 marks an empty slot. Queries traverse the tree as a batch so that
    each step is vectorised: the node with the highest normalised bound for any query is expanded next, for the queries
    it can still improve. At a leaf, queries with at most half that bound are requeued and scored later unless pruned.
    """

    def __init__(self, queries: SparseRows, k: int) -> None:
        self._queries = queries
        self._norms = np.sqrt(queries.squared_norms())
        self._by_column = queries.transposed()
        self.scores, self.ids = np.zeros((2, len(queries), k), np.int64)
        self.pairs_scored = 0

    def visit(self, root: BallTreeNode) -> None:
        heap = []
        tiebreaker = count()
        scales = self._norms.clip(1)

        def enqueue(node: BallTreeNode, bounds: np.ndarray) -> None:
            if bounds.any():
                heapq.heappush(
                    heap, (-(bounds / scales).max(), next(tiebreaker), node, bounds)
                )

        enqueue(root, root.bounds(self._queries, self._norms))
        while heap:
            priority, _, node, bounds = heapq.heappop(heap)
            bounds = bounds * (bounds >= self._bars())
            if len(node.ids) <= LEAF_ROWS:
                should_score = bounds / scales > -priority / 2
                if should_score.any():
                    self._score(node, np.flatnonzero(should_score))
                enqueue(node, bounds * ~should_score)
            elif bounds.any():
                for child in node.parts():
                    enqueue(
                        child,
                        np.minimum(child.bounds(self._queries, self._norms), bounds),
                    )

    def _bars(self) -> np.ndarray:
        return self.scores[:, -1].clip(1)

    def _score(self, leaf: BallTreeNode, query_idx: np.ndarray) -> None:
        scores = leaf.vectors.times(self._by_column.only_columns(query_idx)).T
        self.pairs_scored += scores.size
        can_improve = scores.max(axis=1) >= self._bars()[query_idx]
        query_idx = query_idx[can_improve]
        scores = np.hstack([self.scores[query_idx], scores[can_improve]])
        ids = np.hstack([self.ids[query_idx], np.tile(leaf.ids, (len(query_idx), 1))])
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_idx], self.ids[query_idx] = (
            np.take_along_axis(arr, top_k, axis=1) for arr in (scores, ids)
        )
