"""Exact candidate pruning for nearest-neighbour search, using the triangle inequality. Runs inside a task.

If a query is at angle ``a`` from its cell's axis and its best targets so far are within angle ``b`` of it, any better
target must be within ``a + b`` of the axis. When the vectors cluster well, a single product of the axis with the
targets prunes most of them for the whole cell. Cells where pruning saves nothing are retried with exponential backoff.

The bound also applies in reverse: if a target has a query within ``b`` and is more than ``a + b`` from the axis,
no query in the cell is nearer to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tonebridge.plans.arrays import run_starts

# Gathering a target costs about as much as multiplying it by this many queries, so smaller cells are not worth pruning.
GATHERING_COST = 16
# The targets nearest to an axis are scored first, since they tighten the bound most.
FIRST_TARGETS = 16
AXES_PER_PRODUCT = 128

# Maps a cone's query indices, their angles to its axis and the targets' cosine similarities to that axis to a threshold
# per query and a score per target. A pair is a candidate only if the score is at least the threshold.
BoundsFn = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ConeIndex:
    """Index of unit-length query vectors, grouped by ``cells``. Without cells, no targets are pruned."""

    def __init__(self, units: np.ndarray, cells: np.ndarray | None) -> None:
        self._size, self._cones, axes = len(units), [], []
        if cells is not None:
            order = np.argsort(cells, kind="stable")
            for rows in np.split(order, np.flatnonzero(run_starts(cells[order]))[1:]):
                if (
                    len(rows) > GATHERING_COST
                    and (vector_sum := units[rows].sum(axis=0)).any()
                ):
                    axes.append(vector_sum / np.linalg.norm(vector_sum))
                    self._cones.append((rows, _angle(units[rows] @ axes[-1])))
        self._axes = np.array(axes, np.float32)
        # Backoff counter per cone: the number of target batches since pruning last saved any work.
        self._fruitless = np.zeros(len(axes), np.int64)

    def in_reach(
        self,
        targets: np.ndarray,
        threshold_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        k: int,
        margin: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield disjoint groups of query indices, each with the ascending indices of its candidate targets.

        ``threshold_fn(queries, targets)`` returns the cosine similarity to beat for each of those queries after scoring
        those targets. ``margin`` is the tolerance for rounding error in a dot product.
        """
        n_initial = min(len(targets), k + FIRST_TARGETS)

        def compute_bounds(
            rows: np.ndarray, angles: np.ndarray, similarities: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            thresholds = threshold_fn(
                rows, np.argpartition(similarities, -n_initial)[-n_initial:]
            )
            return (
                np.cos(np.minimum(angles + _angle(thresholds), np.pi)) - margin,
                similarities,
            )

        return self._prune(targets, compute_bounds)

    def rivals(
        self, targets: np.ndarray, thresholds: np.ndarray, margin: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidates like ``in_reach``, but with per-target cosine similarity ``thresholds``."""
        max_angles = _angle(thresholds)
        return self._prune(
            targets,
            lambda _, angles, similarities: (
                -angles,
                max_angles - _angle(similarities + margin),
            ),
        )

    def _prune(
        self, targets: np.ndarray, bounds_fn: BoundsFn
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        unpruned = np.ones(self._size, bool)
        # Exponential backoff: try a cone after 0, 1, 2, 4, 8... batches without savings.
        active_cones = np.flatnonzero(np.bitwise_count(self._fruitless) <= 1)
        self._fruitless += 1
        for cone, similarities in zip(
            active_cones, self._closeness(active_cones, targets)
        ):
            rows, angles = self._cones[cone]
            thresholds, scores = bounds_fn(rows, angles, similarities)
            order = np.argsort(-thresholds)
            n_candidates = len(targets) - np.searchsorted(
                np.sort(scores), thresholds[order].astype(scores.dtype)
            )
            # An outlier would widen the cone for every query, so it is cheaper to compare it with all targets.
            group_sizes = np.arange(1, len(rows) + 1)
            savings = (
                group_sizes * len(targets)
                - (group_sizes + GATHERING_COST) * n_candidates
            )
            if savings.max() > 0:
                self._fruitless[cone] = 0
                inliers = order[: savings.argmax() + 1]
                unpruned[rows[inliers]] = False
                if len(candidates := np.flatnonzero(scores >= thresholds[inliers[-1]])):
                    yield rows[inliers], candidates
        if unpruned.any():
            yield np.flatnonzero(unpruned), np.arange(len(targets))

    def _closeness(
        self, cones: np.ndarray, targets: np.ndarray
    ) -> Iterator[np.ndarray]:
        for start in range(0, len(cones), AXES_PER_PRODUCT):
            yield from self._axes[cones[start : start + AXES_PER_PRODUCT]] @ targets.T


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.astype(np.float64).clip(-1, 1))
