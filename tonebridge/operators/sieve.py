"""Prefilter that finds all pairs of unit vectors meeting a cosine threshold, using a lower-dimensional product.

A vector's *sketch* is its projection onto a few orthonormal axes, followed by the norm of the residual.
By the Cauchy-Schwarz inequality, the dot product of two sketches is an upper bound on the cosine of their vectors
(Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015). The bound holds
for any axes, so the sample used to choose them affects performance but never the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tonebridge.plans.arrays import chunk_slices, sorted_distinct

# Approximate cost of computing one cosine individually, relative to one entry of a matrix product.
PAIR_COST = 64
# A prefilter is used only if its estimated cost is below this fraction of a full search.
MAX_COST_RATIO = 0.8
WIDTH_STEP = 8
ROWS_PER_MATMUL = 512
PAIRS_PER_CHUNK = 256

# Query indices, and the ascending indices of the targets to compare them against.
Pairing = tuple[np.ndarray, np.ndarray]


class SketchedVectors(NamedTuple):
    """Unit vectors and their sketches (``outlines``), both in single precision."""

    units: np.ndarray
    outlines: np.ndarray


@dataclass(frozen=True, eq=False)
class CosinePrefilter:
    """Keeps all pairs with cosine >= ``least``, with few false positives. ``axes`` has one column per axis."""

    axes: np.ndarray
    least: float

    @classmethod
    def choose(
        cls, queries: np.ndarray, targets: np.ndarray, query_cutoffs: np.ndarray
    ) -> CosinePrefilter | None:
        """Return the lowest-cost prefilter for the sampled unit vectors, or None if none saves enough work.

        ``query_cutoffs`` is a sample of the lowest cosine each query needs to consider. A query whose cutoff is below
        ``least`` does not benefit from the prefilter and requires a second search.
        """
        if not (len(queries) and len(targets) and len(query_cutoffs)):
            return None
        dim = queries.shape[1]
        best_filter = None
        best_cost = MAX_COST_RATIO
        axes = np.linalg.eigh(
            queries.T @ queries / len(queries) + targets.T @ targets / len(targets)
        )[1][:, ::-1]
        miss_rates = np.linspace(0, 0.5, 21)
        thresholds = np.quantile(query_cutoffs, miss_rates)
        for width in range(WIDTH_STEP, int(MAX_COST_RATIO * dim), WIDTH_STEP):
            top_axes = np.ascontiguousarray(axes[:, : width - 1])
            bounds = np.sort(
                _compute_sketches(queries, top_axes)
                @ _compute_sketches(targets, top_axes).T,
                axis=None,
            )
            costs = (
                width / dim
                + PAIR_COST * (1 - np.searchsorted(bounds, thresholds) / len(bounds))
                + miss_rates
            )
            if costs.min() < best_cost:
                best_filter = cls(top_axes, float(thresholds[costs.argmin()]))
                best_cost = costs.min()
        return best_filter

    def outline(self, units: np.ndarray, units_f32: np.ndarray) -> SketchedVectors:
        """Compute sketches for unit vectors, given in both double and single precision."""
        return SketchedVectors(
            units_f32,
            np.vstack(
                [
                    _compute_sketches(units[chunk], self.axes)
                    for chunk in chunk_slices(len(units))
                ]
            ),
        )

    def narrow(
        self,
        pairings: Iterable[Pairing],
        queries: SketchedVectors,
        targets: SketchedVectors,
        tolerance: float,
    ) -> Iterator[Pairing]:
        """Prune pairings that still include every target to the rows and columns that contain a candidate pair.

        ``tolerance`` allows for rounding error in the dot products.
        """
        for rows, columns in pairings:
            if len(columns) < len(targets.units):
                yield rows, columns
            else:
                for chunk in chunk_slices(len(rows), ROWS_PER_MATMUL):
                    yield from self._sift(
                        rows[chunk],
                        queries,
                        targets,
                        np.float32(self.least - tolerance),
                    )

    @staticmethod
    def _sift(
        rows: np.ndarray,
        queries: SketchedVectors,
        targets: SketchedVectors,
        threshold: np.float32,
    ) -> Iterator[Pairing]:
        is_candidate = queries.outlines[rows] @ targets.outlines.T >= threshold
        if PAIR_COST * np.count_nonzero(is_candidate) > is_candidate.size:
            yield rows[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            return
        local_rows, columns = np.divmod(
            np.flatnonzero(is_candidate), is_candidate.shape[1]
        )
        rows, chunks = rows[local_rows], chunk_slices(len(local_rows), PAIRS_PER_CHUNK)
        cosines = np.concatenate(
            [
                np.vecdot(queries.units[rows[chunk]], targets.units[columns[chunk]])
                for chunk in chunks
            ]
        )
        if (is_match := cosines >= threshold).any():
            yield sorted_distinct(rows[is_match]), sorted_distinct(columns[is_match])


def _compute_sketches(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    projections = units @ axes
    residual_norms = np.sqrt(np.maximum(1 - np.vecdot(projections, projections), 0))
    return np.hstack([projections, residual_norms[:, None]], dtype=np.float32)
