"""Exact top-k search by integer inner product, using the no-random-access (NRA) algorithm.

Each task sorts a block of candidates into one list per component and scans all lists in lockstep from both ends. It
tracks a lower and an upper bound on every score, and prunes any candidate guaranteed to rank below ``k`` others. A
query stops once at most ``k`` candidates remain, and only then are their exact scores computed (Fagin, Lotem and Naor,
"Optimal Aggregation Algorithms for Middleware", 2003). Queries are broadcast in blocks of bounded size, so the
candidates are not shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.plans.arrays import ArrowColumn, to_contiguous, list_lengths
from tonebridge.plans.blocks import Block, in_broadcast_blocks

CANDIDATE_BLOCK_SIZE = 4_096
QUERIES_PER_BATCH = 128
VALUES_PER_BATCH = 1 << 20
# The fraction of each list that has been scanned at each pruning step.
SCAN_DEPTHS = (3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, computed in double precision, or null if ``x`` is not finite."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(scale * x.cast("double")))
    )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs have ``vec_id`` and an integer array ``vector``. Ties go to the smaller id, and candidates with
    the query's own id are excluded. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded. Queries are deduplicated by id, keeping the smallest vector, whereas every row of ``candidates``
    is scored independently. Scores are clamped to the 64-bit range. If either input is empty, so is the result.
    Other columns are ignored.
    """
    valid_candidates = _filter_valid_vectors(candidates)

    def search_block(block: Block) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer = _TopKBuffer(block.value, k)
            for batch in batches:
                for start in range(0, len(batch), CANDIDATE_BLOCK_SIZE):
                    buffer.challenge(
                        batch.slice(start, CANDIDATE_BLOCK_SIZE).sort_by("vec_id")
                    )
            yield buffer.to_arrow()

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        local_top_k = valid_candidates.mapInArrow(
            scan_partition, "query_id long, vec_id long, score long"
        )
        return local_top_k.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    return in_broadcast_blocks(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector")),
        search_block,
    )


class ScanState(NamedTuple):
    """Known values and bounds for each candidate's components at a given scan depth.

    ``fresh`` holds the values read since the previous depth. An unread value lies between the last two values read
    from its list: ``middle`` holds their sum and ``gap`` their difference. All other entries are zero.
    """

    fresh: np.ndarray
    middle: np.ndarray
    gap: np.ndarray


def scan_sorted_lists(vectors: np.ndarray) -> Iterator[ScanState]:
    """Sort the candidates by each component and scan from both ends, yielding the state at each of ``SCAN_DEPTHS``."""
    sort_order = np.argsort(vectors, axis=0)
    count = len(vectors)
    values = np.take_along_axis(vectors, sort_order, axis=0)
    is_unread = np.ones(vectors.shape, bool)
    prev_depth = 0
    for fraction in SCAN_DEPTHS:
        depth = math.ceil(fraction * count / 2)
        new_values = np.zeros_like(vectors)
        positions = np.r_[prev_depth:depth, count - depth : count - prev_depth]
        np.put_along_axis(new_values, sort_order[positions], values[positions], axis=0)
        np.put_along_axis(is_unread, sort_order[positions], False, axis=0)
        low = values[depth - 1]
        high = values[count - depth]
        prev_depth = depth
        yield ScanState(new_values, is_unread * (low + high), is_unread * (high - low))


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: ArrowColumn, width: int = 0) -> np.ndarray:
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=1), width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        to_contiguous(vectors).flatten().to_numpy()
    )
    return matrix


def _max_magnitude(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))


def _paired_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    batches = np.array_split(
        np.arange(len(left_idx)), len(left_idx) * left.shape[1] // VALUES_PER_BATCH + 1
    )
    return np.concatenate(
        [
            (left[left_idx[batch]] * right[right_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )


def _clip_bounds(doubled_bounds: np.ndarray) -> np.ndarray:
    return (
        doubled_bounds.clip(2 * LOWEST, 2 * HIGHEST)
        if doubled_bounds.dtype == object
        else doubled_bounds
    )


class _BlockSearch:
    """Top-k search of one candidate block for a batch of queries. Bounds are doubled so that they stay integers.

    ``rows`` and ``columns`` index the active (query, candidate) pairs. Pruned pairs need no further work.
    """

    def __init__(self, queries: np.ndarray, thresholds: np.ndarray, k: int) -> None:
        self.queries = queries
        self.sizes = np.abs(queries)
        self.bar = 2 * thresholds
        self.k = k
        self.rows = self.columns = np.empty(0, np.intp)

    def run(
        self, states: list[ScanState], is_eligible: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each scan depth, yield the top-k pairs of the queries that are resolved at that depth."""
        partial_scores, lower, upper = self._enter(states[0], is_eligible)
        for step, state in enumerate(states):
            if step:
                partial_scores = partial_scores + 2 * _paired_products(
                    self.queries, self.rows, state.fresh, self.columns
                )
                midpoint = partial_scores + _paired_products(
                    self.queries, self.rows, state.middle, self.columns
                )
                max_error = _paired_products(
                    self.sizes, self.rows, state.gap, self.columns
                )
                lower = _clip_bounds(midpoint - max_error)
                upper = _clip_bounds(midpoint + max_error)
            is_active = self._unbeaten(lower, upper)
            is_resolved = (
                np.bincount(self.rows[is_active], minlength=len(self.queries))[
                    self.rows
                ]
                <= self.k
            )
            top_pairs = (
                self.rows[is_active & is_resolved],
                self.columns[is_active & is_resolved],
            )
            self.rows, self.columns, partial_scores = (
                values[is_active & ~is_resolved]
                for values in (self.rows, self.columns, partial_scores)
            )
            yield top_pairs
            if not len(partial_scores):
                return

    def _enter(
        self, state: ScanState, is_eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute bounds for all pairs from the first scan state, and keep those that could reach the top k."""
        midpoint = self.queries @ (2 * state.fresh + state.middle).T
        max_error = self.sizes @ state.gap.T
        upper = _clip_bounds(midpoint + max_error)
        is_active = is_eligible & (upper >= self.bar[:, None])
        # Where the threshold from earlier blocks prunes too little, use this block's k-th largest lower bound.
        if len(
            underpruned_idx := np.flatnonzero(
                np.count_nonzero(is_active, axis=1) > 8 * self.k
            )
        ):
            lower = _clip_bounds(midpoint[underpruned_idx] - max_error[underpruned_idx])
            lower[~is_active[underpruned_idx]] = lower.min()
            is_active[underpruned_idx] &= (
                upper[underpruned_idx]
                >= np.partition(lower, -self.k, axis=1)[:, -self.k, None]
            )
        self.rows, self.columns = pairs = np.nonzero(is_active)
        partial_scores = 2 * _paired_products(
            self.queries, self.rows, state.fresh, self.columns
        )
        return (
            partial_scores,
            _clip_bounds(midpoint[pairs] - max_error[pairs]),
            upper[pairs],
        )

    def _unbeaten(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Flag pairs that can reach their query's threshold and ``k``-th lower bound. Ties go to the earlier column."""
        counts = np.bincount(self.rows, minlength=len(self.queries))
        kth_positions = np.cumsum(counts) - counts + np.minimum(counts, self.k) - 1
        kth_idx = np.lexsort((-lower, self.rows))[kth_positions[self.rows]]
        can_reach_top_k = (upper > lower[kth_idx]) | (
            (upper == lower[kth_idx]) & (self.columns <= self.columns[kth_idx])
        )
        return can_reach_top_k & (upper >= self.bar[self.rows])


class _TopKBuffer:
    """The running top ``k`` candidates for each query in a block."""

    def __init__(self, queries: pa.Table, k: int) -> None:
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_padded_matrix(queries["vector"])
        self.k = k
        # Rows: query index, candidate id and score.
        self.best = np.empty((3, 0), np.int64)
        # Per-query score threshold that a new candidate must reach.
        self.bar = np.full(len(queries), LOWEST)
        # For each scan depth, the number of times a query was still unresolved at that depth.
        self.still_reading = Counter()

    def challenge(self, candidates: pa.RecordBatch) -> None:
        """Update the running top k with a block of candidates, which must be sorted by id."""
        width = self.queries.shape[1]
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_padded_matrix(candidates["vector"], width)[:, :width]
        max_bound = 4 * width * _max_magnitude(self.queries) * _max_magnitude(vectors)
        exact_dtype = (
            np.float64
            if max_bound < 1 << 53
            else np.int64 if max_bound <= HIGHEST else object
        )
        states, results = list(
            scan_sorted_lists(vectors := vectors.astype(exact_dtype))
        ), [self.best]
        for start in range(0, len(self.queries), QUERIES_PER_BATCH):
            query_slice = slice(start, start + QUERIES_PER_BATCH)
            queries = self.queries[query_slice].astype(exact_dtype)
            thresholds = self.bar[query_slice].astype(exact_dtype)
            search = _BlockSearch(
                queries, thresholds.clip(-max_bound // 4, max_bound // 4), self.k
            )
            for depth, (query_idx, candidate_idx) in zip(
                SCAN_DEPTHS,
                search.run(states, self.query_ids[query_slice, None] != ids),
            ):
                scores = (
                    _paired_products(queries, query_idx, vectors, candidate_idx)
                    .clip(LOWEST, HIGHEST)
                    .astype(np.int64)
                )
                results.append(
                    np.stack([start + query_idx, ids[candidate_idx], scores])
                )
                self.still_reading[depth] += len(np.unique(search.rows))
        self._keep_best(np.concatenate(results, axis=1))

    def to_arrow(self) -> pa.RecordBatch:
        query_idx, ids, scores = self.best
        return pa.record_batch(
            {"query_id": self.query_ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _keep_best(self, results: np.ndarray) -> None:
        results = results[:, np.lexsort((results[1], ~results[2], results[0]))]
        rank = np.arange(results.shape[1]) - np.searchsorted(results[0], results[0])
        self.best, kth_best = results[:, rank < self.k], results[:, rank == self.k - 1]
        self.bar[kth_best[0]] = kth_best[2]
