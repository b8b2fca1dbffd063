"""Exact nearest-neighbour search by cosine similarity between two tables of word_id, word and vector.

Zero vectors are excluded on both sides. Cosines within ``TIE`` count as tied, and ties go to the lower word_id.
Each task emits a small set of top-k candidates, which a window function then ranks.

Queries are broadcast, so targets are scanned in place and never replicated. Queries that exceed one broadcast block
are clustered into cells by direction and broadcast in blocks of whole cells. For each cell, a task prunes targets
using the triangle inequality on angles, which does not affect the results. With a ``mapping``, queries are
broadcast untransformed and each task maps them into the target space.

For large query sets, if a sample shows that most queries have close targets, a cheaper first pass with a
``CosinePrefilter`` finds all close pairs. Only queries with too few matches fall back to the full search, so the
results remain exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.models.affine import AffineMap
from tonebridge.operators.cells import assign_cells
from tonebridge.operators.cones import ConeIndex
from tonebridge.operators.sampling import sample_n
from tonebridge.operators.sieve import Pairing, CosinePrefilter
from tonebridge.plans.arrays import chunk_slices, to_matrix
from tonebridge.plans.blocks import Block, count_blocks, in_broadcast_blocks
from tonebridge.plans.sizing import fits_broadcast, spread, total_bytes
from tonebridge.plans.workspace import materialize

TIE = 1e-9
QUERIES_PER_PRODUCT = 512
TARGETS_PER_BLOCK = 2_500
ROWS_PER_RESCORING = 64
# Minimum query count that justifies repartitioning a target table with fewer partitions than cores.
MANY_QUERIES = 4_096
# Minimum query count at which the potential savings from a prefilter justify a trial search on a sample.
SIFTED_QUERIES = 50_000
SIEVE_SAMPLE = 1_000
SIEVE_SEED = 17
MATCH_SCHEMA = "src_word string, tgt_id bigint, tgt_word string, cosine double"

# Single-precision cosines, their row indices, and their column indices (the latter in ascending order).
SimilarityTile = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_words(
    queries: DataFrame, targets: DataFrame, k: int, mapping: AffineMap | None = None
) -> DataFrame:
    """Return the top ``k`` targets by cosine for each query: src_word, rank, tgt_id, tgt_word and cosine."""
    ranked = _search(queries, targets, k, mapping).filter(F.isnotnull("tgt_id"))
    return ranked.select("src_word", "rank", "tgt_id", "tgt_word", "cosine")


def nearest_word(
    queries: DataFrame, targets: DataFrame, mapping: AffineMap | None = None
) -> DataFrame:
    """Return exactly one row per query with its top ``nearest_words`` match, or nulls if it has none."""
    return _search(queries, targets, 1, mapping).select(
        "src_word", "tgt_id", "tgt_word", "cosine"
    )


def mutual_neighbours(
    queries: DataFrame, targets: DataFrame, mapping: AffineMap | None = None
) -> DataFrame:
    """Return src_word, tgt_word and cosine for each pair of mutual nearest neighbours.

    If the queries fit in one block, one matrix product covers both directions. Otherwise, a pruned search finds each
    query's nearest target. The reverse search covers only those targets, with their best forward cosine as a lower bound.
    """
    backward = F.col("backward")
    pair_columns = (
        F.when(backward, F.col(opposite_name)).otherwise(F.col(name)).alias(name)
        for name, opposite_name in (("src_word", "tgt_word"), ("tgt_word", "src_word"))
    )
    by_pair = _search(queries, targets, 1, mapping, both_ways=True).groupBy(
        *pair_columns
    )
    return (
        by_pair.agg(F.max("cosine").alias("cosine"), F.count("*").alias("ways"))
        .filter("ways = 2")
        .drop("ways")
    )


def _search(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    mapping: AffineMap | None,
    both_ways: bool = False,
) -> DataFrame:
    queries, targets = (
        df.select("word_id", "word", "vector") for df in (queries, targets)
    )
    n_queries, size_bytes = queries.agg(F.count("*"), total_bytes(queries)).first()
    targets = spread(targets, "word_id") if n_queries >= MANY_QUERIES else targets
    fits_one_block = (
        fits_broadcast(queries, size_bytes) and count_blocks(queries, size_bytes) <= 1
    )
    kernel = partial(
        _search_blocks, k=k, mapping=mapping, both_ways=both_ways and fits_one_block
    )
    search = partial(_scan_targets, targets, kernel)

    if fits_one_block:
        candidates = search(
            queries.sparkSession.sparkContext.broadcast(queries.toArrow())
        )
    elif (
        n_queries >= SIFTED_QUERIES
        and not both_ways
        and (prefilter := _choose_prefilter(queries, targets, search, k, mapping))
    ):
        prefiltered_search = partial(
            _scan_targets, targets, partial(kernel, sieve=prefilter)
        )
        candidates = _search_with_prefilter(
            materialize(assign_cells(queries, mapping)),
            prefiltered_search,
            search,
            prefilter.least,
            k,
        )
    else:
        run_in_blocks = partial(
            in_broadcast_blocks, assign_cells(queries, mapping), together=["cell"]
        )
        candidates = run_in_blocks(search)
        if both_ways:
            candidates = materialize(
                _select_top_k(candidates, 1).select(candidates.columns)
            )
            candidates = candidates.unionByName(
                _find_reverse_candidates(candidates, targets, run_in_blocks, mapping)
            )
    placeholders = queries.select(
        F.col("word").alias("src_word"), F.lit(False).alias("backward")
    )
    return _select_top_k(
        candidates.unionByName(placeholders, allowMissingColumns=True), k
    )


def _choose_prefilter(
    queries: DataFrame,
    targets: DataFrame,
    search: Callable,
    k: int,
    mapping: AffineMap | None,
) -> CosinePrefilter | None:
    """Choose a prefilter from a sample of the queries, or return None if none would reduce the cost."""
    query_sample, target_sample = (
        sample_n(df, ["word_id"], SIEVE_SAMPLE, SIEVE_SEED).toArrow()
        for df in (queries, targets)
    )
    top_k = _select_top_k(
        search(queries.sparkSession.sparkContext.broadcast(query_sample)), k
    )
    kth_cosines = (
        top_k.filter(F.col("rank") == k)
        .select("cosine")
        .dropna()
        .toArrow()["cosine"]
        .to_numpy()
    )
    samples = (
        _VectorBlock(query_sample, mapping).units,
        _VectorBlock(target_sample).units,
    )
    return CosinePrefilter.choose(
        *(vectors[np.isfinite(vectors).all(axis=1)] for vectors in samples), kth_cosines
    )


def _search_with_prefilter(
    queries: DataFrame,
    prefiltered_search: Callable,
    full_search: Callable,
    min_cosine: float,
    k: int,
) -> DataFrame:
    """Run ``prefiltered_search``, using ``full_search`` for queries with fewer than ``k`` cosines >= ``min_cosine``."""
    candidates = in_broadcast_blocks(queries, prefiltered_search, together=["cell"])
    has_k_matches = (
        F.count_if(F.col("cosine") >= min_cosine).over(Window.partitionBy("src_word"))
        >= k
    )
    resolved = materialize(
        candidates.withColumn("_enough", has_k_matches)
        .filter("_enough")
        .drop("_enough")
    )
    unresolved = queries.join(
        resolved.select("src_word"),
        F.col("word").eqNullSafe(F.col("src_word")),
        "left_anti",
    )
    return resolved.unionByName(
        in_broadcast_blocks(unresolved, full_search, together=["cell"])
    )


def _find_reverse_candidates(
    choices: DataFrame,
    targets: DataFrame,
    run_in_blocks: Callable,
    mapping: AffineMap | None,
) -> DataFrame:
    """Find reverse candidates for matched targets, broadcasting their best cosines in blocks to avoid shuffling targets."""

    def search(claims: Block) -> DataFrame:
        return run_in_blocks(
            partial(
                _scan_targets,
                targets,
                partial(_search_reverse_candidates, claims=claims, mapping=mapping),
            )
        )

    return in_broadcast_blocks(
        choices.groupBy("tgt_id").agg(F.max("cosine").alias("claim")), search
    )


def _scan_targets(
    targets: DataFrame, kernel: Callable[..., Iterator[pa.Table]], block: Block
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_blocks = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_slices(len(batch), TARGETS_PER_BLOCK)
        )
        for candidates in kernel(block.value, target_blocks):
            yield from candidates.to_batches()

    return targets.mapInArrow(scan_partition, f"{MATCH_SCHEMA}, backward boolean")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    # Rank each candidate by the highest cosine within the tie tolerance of its own.
    tie_window = f"PARTITION BY src_word, backward ORDER BY cosine RANGE BETWEEN CURRENT ROW AND {TIE} FOLLOWING"
    with_level = candidates.withColumn(
        "level", F.expr(f"max(cosine) OVER ({tie_window})")
    )
    rank_window = Window.partitionBy("src_word", "backward").orderBy(
        F.desc_nulls_last("level"), "tgt_id"
    )
    return with_level.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


class _VectorBlock:
    """A block of query or target words and their L2-normalised vectors, sorted by id, excluding zero vectors.

    Among words with identical vectors, only the first ``max_copies`` are kept.
    """

    def __init__(
        self,
        words: pa.Table,
        mapping: AffineMap | None = None,
        max_copies: int | None = None,
    ) -> None:
        raw_vectors = words["vector"]
        indices = np.argsort(words["word_id"].to_numpy())
        dim = mapping.output_dim if mapping else to_matrix(raw_vectors[:1]).shape[1]
        if max_copies and len(indices) > max_copies and dim:
            dedup_keys = to_matrix(raw_vectors)[indices]
            dedup_keys = dedup_keys.view(f"V{dedup_keys[0].nbytes}")[:, 0]
            order = np.argsort(dedup_keys, kind="stable")
            later = order[max_copies:]
            earlier = order[:-max_copies]
            duplicates = [
                later[chunk][dedup_keys[later[chunk]] == dedup_keys[earlier[chunk]]]
                for chunk in chunk_slices(len(later))
            ]
            indices = np.delete(indices, np.concatenate(duplicates))
            del dedup_keys

        positions = np.full(len(words), -1)
        matrix = np.empty((len(indices), dim))
        positions[indices] = np.arange(len(indices))
        for chunk in chunk_slices(len(words)):
            vectors = (
                mapping.apply(raw_vectors[chunk])
                if mapping
                else to_matrix(raw_vectors[chunk], dim)
            )
            matrix[positions[chunk][positions[chunk] >= 0]] = vectors[
                positions[chunk] >= 0
            ]
        nonzero = np.flatnonzero(matrix.any(axis=1))
        self.words = words.drop_columns("vector").take(indices[nonzero])
        self.units = matrix[: len(nonzero)]
        for chunk in chunk_slices(len(nonzero)):
            vectors = matrix[nonzero[chunk]]
            self.units[chunk] = (
                vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
            )
        self.rough = self.units.astype(np.float32)


class _TopKCandidates:
    """Accumulates candidate top-``k`` neighbours for each word in ``source``.

    ``floor`` holds each word's minimum cosine threshold for candidates, and never decreases.
    """

    def __init__(self, source: _VectorBlock, k: int) -> None:
        self._own, self._k = source, k
        # Twice the worst-case rounding error of a single-precision dot product of unit vectors.
        self.margin = 2 * (source.units.shape[1] + 2) * np.finfo(np.float32).eps
        self.floor = np.full(len(source.words), -np.inf, np.float32)
        self._highest = np.full((len(source.words), k), -np.inf, np.float32)
        self._found: list[tuple[np.ndarray, pa.RecordBatch | pa.Table, np.ndarray]] = []

    def raise_floor(self, approx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Update the thresholds of ``rows`` from single-precision cosines with distinct words. Return the row maxima."""
        # The k-th largest of the per-chunk maxima is a cheap lower bound on the k-th largest value overall.
        column_chunks = np.array_split(
            approx, min(approx.shape[1], 8 * self._k - 7), axis=1
        )
        chunk_maxima = np.sort([chunk.max(axis=1) for chunk in column_chunks], axis=0)
        if len(chunk_maxima) >= self._k:
            self.floor[rows] = np.maximum(
                self.floor[rows], chunk_maxima[-self._k] - self.margin
            )
        return chunk_maxima[-1]

    def screen(self, neighbours: _VectorBlock, tiles: Iterable[SimilarityTile]) -> None:
        """Filter tiles of single-precision cosines by threshold, and rescore the candidates in double precision."""
        candidates = []
        for approx, rows, columns in tiles:
            # Once k cosines are known, they give a tighter threshold than the chunk maxima of a single tile.
            has_k_cosines = self._k > 1 and np.isfinite(self._highest[rows, 0]).all()
            row_maxima = (
                approx.max(axis=1) if has_k_cosines else self.raise_floor(approx, rows)
            )
            candidate_rows = np.flatnonzero(row_maxima >= self.floor[rows])
            for start in range(0, len(candidate_rows), ROWS_PER_RESCORING):
                batch = candidate_rows[start : start + ROWS_PER_RESCORING]
                candidate_columns = columns[
                    (approx[batch] >= self.floor[rows[batch], None]).any(axis=0)
                ]
                exact = (
                    self._own.units[rows[batch]] @ neighbours.units[candidate_columns].T
                )
                meets_threshold = exact >= self._floor_with(exact, rows[batch])[:, None]
                row_idx, column_idx = np.nonzero(
                    _top_k_candidate_mask(exact, meets_threshold, self._k)
                )
                candidates.append(
                    (
                        rows[batch[row_idx]],
                        candidate_columns[column_idx],
                        exact[row_idx, column_idx],
                    )
                )
        if candidates:
            rows, columns, cosines = map(np.concatenate, zip(*candidates))
            self._found.append((rows, neighbours.words.take(columns), cosines))

    def _floor_with(self, exact: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Update the thresholds of ``rows`` from their k-th highest cosine so far. No pair may be passed twice."""
        top_k = np.partition(
            np.hstack([self._highest[rows], exact], dtype=np.float32), -self._k
        )[:, -self._k :]
        self._highest[rows] = top_k
        self.floor[rows] = np.maximum(self.floor[rows], top_k[:, 0] - self.margin)
        return self.floor[rows]

    def tables(self, backward: bool) -> Iterator[pa.Table]:
        """Yield the candidates that meet the current threshold."""
        for rows, neighbours, cosines in self._found:
            retained = np.flatnonzero(cosines >= self.floor[rows])
            source = self._own.words.take(rows[retained])
            target = neighbours.take(retained)
            words = {
                "src_word": source["word"],
                "tgt_id": target["word_id"],
                "tgt_word": target["word"],
            }
            yield pa.table(
                words
                | {
                    "cosine": cosines[retained],
                    "backward": np.full(len(source), backward),
                }
            )


def _search_blocks(
    query_rows: pa.Table,
    target_blocks: Iterable[pa.RecordBatch],
    k: int,
    mapping: AffineMap | None,
    both_ways: bool,
    sieve: CosinePrefilter | None = None,
) -> Iterator[pa.Table]:
    queries = _VectorBlock(query_rows, mapping)
    forward = _TopKCandidates(queries, k)
    query_sketches = sieve and sieve.outline(queries.units, queries.rough)
    cone_index = ConeIndex(
        queries.units,
        queries.words["cell"].to_numpy() if "cell" in query_rows.column_names else None,
    )

    def iter_tiles(
        targets: _VectorBlock, backward: _TopKCandidates
    ) -> Iterator[SimilarityTile]:
        def update_thresholds(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            forward.raise_floor(queries.rough[rows] @ targets.rough[columns].T, rows)
            return forward.floor[rows]

        pairings = cone_index.in_reach(
            targets.rough, update_thresholds, k, forward.margin
        )
        if sieve:
            pairings = sieve.narrow(
                pairings,
                query_sketches,
                sieve.outline(targets.units, targets.rough),
                forward.margin,
            )
        for approx, rows, columns in _iter_similarity_tiles(queries, targets, pairings):
            if both_ways:
                backward.screen(queries, [(approx.T, columns, rows)])
            yield approx, rows, columns

    for target_rows in target_blocks:
        targets = _VectorBlock(target_rows, max_copies=k)
        if len(targets.words):
            backward = _TopKCandidates(targets, k)
            forward.screen(targets, iter_tiles(targets, backward))
            yield from backward.tables(backward=True)
    yield from forward.tables(backward=False)


def _search_reverse_candidates(
    query_rows: pa.Table,
    target_blocks: Iterable[pa.RecordBatch],
    claims: Block,
    mapping: AffineMap | None,
) -> Iterator[pa.Table]:
    """Yield candidate nearest queries for each target in ``claims``, using its best forward cosine as a lower bound."""
    matched_ids, cosines = (
        column.to_numpy() for column in claims.value.sort_by("tgt_id").columns
    )
    queries = _VectorBlock(query_rows, mapping)
    cone_index = ConeIndex(queries.units, queries.words["cell"].to_numpy())
    for target_rows in target_blocks:
        ids = target_rows["word_id"].to_numpy()
        if not len(
            matched_rows := target_rows.filter(
                matched_ids.searchsorted(ids) < matched_ids.searchsorted(ids, "right")
            )
        ):
            continue
        backward = _TopKCandidates(targets := _VectorBlock(matched_rows), 1)
        backward.floor[:] = (
            cosines[matched_ids.searchsorted(targets.words["word_id"].to_numpy())]
            - backward.margin
        )
        pairings = cone_index.rivals(targets.rough, backward.floor, backward.margin)
        tiles = _iter_similarity_tiles(
            queries, targets, ((np.sort(rows), columns) for rows, columns in pairings)
        )
        backward.screen(
            queries, ((approx.T, columns, rows) for approx, rows, columns in tiles)
        )
        yield from backward.tables(backward=True)


def _iter_similarity_tiles(
    queries: _VectorBlock, targets: _VectorBlock, pairings: Iterable[Pairing]
) -> Iterator[SimilarityTile]:
    """Yield cosine tiles for paired sets of queries and targets. Tiles share a buffer, so each overwrites the last."""
    buffer = np.empty(QUERIES_PER_PRODUCT * len(targets.words), np.float32)
    for query_indices, columns in pairings:
        target_vectors = (
            targets.rough
            if len(columns) == len(targets.words)
            else targets.rough[columns]
        )
        for rows in np.split(
            query_indices,
            range(QUERIES_PER_PRODUCT, len(query_indices), QUERIES_PER_PRODUCT),
        ):
            approx = buffer[: len(rows) * len(columns)].reshape(len(rows), -1)
            yield np.matmul(
                queries.rough[rows], target_vectors.T, out=approx
            ), rows, columns


def _top_k_candidate_mask(cosines: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Restrict ``mask`` to the columns that could be in a row's top ``k`` across all tiles. Columns are in id order.

    A column is pruned once ``k`` earlier columns have an equal or higher cosine. This keeps the candidate set
    small even when many vectors have the same direction.
    """
    if not len(overflow_rows := np.flatnonzero(mask.sum(axis=1) > k)):
        return mask
    cosines = cosines[overflow_rows]
    remaining = np.where(
        cosines >= np.partition(cosines, -k, axis=1)[:, -k, None] - TIE,
        cosines,
        -np.inf,
    )
    selected = np.zeros(remaining.shape, bool)
    prefix_max = np.full(remaining.shape, -np.inf)
    for _ in range(k):
        np.maximum.accumulate(remaining[:, :-1], axis=1, out=prefix_max[:, 1:])
        selected |= remaining > prefix_max
        remaining[selected] = -np.inf
    mask[overflow_rows] &= selected
    return mask
