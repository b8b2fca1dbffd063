"""Partition a vector space into cells with spherical k-means over quantized vectors (codes).

A code is the unit vector scaled by ``QUANTIZATION_SCALE`` and stored as int16. Dot products of codes stay below
2 ** 24, where float32 is exact, so results do not depend on batching or summation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.models.affine import AffineMap
from tonebridge.operators.sampling import HASH_BITS, random_sort_key, sample_n
from tonebridge.plans.arrays import (
    ArrowColumn,
    to_contiguous,
    from_matrix,
    chunk_slices,
    sum_by_key,
    to_matrix,
)
from tonebridge.plans.sizing import cores, spread
from tonebridge.plans.workspace import materialize

QUANTIZATION_SCALE = 4_000
# The centroids are broadcast; at this limit they take 20 MB at 300 dimensions.
MAX_CELLS = 16_384
TRAINING_ROWS_PER_CELL = 64
CLUSTERING_PASSES = 2
ROWS_PER_MATMUL = 512


def encode(vector: Column | str, mapping: AffineMap | None = None) -> Column:
    """Quantize a vector to a binary code, applying ``mapping`` first if given. Zero vectors yield null."""

    @F.arrow_udf("binary")
    def encode_batch(vectors: pa.Array) -> pa.Array:
        as_matrix = (
            mapping.apply
            if mapping
            else partial(to_matrix, width=to_matrix(vectors[:1]).shape[1])
        )
        codes = np.vstack(
            [
                _quantize(as_matrix(vectors[chunk])).astype("<i2")
                for chunk in chunk_slices(len(vectors))
            ]
        )
        return pa.array(
            [code.tobytes() for code in codes], pa.binary(), mask=~codes.any(axis=1)
        )

    # Mark the UDF as nondeterministic so that a filter on its result does not evaluate it twice.
    return encode_batch.asNondeterministic()(vector)


def codes_to_matrix(codes: ArrowColumn) -> np.ndarray:
    """Return an int16 matrix with one row per code, backed by the Arrow buffer. Runs inside a task."""
    codes = to_contiguous(codes).cast(pa.large_binary())
    _, offsets, data = codes.buffers()
    start, stop = np.frombuffer(offsets, np.int64, codes.offset + len(codes) + 1)[
        [codes.offset, -1]
    ].tolist()
    return np.frombuffer(data[start:stop], "<i2").reshape(len(codes), -1)


def decode(codes: ArrowColumn) -> np.ndarray:
    """Return an integer-valued float32 matrix with one row per code. Runs inside a task."""
    return codes_to_matrix(codes).astype(np.float32)


@dataclass(frozen=True, eq=False)
class CellCentroids:
    """Cell ids (``numbers``) and their centroids (``centres``), stored as decoded codes."""

    numbers: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, encoded_df: DataFrame, n_rows: int, seed: int) -> CellCentroids:
        """Fit centroids to a DataFrame of word_id and code. Training only needs a bounded sample."""
        n_cells = min(MAX_CELLS, n_rows, 4 * math.isqrt(n_rows))
        fraction = min(1.0, n_cells * TRAINING_ROWS_PER_CELL / n_rows)
        sample = encoded_df.filter(
            random_sort_key(["word_id"], seed) < int(fraction * 2**HASH_BITS)
        ).select("word_id", "code")
        sample = materialize(
            sample.repartition(cores(encoded_df.sparkSession), "word_id")
        )
        initial_centroids = (
            sample_n(sample, ["word_id"], n_cells, seed).toArrow().sort_by("word_id")
        )
        model = cls(
            np.arange(len(initial_centroids), dtype=np.int32),
            decode(initial_centroids["code"]),
        )
        for _ in range(CLUSTERING_PASSES):
            sums = _sum_by_cell(model.assign(sample, 1)).toArrow()
            centroids = model.centres.copy()
            centroids[sums["cell"].to_numpy()] = _quantize(to_matrix(sums["total"]))
            model = cls(model.numbers, centroids)
        return model

    def assign(self, encoded_df: DataFrame, n: int) -> DataFrame:
        """Add ``cells``: the ids of the ``n`` cells nearest to each code, in no particular order."""
        broadcast = encoded_df.sparkSession.sparkContext.broadcast(
            (self.numbers, self.centres)
        )
        n = min(n, len(self.numbers))

        @F.arrow_udf("array<int>")
        def find_nearest_cells(codes: pa.Array) -> pa.Array:
            cell_ids, centroids = broadcast.value
            chunks = np.array_split(decode(codes), len(codes) // ROWS_PER_MATMUL + 1)
            return from_matrix(
                np.vstack(
                    [
                        cell_ids[np.argpartition(c @ centroids.T, -n, axis=1)[:, -n:]]
                        for c in chunks
                    ]
                )
            )

        return encoded_df.withColumn("cells", find_nearest_cells("code"))

    def with_reach(self, encoded_df: DataFrame, n: int) -> DataFrame:
        """Add ``reach``: each code's dot product with its ``n``-th nearest centroid, the cutoff for its ``n`` cells."""
        broadcast = encoded_df.sparkSession.sparkContext.broadcast(self.centres)
        n = min(n, len(self.numbers))

        @F.arrow_udf("float")
        def compute_threshold(codes: pa.Array) -> pa.Array:
            chunks = np.array_split(
                codes_to_matrix(codes), len(codes) // ROWS_PER_MATMUL + 1
            )
            return pa.array(
                np.concatenate(
                    [
                        np.partition(c @ broadcast.value.T, -n)[:, -n].copy()
                        for c in chunks
                    ]
                )
            )

        return encoded_df.withColumn("reach", compute_threshold("code"))

    def only(self, cell_ids: np.ndarray) -> CellCentroids:
        mask = np.isin(self.numbers, cell_ids)
        return CellCentroids(self.numbers[mask], self.centres[mask])


def assign_cells(
    words: DataFrame, mapping: AffineMap | None = None, seed: int = 17
) -> DataFrame:
    """Assign each word to its nearest ``cell``, applying ``mapping`` first if given and then dropping zero vectors."""
    encoded_df = materialize(
        spread(words, "word_id")
        .withColumn("code", encode("vector", mapping))
        .dropna(subset="code")
    )
    if not (n_rows := encoded_df.count()):
        return encoded_df.select(*words.columns, F.lit(0).alias("cell"))
    return (
        CellCentroids.fit(encoded_df, n_rows, seed)
        .assign(encoded_df, 1)
        .select(*words.columns, F.col("cells")[0].alias("cell"))
    )


def _quantize(vectors: np.ndarray) -> np.ndarray:
    vectors_f64 = vectors.astype(np.float64, copy=False)
    norms = np.linalg.norm(vectors_f64, axis=1, keepdims=True)
    return np.rint(vectors_f64 * (QUANTIZATION_SCALE / np.where(norms > 0, norms, 1)))


def _sum_by_cell(assigned_df: DataFrame) -> DataFrame:
    def sum_vectors(cell_ids: np.ndarray, vectors: np.ndarray) -> pa.Table:
        distinct_ids, totals = sum_by_key(cell_ids, vectors.astype(np.int64))
        return pa.table({"cell": distinct_ids, "total": from_matrix(totals)})

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from sum_vectors(
                to_matrix(batch["cells"])[:, 0], decode(batch["code"])
            ).to_batches()

    schema = "cell int, total array<bigint>"
    return (
        assigned_df.mapInArrow(compute_partial_sums, schema)
        .withColumn("bucket", F.col("cell") % cores(assigned_df.sparkSession))
        .groupBy("bucket")
        .applyInArrow(
            lambda sums: sum_vectors(sums["cell"].to_numpy(), to_matrix(sums["total"])),
            schema,
        )
    )
