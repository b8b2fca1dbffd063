"""The affine map ``y = W.x + b`` from one language's word vectors to another's, and its least-squares fit."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.plans.arrays import from_matrix, chunk_slices, to_matrix
from tonebridge.plans.workspace import materialize

# Number of per-partition triangular factors merged by each task.
FAN_IN = 16
# Bounds memory use: each factorization makes several double-precision copies of its rows.
PAIRS_PER_FACTORIZATION = 2_048
# Relative tolerance: singular values and coefficients below this fraction of the largest are floating-point noise.
NOISE_LEVEL = 1e-12


@dataclass(frozen=True, eq=False)
class AffineMap:
    """An affine transformation. ``weights`` has one row per output dimension."""

    weights: np.ndarray
    bias: np.ndarray

    def __post_init__(self) -> None:
        if self.weights.ndim != 2 or self.bias.shape != self.weights.shape[:1]:
            raise ValueError(
                f"a map with weights of shape {self.weights.shape} cannot have bias {self.bias.shape}"
            )

    @property
    def input_dim(self) -> int:
        return self.weights.shape[1]

    @property
    def output_dim(self) -> int:
        return self.weights.shape[0]

    @classmethod
    def identity(cls, dim: int) -> AffineMap:
        return cls(np.eye(dim), np.zeros(dim))

    def project(self, vector: Column | str) -> Column:
        """Project a vector column in double precision, using one matrix multiplication per batch."""

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.apply(vectors))

        return project(vector)

    def squared_error(self, vector: Column | str, target: Column | str) -> Column:
        """Return the squared error between the projected vector and the target, averaged over dimensions."""

        @F.arrow_udf("double")
        def squared_error(vectors: pa.Array, targets: pa.Array) -> pa.Array:
            row_slices = chunk_slices(len(vectors))
            errors = (
                self.apply(vectors[rows]) - to_matrix(targets[rows], self.output_dim)
                for rows in row_slices
            )
            return pa.array(
                np.concatenate([np.square(error).mean(axis=1) for error in errors])
            )

        return squared_error(vector, target)

    def apply(self, vectors: pa.Array) -> np.ndarray:
        """Return the projected vectors as a matrix with one vector per row. Intended for use inside Spark tasks."""
        return (
            to_matrix(vectors, self.input_dim).astype(np.float64) @ self.weights.T
            + self.bias
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``out_dim, weights, bias`` with one row per output dimension."""
        out_dim = np.arange(self.output_dim, dtype=np.int32)
        table = pa.table(
            {
                "out_dim": out_dim,
                "weights": from_matrix(self.weights),
                "bias": self.bias,
            }
        )
        return spark.createDataFrame(table)


def fit_affine(
    pairs: DataFrame, input_dim: int, output_dim: int, ridge: float = 0.0
) -> AffineMap:
    """Fit the least-squares map from ``src_vector`` to ``tgt_vector``, taking the minimum-norm one if not unique.

    Each partition reduces its rows of ``[x, 1, y]`` to a triangular factor with the same solution, and
    the factors are merged by tree reduction (tall-skinny QR; Demmel, Grigori, Hoemmen and Langou, 2012).
    Like the normal equations this takes a single pass, but it does not square the condition number.
    ``ridge`` is the L2 penalty on W. Vectors that do not match the given dimensions raise an error.
    """
    unknowns = input_dim + 1
    num_columns = input_dim + 1 + output_dim
    schema = "equation array<double>"
    factor_partition = partial(
        _factor_pairs, input_dim=input_dim, output_dim=output_dim
    )
    factors = materialize(
        pairs.select("src_vector", "tgt_vector").mapInArrow(factor_partition, schema)
    )
    while (num_partitions := factors.rdd.getNumPartitions()) > FAN_IN:
        merge_factors = partial(_factor_equations, unknowns=unknowns)
        factors = materialize(
            factors.coalesce(math.ceil(num_partitions / FAN_IN)).mapInArrow(
                merge_factors, schema
            )
        )

    penalty = math.sqrt(ridge) * np.eye(input_dim, num_columns)
    system = np.vstack([to_matrix(factors.toArrow()["equation"], num_columns), penalty])
    solution = np.linalg.lstsq(
        system[:, :unknowns], system[:, unknowns:], rcond=NOISE_LEVEL
    )[0]
    # Zero out floating-point noise, which would otherwise map a zero vector to one with a spurious direction.
    solution[np.abs(solution) < NOISE_LEVEL * np.abs(solution).max()] = 0
    return AffineMap(np.ascontiguousarray(solution[:-1].T), solution[-1].copy())


def _factor_pairs(
    batches: Iterator[pa.RecordBatch], input_dim: int, output_dim: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(len(batch), PAIRS_PER_FACTORIZATION)
    )
    blocks = (
        np.hstack(
            [
                to_matrix(pairs[0], input_dim),
                np.ones((pairs.num_rows, 1)),
                to_matrix(pairs[1], output_dim),
            ]
        )
        for pairs in chunks
    )
    return _factor(blocks, input_dim + 1)


def _factor_equations(
    batches: Iterator[pa.RecordBatch], unknowns: int
) -> Iterator[pa.RecordBatch]:
    return _factor((to_matrix(batch["equation"]) for batch in batches), unknowns)


def _factor(blocks: Iterable[np.ndarray], unknowns: int) -> Iterator[pa.RecordBatch]:
    """Incrementally QR-factorize ``blocks`` and yield the first ``unknowns`` rows of the R factor.

    The remaining rows only contain the residual, which does not affect the solution.
    """
    factor = None
    for block in blocks:
        factor = np.linalg.qr(
            block if factor is None else np.vstack([factor, block]), mode="r"
        )[:unknowns]
    if factor is not None:
        yield pa.record_batch({"equation": from_matrix(factor)})
