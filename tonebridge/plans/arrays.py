"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# Process vectors in chunks of this size to keep their double-precision copies small.
VECTORS_PER_CHUNK = 1_024
# Temporary arrays of about this many values fit in the CPU cache.
VALUES_PER_CACHE_CHUNK = 32_768


def to_contiguous(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(vectors: ArrowColumn, width: int | None = None) -> np.ndarray:
    """Stack a column of vectors into a matrix, rejecting vectors of unequal length."""
    lengths = list_lengths(vectors)
    if width is None:
        width = int(lengths[0]) if len(lengths) else 0
    if (lengths != width).any():
        raise ValueError(
            f"expected vectors of length {width}, found one of length {lengths[lengths != width][0]}"
        )
    return (
        to_contiguous(vectors)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lengths), width)
    )


def to_lists(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_lists(
        np.ascontiguousarray(matrix).ravel(), np.full(len(matrix), matrix.shape[1])
    )


def lookup_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set=to_contiguous(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` when most values are distinct."""
    values = np.sort(values)
    return values[run_starts(values)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def pieces(lengths: np.ndarray, size: int) -> list[slice]:
    """Group rows of the given lengths into consecutive chunks of about ``size`` elements, never splitting a row."""
    _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lengths)])]


def chunk_slices(n_rows: int, size: int = VECTORS_PER_CHUNK) -> list[slice]:
    """Split ``n_rows`` rows into consecutive chunks of at most ``size``. Empty input produces one empty chunk."""
    return [slice(start, start + size) for start in range(0, max(n_rows, 1), size)]


def cache_sized_slices(n_rows: int, width: int) -> list[slice]:
    """Split ``n_rows`` rows of ``width`` values into chunks sized for the CPU cache, with a minimum size of one row."""
    return chunk_slices(n_rows, max(1, VALUES_PER_CACHE_CHUNK // max(1, width)))


def first_occurrence_indices(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each consecutive sequence in ``values``, return the index of the first identical sequence."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize
    sequences = pa.Array.from_buffers(
        pa.large_binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )
    return lookup_indices(sequences, sequences)


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the matrix rows for each key."""
    order = np.argsort(keys, kind="stable")
    distinct_keys, starts, counts = np.unique(
        keys[order], return_index=True, return_counts=True
    )
    if len(distinct_keys) == len(keys):
        return distinct_keys, rows[order]
    sums = np.empty((len(distinct_keys), rows.shape[1]), rows.dtype)
    # Keys with the same row count form a rectangular block, which is gathered and summed in cache-sized chunks.
    for count in np.unique(counts).tolist():
        key_indices = np.flatnonzero(counts == count)
        row_indices = order[starts[key_indices, None] + np.arange(count)]
        first_slice, *remaining_slices = cache_sized_slices(count, rows.shape[1])
        for chunk in cache_sized_slices(len(key_indices), count * rows.shape[1]):
            total = (
                rows[row_indices[chunk, first_slice]].sum(axis=1)
                if count > 1
                else rows[row_indices[chunk, 0]]
            )
            for row_slice in remaining_slices:
                block = rows[row_indices[chunk, row_slice]]
                block[:, 0] += total
                total = block.sum(axis=1)
            sums[key_indices[chunk]] = total
    return distinct_keys, sums
