"""Find the exact k-th smallest key of a DataFrame without a global sort.

Each partition reports its median and row count. The median of those medians, weighted by row count, has at least a
quarter of all keys on either side, so each iteration discards at least a quarter regardless of the key distribution
(Saukas and Song, "Efficient Selection Algorithms on Distributed Memory Computers", 1998).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.plans.sizing import cores
from tonebridge.plans.workspace import materialize

KEYS_PER_PARTITION = 2_000_000
# Collect the keys to the driver once at most this many remain.
LAST_KEYS = 256
# Materialize the remaining keys again once their count has shrunk by this factor.
SHRINKAGE = 32

Key = tuple[int, ...]
# A partition's median and remaining key count.
Summary = tuple[Key, int]


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th smallest row (1-based). Rows must be distinct and all columns must be non-null longs."""
    n_materialized = n_remaining = keys.count()
    if not 1 <= k <= n_remaining:
        raise ValueError(f"there is no key number {k} among {n_remaining}")
    n_partitions = max(
        cores(keys.sparkSession), math.ceil(n_remaining / KEYS_PER_PARTITION)
    )
    keys = materialize(
        keys.repartition(n_partitions).sortWithinPartitions(keys.columns)
    )
    key = F.struct(*keys.columns)
    summaries = _summarise_partitions(keys, F.lit(True))[True]
    while n_remaining > LAST_KEYS:
        pivot = weighted_median(summaries)
        pivot_literal = key_literal(keys.columns, pivot)
        summaries_by_side = _summarise_partitions(
            keys.filter(key != pivot_literal), key < pivot_literal
        )
        pivot_rank = 1 + sum(size for _, size in summaries_by_side[True])
        if k == pivot_rank:
            return pivot
        if k < pivot_rank:
            keys = keys.filter(key < pivot_literal)
            summaries = summaries_by_side[True]
            n_remaining = pivot_rank - 1
        else:
            keys = keys.filter(key > pivot_literal)
            summaries = summaries_by_side[False]
            n_remaining = n_remaining - pivot_rank
            k = k - pivot_rank
        if LAST_KEYS < n_remaining < n_materialized / SHRINKAGE:
            keys = materialize(keys)
            n_materialized = n_remaining
    return tuple(sorted(keys.collect())[k - 1])


def weighted_median(summaries: list[Summary]) -> Key:
    """Return the first partition median, in sorted order, at which the cumulative key count reaches half the total."""
    medians, sizes = zip(*sorted(summaries))
    total = sum(sizes)
    return next(
        median
        for median, cumulative_size in zip(medians, accumulate(sizes))
        if 2 * cumulative_size >= total
    )


def key_literal(column_names: list[str], key: Key) -> Column:
    """Convert ``key`` to a struct literal that can be compared with a struct of ``column_names``."""
    return F.struct(
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in zip(column_names, key)
        )
    )


def _summarise_partitions(keys: DataFrame, side: Column) -> dict[bool, list[Summary]]:
    """Return the partition summaries for both sides of a pivot.

    A single pass provides both the counts for this iteration and the medians for the next.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.concat_batches(batches)
            for side_rows in filter(
                len, (rows.filter(rows["_side"]), rows.filter(pc.invert(rows["_side"])))
            ):
                yield side_rows.slice(len(side_rows) // 2, 1).append_column(
                    "_size", pa.array([len(side_rows)])
                )

    tagged_keys = keys.withColumn("_side", side)
    summaries_by_side = {True: [], False: []}
    for *median, side_flag, size in tagged_keys.mapInArrow(
        summarise_partition, f"{tagged_keys.schema.toDDL()}, _size long"
    ).collect():
        summaries_by_side[side_flag].append((tuple(median), size))
    return summaries_by_side
