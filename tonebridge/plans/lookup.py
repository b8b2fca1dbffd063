"""Skew-aware lookups from a corpus into a vocabulary-like table.

Word frequencies are heavily skewed, so a plain shuffle join on the word would send a large share of
the corpus to one task. These helpers check the table's size first. It is broadcast if it is small, or if the
subset referenced by the corpus is small. Otherwise it is split by key frequency: hot keys
are broadcast, and each slice of the corpus is joined only to the cold keys it references.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tonebridge.plans.arrays import (
    to_contiguous,
    list_lengths,
    pieces,
    lookup_indices,
    to_lists,
)
from tonebridge.plans.sizing import (
    broadcast_if_small,
    fits_broadcast,
    disable_broadcast,
    shuffle_partition_count,
    total_bytes,
)
from tonebridge.plans.workspace import materialize

# A kernel takes a batch of values and the prepared table, and yields the results in consecutive chunks.
Kernel = Callable[[pa.Array, Any], Iterator[pa.Array]]

SLICE_ROWS = 16_384
WIDE_SLICE_ROWS = 1_024
# The slice sizes above apply to values up to this length, and are halved each time the length doubles.
TYPICAL_LENGTH = 128
ELEMENTS_PER_CHUNK = 4_096
# monotonically_increasing_id stores the row number in this many low bits, with the partition id above them.
ROW_NUMBER_BITS = 33
# Keys are ranked into log-scale frequency buckets (grades), each split by hash into sub-buckets (steps).
GRADES_PER_DOUBLING, STEPS_PER_GRADE = 4, 32


def lookup_join(
    df: DataFrame, table: DataFrame, on: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to the unskewed ``table`` using a broadcast or salted join.

    ``salt_by`` names a column of ``df`` that varies among rows with the same join key.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), on, how)
    salt = F.pmod(F.hash(salt_by), F.lit(shuffle_partition_count(df.sparkSession)))
    salted = materialize(df.withColumn("_salt", salt))
    salted_table = (
        salted.select(on, "_salt").distinct().join(disable_broadcast(table), on)
    )
    return salted.join(disable_broadcast(salted_table), [on, "_salt"], how).drop(
        "_salt"
    )


def semi_join_keys(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``table`` whose unique key ``on`` occurs in the single column of ``keys``.

    The keys are materialized first; otherwise Spark would start shuffling the table before it knows they are small
    enough to broadcast.
    """
    distinct = materialize(keys.toDF(on).distinct())
    return table.join(
        (
            F.broadcast(distinct)
            if fits_broadcast(distinct)
            else disable_broadcast(distinct)
        ),
        on,
        "left_semi",
    )


def split_hot_keys(
    table: DataFrame, key: str, freq_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized table into the hottest rows that fit in a broadcast and the rest, dropping ``freq_col``.

    The cutoff comes from a bounded-size histogram, which avoids sorting the table.
    """
    rank = F.floor(GRADES_PER_DOUBLING * F.log2(freq_col)) * STEPS_PER_GRADE + F.pmod(
        F.hash(key), STEPS_PER_GRADE
    )
    histogram = sorted(
        table.groupBy(rank).agg(total_bytes(table.drop(freq_col))).collect(),
        reverse=True,
    )
    cumulative_bytes = list(accumulate(size for _, size in histogram))
    n_hot_buckets = bisect_left(
        cumulative_bytes, True, key=lambda total: not fits_broadcast(table, total)
    )
    is_hot = rank >= histogram[n_hot_buckets - 1][0] if n_hot_buckets else F.lit(False)
    return table.filter(is_hot).drop(freq_col), table.filter(~is_hot).drop(freq_col)


class TaskLookup:
    """A lookup table for use inside Python tasks. Build it once and apply it many times.

    ``prepare`` converts the Arrow table that a task receives into the structure the kernel expects.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str,
        prepare: Callable[[pa.Table], Any],
        size_bytes: int | None = None,
    ) -> None:
        self._table = table
        self._key = key
        self._prepare = prepare
        self._broadcast = self._shared_if_small(table, size_bytes)

    def apply(
        self,
        df: DataFrame,
        values: Column,
        kernel: Kernel,
        output_field: StructField,
        needed_keys: Callable[[Column], Column] = lambda keys: keys,
        slice_rows: int = SLICE_ROWS,
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Add the column ``output_field`` by applying ``kernel`` to ``values``, a string or array column.

        ``needed_keys`` maps a value to an array of all the keys the kernel may look up. The columns in
        ``drop`` are only needed to compute the values, and are dropped before any shuffle.
        """
        keep_cols = [
            name for name in df.columns if name not in (output_field.name, *drop)
        ]
        inputs, table, broadcast_table = (
            df.select(*keep_cols, values.alias("_values")),
            self._table,
            self._broadcast,
        )
        if broadcast_table is None:
            keys = inputs.select(
                F.explode_outer(needed_keys(F.col("_values"))).alias(self._key)
            )
            key_counts = materialize(
                keys.groupBy(self._key).agg(F.count("*").alias("_uses"))
            )
            table = materialize(
                table.join(broadcast_if_small(key_counts), self._key).select(
                    *table.columns, "_uses"
                )
            )
            broadcast_table = self._shared_if_small(table.drop("_uses"))
        if broadcast_table is None:
            return self._apply_by_slice(
                _assign_slices(inputs, slice_rows),
                table,
                kernel,
                output_field,
                needed_keys,
            )

        @F.arrow_udf(output_field.dataType)
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from kernel(batch, broadcast_table.value)

        # Mark the UDF nondeterministic so the optimizer does not duplicate this expensive call in inferred filters.
        return inputs.select(
            *keep_cols, look_up.asNondeterministic()("_values").alias(output_field.name)
        )

    def _shared_if_small(
        self, table: DataFrame, size_bytes: int | None = None
    ) -> Broadcast | None:
        sc = table.sparkSession.sparkContext
        return (
            sc.broadcast(self._prepare(table.toArrow()))
            if fits_broadcast(table, size_bytes)
            else None
        )

    def _apply_by_slice(
        self,
        sliced: DataFrame,
        table: DataFrame,
        kernel: Kernel,
        output_field: StructField,
        needed_keys: Callable[[Column], Column],
    ) -> DataFrame:
        spark = sliced.sparkSession
        key = self._key
        prepare = self._prepare
        hot_table, cold_table = split_hot_keys(table, key, "_uses")
        hot_broadcast = spark.sparkContext.broadcast(hot_table.toArrow())
        n_partitions = shuffle_partition_count(spark)
        slice_keys = sliced.select(
            "_slice", F.explode(needed_keys(F.col("_values"))).alias(key)
        )
        slice_keys = slice_keys.join(
            F.broadcast(hot_table.select(key)), key, "left_anti"
        ).distinct()
        # Re-alias the slice column to disambiguate the two sides of the cogroup, which share lineage.
        cold_by_slice = slice_keys.join(disable_broadcast(cold_table), key).withColumn(
            "_slice", F.col("_slice")
        )

        def look_up(batch: pa.Table, cold_entries: pa.Table) -> pa.Table:
            batch_keys = pc.unique(to_contiguous(batch["_keys"]).flatten())
            hot_entries = hot_broadcast.value.filter(
                pc.is_in(hot_broadcast.value[key], batch_keys)
            )
            entries = pa.concat_tables(
                [hot_entries, cold_entries.drop_columns("_slice")],
                promote_options="default",
            )
            results = pa.chunked_array(
                list(kernel(to_contiguous(batch["_values"]), prepare(entries)))
            )
            return batch.drop_columns(["_slice", "_values", "_keys"]).append_column(
                output_field.name, results
            )

        return (
            sliced.repartition(n_partitions, "_slice")
            .withColumn("_keys", needed_keys(F.col("_values")))
            .groupBy("_slice")
            .cogroup(
                cold_by_slice.repartition(n_partitions, "_slice").groupBy("_slice")
            )
            .applyInArrow(
                look_up,
                StructType([*sliced.drop("_slice", "_values").schema, output_field]),
            )
        )


def _assign_slices(df: DataFrame, slice_rows: int) -> DataFrame:
    """Assign a ``_slice`` id to nearby rows of similar length, so their keys are deduplicated before any shuffle."""
    numbered = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    length = (
        F.array_size("_values")
        if isinstance(df.schema["_values"].dataType, ArrayType)
        else F.length("_values")
    )
    length_bucket = F.ceil(F.log2(F.greatest(length / TYPICAL_LENGTH, F.lit(1))))
    chunk_id = F.floor(
        F.col("_row") % (1 << ROW_NUMBER_BITS) * F.pow(2, length_bucket) / slice_rows
    )
    return numbered.withColumn(
        "_slice",
        F.xxhash64(F.shiftright("_row", ROW_NUMBER_BITS), length_bucket, chunk_id),
    ).drop("_row")


def lookup_elements(
    df: DataFrame,
    array_col: str,
    table: DataFrame,
    output_col: str,
    default: Any = None,
) -> DataFrame:
    """Add ``output_col`` by mapping each key in ``array_col`` to its value, or to ``default`` if it is missing.

    ``table`` has two columns, a unique key and its value. Null arrays stay null. Spark cannot join inside an
    array, and exploding, joining and regrouping would shuffle and sort every element of the corpus.
    An Arrow gather avoids this by operating directly on the arrays.
    """
    key_field, value_field = table.schema

    def prepare(entries: pa.Table) -> tuple[pa.Array, pa.Array]:
        values = to_contiguous(entries[value_field.name])
        return to_contiguous(entries[key_field.name]), pa.concat_arrays(
            [values, pa.array([default], values.type)]
        )

    slice_rows = (
        WIDE_SLICE_ROWS if isinstance(value_field.dataType, ArrayType) else SLICE_ROWS
    )
    output_field = StructField(output_col, ArrayType(value_field.dataType))
    return TaskLookup(table, key_field.name, prepare).apply(
        df, F.col(array_col), _gather, output_field, slice_rows=slice_rows
    )


def _gather(arrays: pa.Array, table: tuple[pa.Array, pa.Array]) -> Iterator[pa.Array]:
    keys, values = table
    lengths = list_lengths(arrays)
    indices = lookup_indices(arrays.flatten(), keys)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    for chunk in pieces(lengths, ELEMENTS_PER_CHUNK):
        chunk_values = values.take(indices[offsets[chunk.start] : offsets[chunk.stop]])
        yield to_lists(chunk_values, lengths[chunk], arrays[chunk].is_null())
