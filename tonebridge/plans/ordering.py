"""Distributed row numbering and running totals that avoid moving a whole table or group into one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.plans.sizing import disable_broadcast
from tonebridge.plans.workspace import materialize

BLOCK_WIDTH = 65_536


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "position",
    span: str | None = None,
) -> DataFrame:
    """Add a zero-based row number ordered by the ``order_by`` columns, which must form a unique key.

    If ``span`` is set, that column gives the number of positions each row occupies, and the row gets its start offset.
    Rows are range-partitioned, and each partition is offset by the total size of the preceding partitions.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    size_expr = F.count("*") if span is None else F.sum(span)
    partition_stats = partitioned_df.groupBy("_range").agg(
        size_expr.alias("size"), F.min("_row").alias("_first_row")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    sizes = partition_stats["size"].to_numpy()
    offsets = partition_stats.drop_columns("size").append_column(
        "_offset", pa.array(np.cumsum(sizes) - sizes, pa.int64())
    )
    if span is None:
        local_position = F.col("_row") - F.col("_first_row")
    else:
        local_position = F.sum(span).over(
            _cumulative_window(["_range"], "_row")
        ) - F.col(span)
    # The offsets table has one row per partition, so it is safe to broadcast.
    return (
        partitioned_df.join(
            F.broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
        )
        .withColumn(output_col, F.col("_offset") + local_position)
        .drop("_range", "_row", "_first_row", "_offset")
    )


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, measures: dict[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``measures``.

    ``order_by`` must be an integer column that is unique within a group. Nulls count as 0. Groups are split into
    blocks by ``order_by`` range, so each window partition holds only one block's rows or one group's block totals.
    """
    keys = [*group_by, "_block"]
    blocked_df = df.withColumns(
        {name: F.coalesce(measure, F.lit(0)) for name, measure in measures.items()}
    )
    blocked_df = blocked_df.withColumn("_block", F.floor(F.col(order_by) / BLOCK_WIDTH))
    prior_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            *(
                F.coalesce(F.sum(name).over(prior_blocks), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
        )
    )
    totals = {
        name: F.col(f"_before_{name}")
        + F.sum(name).over(_cumulative_window(keys, order_by))
        for name in measures
    }
    return (
        disable_broadcast(blocked_df)
        .join(offsets_df, keys)
        .withColumns(totals)
        .select(*df.columns, *measures)
    )


def bucketize(key: Column, bounds: Sequence[int]) -> Column:
    """Return the number of ascending ``bounds`` that are <= ``key``, using binary search. Null keys map to 0."""
    if not bounds:
        return F.lit(0)
    # One string is much cheaper to send to the JVM than many numeric literals, and Spark constant-folds the array.
    bounds_array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<long>")
    strides = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(bounds_array, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> Window:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
