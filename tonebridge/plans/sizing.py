"""Helpers for table size estimation, partitioning and broadcast decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, FloatType, NumericType, StringType

BROADCAST_SETTING = "spark.tonebridge.maxBroadcastBytes"
# Large enough for the Chinese classifier's 60,000 300-dimensional vectors.
DEFAULT_BROADCAST_BYTES = 96 << 20


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that feeds a compute-heavy stage and must not be coalesced by size."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def input_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan or checkpoint by ``key`` only if it has fewer partitions than the cluster has cores."""
    min_partitions = cores(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, key)
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return 16 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        element_bytes = 4 if isinstance(data_type.elementType, FloatType) else 8
        return 16 + element_bytes * F.coalesce(F.array_size(value), F.lit(0))
    if isinstance(data_type, NumericType):
        return F.lit(8)
    raise TypeError(f"cannot size a column of type {data_type.simpleString()}")


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = sum(
        _value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for inputs that may be far larger than Spark estimates, like vectors or decoded files."""
    return df.hint("merge")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    Scans the data unless ``size_bytes`` gives an upper bound, because file sizes and plan estimates can be far too low.
    """
    if size_bytes is None:
        size_bytes = df.agg(total_bytes(df)).first()[0]
    return size_bytes <= broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized input if its measured size fits; otherwise hint a merge join, which can handle skew."""
    return F.broadcast(df) if fits_broadcast(df) else disable_broadcast(df)
