"""Blockwise comparison of every query row against all rows of another table, without shuffling that table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.plans.sizing import total_bytes
from tonebridge.plans.workspace import materialize, scratch_path
from tonebridge.sources.files import qualified_uri, resolve_arrow_uri

BLOCK_SETTING = "spark.tonebridge.queryBlockBytes"
DEFAULT_BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class StoredBlock:
    """A block of rows in shared storage, which tasks read through ``value`` like a broadcast variable."""

    uri: str

    @property
    def value(self) -> pa.Table:
        filesystem, path = resolve_arrow_uri(self.uri)
        return pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        )


Block = Broadcast | StoredBlock


def count_blocks(queries: DataFrame, size_bytes: int | None = None) -> int:
    """Return the number of blocks needed for ``queries``. Triggers a scan unless ``size_bytes`` is given."""
    if size_bytes is None:
        size_bytes = queries.agg(total_bytes(queries)).first()[0]
    return math.ceil(
        size_bytes
        / int(queries.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES)))
    )


def in_broadcast_blocks(
    queries: DataFrame,
    search: Callable[[Block], DataFrame],
    together: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Run ``search`` on each block of ``queries`` and union the results. A block's ``value`` is an Arrow table.

    Queries are partitioned into blocks of bounded size, or of about ``rows`` rows. A single block is broadcast;
    multiple blocks are written to shared storage, so the driver never collects them. Only one block is loaded at a
    time: its result is checkpointed before the next is read. Each block uses all cores, because ``search`` scans the
    other table. Queries with equal values in the ``together`` columns are colocated, as far as the block size allows.
    """
    spark = queries.sparkSession
    columns = queries.columns
    salted = materialize(
        queries.withColumn("_lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    n_blocks = math.ceil(salted.count() / rows) if rows else count_blocks(salted)
    if n_blocks <= 1:
        return search(spark.sparkContext.broadcast(salted.select(columns).toArrow()))

    partitioned = salted.repartitionByRange(n_blocks, *together, "_lot").select(
        *columns, F.spark_partition_id().alias("_block")
    )
    partitioned.write.partitionBy("_block").parquet(
        path := scratch_path(spark, "blocks")
    )
    block_ids = (
        spark.read.schema(partitioned.schema)
        .parquet(path)
        .select("_block")
        .distinct()
        .collect()
    )
    blocks = (
        StoredBlock(f"{qualified_uri(spark, path)}/_block={block_id}")
        for (block_id,) in sorted(block_ids)
    )
    return reduce(
        DataFrame.unionByName,
        [materialize(search(block), free_shuffles=True) for block in blocks],
    )
