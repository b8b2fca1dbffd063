"""Shared helpers for the streaming jobs: readers, query startup and idempotent sinks."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.sizing import cores
from tonebridge.plans.workspace import materialize, override_setting
from tonebridge.sources.files import exists
from tonebridge.sources.snapshots import SnapshotTable
from tonebridge.sources.tables import SCHEMAS, write_table

BATCH_BYTES_PER_CORE = 256 << 20
# By default Spark silently skips files a week older than the newest one, which can drop moved or backfilled files.
NO_AGE_LIMIT = "3650000d"
STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

BatchHandler = Callable[[DataFrame, int], None]


def stream_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet directory or file at ``path`` as a stream, with the schema of ``table_name``."""
    # A file stream needs a directory or a glob. Braces turn the last path segment into a glob matching only itself.
    return (
        file_stream(spark)
        .schema(SCHEMAS[table_name])
        .parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes a backlog in bounded batches and has no file age limit."""
    return spark.readStream.options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * cores(spark), maxFileAge=NO_AGE_LIMIT
    )


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    follow: bool = False,
    poll_seconds: int = 0,
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``. Stop after the available input, or keep polling if ``follow`` is set.

    After a crash the last batch is replayed with the same id, so ``handler`` must be idempotent.
    State is kept on disk in RocksDB, unless the session configures another state store.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(materialize(batch_df), batch_id)
    )
    writer = writer.option("checkpointLocation", checkpoint)
    spark = stream_df.sparkSession
    # A query copies the session config when it starts, so the setting can be restored immediately afterwards.
    with override_setting(
        spark,
        STATE_STORE_CONF_KEY,
        spark.conf.get(STATE_STORE_CONF_KEY, ROCKSDB_STATE_STORE),
    ):
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if follow
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start()


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Append a batch to a Parquet table as its own partition, which a replay overwrites. Return the written data."""
    if exists(df.sparkSession, f"{table_path}/batch_id={batch_id + 1}"):
        raise RuntimeError(
            f"{table_path} is ahead of this stream: it was written under another checkpoint"
        )
    return write_table(df, f"{table_path}/batch_id={batch_id}")


def read_appended(
    spark: SparkSession, table_path: str, schema: str, before: int | None = None
) -> DataFrame:
    """Read all batches written by ``append_batch``, or only those with an id below ``before``."""
    return read_batches(spark, table_path, schema, before).drop("batch_id")


def read_batches(
    spark: SparkSession, table_path: str, schema: str, before: int | None = None
) -> DataFrame:
    """Like ``read_appended``, but include the ``batch_id`` column."""
    schema = f"{schema}, batch_id bigint"
    if not exists(spark, table_path):
        return dataframe_from_rows(spark, [], schema)
    df = spark.read.schema(schema).parquet(table_path)
    return df if before is None else df.filter(F.col("batch_id") < before)


def make_upsert_handler(
    table: SnapshotTable, merge: Callable[[DataFrame, DataFrame], DataFrame]
) -> BatchHandler:
    """Return a handler that commits ``merge(stored_df, batch_df)``. A replay merges into the same prior version."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() > batch_id:
            raise RuntimeError(
                "the table is ahead of this stream: it was written under another checkpoint"
            )
        table.commit(merge(table.read(before=batch_id), batch_df), batch_id)

    return upsert_batch
