"""Incremental ingestion of a directory tree, with a ledger that tracks every file that arrives.

Spark's file source is unsuitable here: it skips names that start with an underscore, fails the same batch indefinitely
on one corrupt file, and keeps every seen path on the driver. Instead, each trigger runs a distributed listing of the
tree and anti-joins it with the ledger to find new files. These are loaded in batches of bounded size::

    <table>/batch_id=N    rows the batch appends to each table
    ledger/batch_id=N     files processed by the batch
    _commits/             one commit per batch, written last

A batch interrupted before its commit is ignored and replaced by the next one. The ledger is the only state, so even
losing the checkpoint does not cause duplicate loads. Only one stream may write to an output at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonebridge.plans.sizing import broadcast_if_small, cores
from tonebridge.plans.workspace import materialize
from tonebridge.sources.files import exists, qualified_path, temp_directory
from tonebridge.sources.listing import FILE_COLUMNS, list_files
from tonebridge.sources.tables import write_table
from tonebridge.streaming.ledger import Ledger
from tonebridge.streaming.runtime import (
    BATCH_BYTES_PER_CORE,
    append_batch,
    read_appended,
    read_batches,
    start,
)

POLL_SECONDS = 30


@dataclass(frozen=True, eq=False)
class FileBatch:
    """A batch of new files under ``root``, listed in ``files``. ``staging`` is a batch-scoped temporary directory."""

    files: DataFrame
    root: str
    output: str
    number: int
    staging: str

    def with_path(self, rows: DataFrame) -> DataFrame:
        """Prepend a ``path`` column holding each row's ``file`` relative to the watched folder."""
        return _with_relative_path(rows, self.root)

    def append(self, rows: DataFrame, table: str) -> DataFrame:
        """Write ``rows`` as this batch's partition of ``output/table`` and return the written rows."""
        return append_batch(rows, f"{self.output}/{table}", self.number)

    def was_begun(self, table: str) -> bool:
        """Return whether an interrupted attempt at this batch left a partition that must be overwritten."""
        return exists(
            self.files.sparkSession, f"{self.output}/{table}/batch_id={self.number}"
        )


def watch_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    load: Callable[[FileBatch], DataFrame],
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
    reload_changed: bool = False,
) -> StreamingQuery:
    """Start a stream that recursively ingests every file under ``folder``, regardless of age.

    ``load`` receives each batch, appends to its output tables and returns the ledger entries for the batch's files.

    A rejected file is retried once it has been replaced. A loaded file is reloaded only with ``reload_changed``, when
    its size or modification time changes; ``read_current`` then excludes its earlier rows. Files must arrive
    atomically: write them elsewhere, in a ``_temporary`` folder or with the suffix ``._COPYING_``, then rename them.
    """
    root = qualified_path(spark, folder)
    ledger = Ledger(spark, output)

    def commit_batch(files_df: DataFrame) -> None:
        with temp_directory(spark, "staging") as staging_dir:
            batch = FileBatch(files_df, root, output, ledger.batches(), staging_dir)
            ledger.commit(batch.number, batch.with_path(load(batch)).drop("file"), root)

    def ingest_pending_files(_trigger_df: DataFrame, _trigger_id: int) -> None:
        with temp_directory(spark, "sweep") as temp_dir:
            pending_df = ledger.unsettled(
                _with_relative_path(list_files(spark, root), root), reload_changed
            )
            manifest_df = write_table(
                pending_df.select(*FILE_COLUMNS), f"{temp_dir}/files"
            )
            file_count, total_bytes = manifest_df.agg(
                F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
            ).first()
            num_batches = min(
                file_count,
                max(1, math.ceil(total_bytes / (BATCH_BYTES_PER_CORE * cores(spark)))),
            )
            for bucket in range(num_batches):
                if not (
                    files_df := manifest_df.filter(
                        F.pmod(F.xxhash64("file"), num_batches) == bucket
                    )
                ).isEmpty():
                    commit_batch(files_df)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(trigger_stream, ingest_pending_files, checkpoint, follow, poll_seconds)


def read_committed(
    spark: SparkSession, output: str, table: str, schema: str
) -> DataFrame:
    """Read the rows that committed batches appended to ``output/table``."""
    return read_appended(
        spark, f"{output}/{table}", schema, before=Ledger(spark, output).batches()
    )


def read_current(
    spark: SparkSession, output: str, table: str, schema: str
) -> DataFrame:
    """Like ``read_committed``, but keep only rows from each file's latest load attempt. Requires a ``path`` column.

    A single commit therefore replaces a file's rows across all tables, without rewriting any stored batch.
    """
    ledger = Ledger(spark, output)
    num_batches = ledger.batches()
    committed_df = read_batches(spark, f"{output}/{table}", schema, num_batches)
    reloaded_df = broadcast_if_small(materialize(ledger.reloaded(num_batches)))
    is_stale = (committed_df["path"] == reloaded_df["path"]) & (
        committed_df["batch_id"] < reloaded_df["last_batch"]
    )
    return committed_df.join(reloaded_df, is_stale, "left_anti").drop("batch_id")


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest ledger entry for each file. Rejected entries serve as dead-letter records."""
    return Ledger(spark, output).latest()


def reconcile_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run ``Ledger.reconcile`` on the folder's current listing. Read-only, so safe while the stream is running."""
    root = qualified_path(spark, folder)
    return Ledger(spark, output).reconcile(
        _with_relative_path(list_files(spark, root), root)
    )


def _with_relative_path(rows: DataFrame, root: str) -> DataFrame:
    return rows.select(
        F.substr("file", F.lit(len(root.rstrip("/")) + 2)).alias("path"), "*"
    )
