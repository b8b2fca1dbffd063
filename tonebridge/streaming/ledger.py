"""Ingestion ledger for a watched directory: tracks each file's status and reconciles it with the current listing.

Each batch adds a partition, and every poll has to read them all. To avoid opening a million partitions after a million
batches, every ``FAN_IN`` consecutive partitions are also compacted into one, as are every ``FAN_IN`` of those. An entry
is therefore copied a logarithmic number of times, and a reader opens a logarithmic number of directories::

    ledger/batch_id=N             the entries of batch N
    _merged_ledger/FIRST-LAST     the entries of that batch range; valid once FIRST-LAST.json exists

Compaction is only an optimization. If a compacted partition is missing, e.g. after a crash, its inputs are read instead.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.sources.commits import CommitLog
from tonebridge.sources.files import exists, write_json
from tonebridge.sources.intake import LOADED, REJECTED, SKIPPED
from tonebridge.sources.listing import BOOKKEEPING
from tonebridge.sources.tables import write_table
from tonebridge.streaming.runtime import append_batch

LEDGER_SCHEMA = (
    "path string, size bigint, modified bigint, status string, reason string, "
    "n_records bigint, n_bad bigint, n_chars bigint, batch bigint"
)
FAN_IN = 16
WAITING = "waiting"
CHANGED = "changed"
GONE = "gone"
WITHDRAWN = "withdrawn"
RECONCILIATION_STATUSES = (LOADED, SKIPPED, REJECTED, WAITING, CHANGED, GONE, WITHDRAWN)


class Ledger:
    """The ledger under ``output``. A batch becomes visible in every output table once its entries are committed."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._output = output
        self._commits = CommitLog(spark, f"{output}/_commits")

    def batches(self) -> int:
        """Return the number of committed batches, which is also the next batch id."""
        return self._commits.count()

    def commit(self, batch_id: int, entries_df: DataFrame, source_dir: str) -> None:
        """Commit a batch by recording the ledger entries for its files from ``source_dir``."""
        append_batch(
            entries_df.withColumn("batch", F.lit(batch_id).cast("bigint")),
            f"{self._output}/ledger",
            batch_id,
        )
        self._commits.commit(batch_id, {"folder": source_dir})
        first_batch, num_batches = list(_iter_aligned_batch_ranges(batch_id + 1))[0]
        if num_batches > 1:
            compacted_path = self._merged(first_batch, num_batches)
            write_table(
                self._read(self._parts(first_batch, num_batches)).hint("rebalance"),
                compacted_path,
            )
            write_json(self._spark, f"{compacted_path}.json", {"batches": num_batches})

    def attempts(self) -> DataFrame:
        """Return one ``LEDGER_SCHEMA`` row for every attempt to load a file."""
        return self._read(
            [
                path
                for batch_range in _iter_aligned_batch_ranges(self.batches())
                for path in self._parts(*batch_range)
            ]
        )

    def latest(self) -> DataFrame:
        """Return the latest ``LEDGER_SCHEMA`` row for each file. Rejected entries serve as the dead-letter queue."""
        attempts_df = self.attempts()
        latest_attempt = F.max_by(
            F.struct(*attempts_df.drop("path").columns), "batch"
        ).alias("last")
        return attempts_df.groupBy("path").agg(latest_attempt).select("path", "last.*")

    def unsettled(self, files_df: DataFrame, reload_changed: bool = False) -> DataFrame:
        """Return the files in ``files_df`` (``path, size, modified``) that are new or were replaced after rejection.

        With ``reload_changed``, also include files that have changed since they were loaded.
        """
        ledger_df = self.latest()
        is_unchanged = files_df["size"].eqNullSafe(ledger_df["size"]) & files_df[
            "modified"
        ].eqNullSafe(ledger_df["modified"])
        is_reloadable = ledger_df["status"].isin(
            [REJECTED, LOADED] if reload_changed else [REJECTED]
        )
        return files_df.join(
            ledger_df,
            (files_df["path"] == ledger_df["path"]) & (~is_reloadable | is_unchanged),
            "left_anti",
        )

    def reloaded(self, before: int) -> DataFrame:
        """Return ``path, last_batch`` for files reprocessed after a successful load, in batches below ``before``."""
        batch_id = F.col("batch")
        first_load = F.min(F.when(F.col("status") == LOADED, batch_id)).alias(
            "first_load"
        )
        load_ranges_df = (
            self.attempts()
            .filter(batch_id < before)
            .groupBy("path")
            .agg(first_load, F.max(batch_id).alias("last_batch"))
        )
        return load_ranges_df.filter(F.col("first_load") < F.col("last_batch")).drop(
            "first_load"
        )

    def reconcile(self, files_df: DataFrame) -> DataFrame:
        """Return ``path, finding, reason, size, n_records`` for every file in the ledger or the listing ``files_df``.

        ``finding`` is the file's ledger status if both agree. Otherwise it is one of:

        - ``waiting``: the next poll will try to load it.
        - ``changed``: its size or modification time has changed since it was loaded. The new content awaits a reload.
        - ``gone``: it was loaded and has since been deleted. Its records are retained.
        - ``withdrawn``: it was rejected, and has been deleted rather than replaced.
        """
        listing_df = files_df.select(
            "path", F.struct("size", "modified", "reason").alias("now")
        )
        current, status = F.col("now"), F.col("status")
        is_unchanged = current["size"].eqNullSafe(F.col("size")) & current[
            "modified"
        ].eqNullSafe(F.col("modified"))
        finding = (
            F.when((status == SKIPPED) | (current["reason"] == BOOKKEEPING), SKIPPED)
            .when(status.isNull(), WAITING)
            .when(current.isNull(), F.when(status == LOADED, GONE).otherwise(WITHDRAWN))
            .when(is_unchanged, status)
            .otherwise(F.when(status == LOADED, CHANGED).otherwise(WAITING))
        )
        size = F.coalesce(current["size"], "size").alias("size")
        joined_df = self.latest().join(listing_df, "path", "full")
        return joined_df.select(
            "path", finding.alias("finding"), "reason", size, "n_records"
        )

    def _parts(self, first_batch: int, width: int) -> list[str]:
        if width == 1:
            return [f"{self._output}/ledger/batch_id={first_batch}"]
        if exists(self._spark, f"{self._merged(first_batch, width)}.json"):
            return [self._merged(first_batch, width)]
        step = width // FAN_IN
        return [
            path
            for start in range(first_batch, first_batch + width, step)
            for path in self._parts(start, step)
        ]

    def _merged(self, first_batch: int, width: int) -> str:
        return f"{self._output}/_merged_ledger/{first_batch}-{first_batch + width - 1}"

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self._spark.read.schema(LEDGER_SCHEMA).parquet(*paths)
            if paths
            else dataframe_from_rows(self._spark, [], LEDGER_SCHEMA)
        )


def _iter_aligned_batch_ranges(num_batches: int) -> Iterator[tuple[int, int]]:
    """Yield the fewest aligned ranges covering ``num_batches``, latest first. Widths are powers of ``FAN_IN``."""
    width = 1
    while num_batches:
        while num_batches % (width * FAN_IN) == 0:
            width *= FAN_IN
        num_batches -= width
        yield num_batches, width
