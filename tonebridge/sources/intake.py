"""Audited file ingestion: each file is either loaded in full or recorded with the reason it was excluded."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tonebridge.plans.lookup import lookup_join
from tonebridge.plans.workspace import materialize, scratch_path
from tonebridge.sources.listing import BOOKKEEPING
from tonebridge.sources.scans import FileFormat, file_name, scan
from tonebridge.sources.tables import write_table

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
COUNT_COLUMNS = ("n_records", "n_bad", "n_chars")


@dataclass(frozen=True, eq=False)
class IngestResult:
    """An ingestion result. ``rows`` holds the records and malformed lines of the ``files`` whose ``reason`` is null."""

    rows: DataFrame
    files: DataFrame
    text: str

    @property
    def records(self) -> DataFrame:
        """The valid records, each with its source ``file`` and its position in that file."""
        return self.rows.filter(F.isnull("bad_line")).drop("bad_line")

    @property
    def bad_lines(self) -> DataFrame:
        """The malformed lines rejected by the parser, as ``file, file_name, raw_text``."""
        return self.rows.filter(F.isnotnull("bad_line")).select(
            "file", file_name(), F.col("bad_line").alias("raw_text")
        )

    @property
    def rejected(self) -> DataFrame:
        """The data files that failed to load, as ``file_name, reason``."""
        return self.files.filter(F.col("reason") != BOOKKEEPING).select(
            file_name(), "reason"
        )

    def rejecting(self, errors_df: DataFrame) -> IngestResult:
        """Return a result that excludes all rows of each ``file`` with a ``fault``, recorded as its ``reason``."""
        errors_df = materialize(
            errors_df.filter(F.isnotnull("fault"))
            .groupBy("file")
            .agg(F.min("fault").alias("fault"))
        )
        if errors_df.isEmpty():
            return self
        files_df = self.files.join(errors_df, "file", "left").withColumn(
            "reason", F.coalesce("reason", "fault")
        )
        accepted_df = lookup_join(
            self.rows, errors_df, "file", salt_by="record_no", how="left_anti"
        )
        return replace(self, rows=accepted_df, files=files_df.drop("fault"))

    def ledger(self, **metrics: Column) -> DataFrame:
        """Return one row per file: ``file, size, modified, status, reason``, ``COUNT_COLUMNS`` and any ``metrics``.

        A file counts as loaded, even with no records, unless it is rejected as corrupt or skipped as writer metadata.
        ``n_chars`` is the total length of the main text column, which producers can reconcile to detect data loss.
        """
        counts = (
            F.count_if(F.isnull("bad_line")),
            F.count("bad_line"),
            F.sum(F.length(self.text)),
        )
        metrics = dict(zip(COUNT_COLUMNS, counts)) | metrics
        metrics_df = self.rows.groupBy("file").agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        reason = F.col("reason")
        status = (
            F.when(reason.isNull(), LOADED)
            .when(reason == BOOKKEEPING, SKIPPED)
            .otherwise(REJECTED)
        )
        files_df = self.files.select(
            "file", "size", "modified", status.alias("status"), "reason"
        )
        return files_df.join(metrics_df, "file", "left").fillna(0, list(metrics))

    def account(
        self, quarantine_path: str, ledger_path: str, **metrics: Column
    ) -> dict[str, int]:
        """Write the quarantine and ledger tables, warn about rejected files or lines, and return the ledger totals."""
        write_table(self.bad_lines, quarantine_path)
        observation = Observation()
        statuses = (LOADED, REJECTED, SKIPPED)
        file_counts = (
            F.count_if(F.col("status") == status).alias(f"n_files_{status}")
            for status in statuses
        )
        row_counts = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_records", "n_bad")
        )
        write_table(
            self.ledger(**metrics).observe(observation, *file_counts, *row_counts),
            ledger_path,
        )
        totals = observation.get
        if any(rejected_counts := (totals["n_files_rejected"], totals["n_bad"])):
            log.warning(
                "%d files and %d lines were set aside; see %s",
                *rejected_counts,
                ledger_path,
            )
        return totals


def take_in(
    files: DataFrame, form: FileFormat, staging: str | None = None
) -> IngestResult:
    """Read and parse the listed files once into the ``staging`` table (default: in the shared scratch directory).

    Corruption may only surface at the end of a file, so records are accepted only after all its splits have been read.
    """
    parsed_df = scan(files, form)
    if "bad_line" not in parsed_df.columns:
        parsed_df = parsed_df.withColumn("bad_line", F.lit(None).cast("string"))
    staged_df = write_table(
        parsed_df, staging or scratch_path(files.sparkSession, "intake")
    )
    return IngestResult(
        staged_df.filter(F.isnull("fault")).drop("fault"), files, form.text
    ).rejecting(staged_df)
