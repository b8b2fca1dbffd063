"""Reconcile a landing directory with the tables loaded from it."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.sources.intake import REJECTED
from tonebridge.sources.tables import write_table
from tonebridge.streaming.folder_watch import reconcile_folder
from tonebridge.streaming.ledger import CHANGED, RECONCILIATION_STATUSES, WAITING

log = logging.getLogger(__name__)


def audit_landing(
    spark: SparkSession, landing: str, loaded: str, output: str
) -> JobResult:
    """Reconcile a landing directory with the ledger in ``loaded`` and write each file's status to ``output/findings``.

    By default a stream never rereads a loaded file, so use this audit to detect files modified upstream.
    The report counts files by status. ``complete`` is true if no file is waiting, rejected or changed.
    """
    findings_df = write_table(
        reconcile_folder(spark, landing, loaded), f"{output}/findings"
    )
    counts = dict.fromkeys(RECONCILIATION_STATUSES, 0) | dict(
        findings_df.groupBy("finding").count().collect()
    )
    if n_incomplete := counts[WAITING] + counts[REJECTED] + counts[CHANGED]:
        log.warning(
            "%d files hold data that is not loaded; see %s/findings",
            n_incomplete,
            output,
        )
    return finish_job(
        output, findings_df, {"complete": not n_incomplete, "files": counts}
    )
