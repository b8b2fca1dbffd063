"""Incrementally build a labelled English corpus from review dumps as they land in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonebridge.operators.corpus import label_by_rating
from tonebridge.sources.intake import take_in
from tonebridge.sources.reviews import REVIEW_DUMP_FORMAT
from tonebridge.sources.scans import file_name
from tonebridge.streaming.folder_watch import (
    POLL_SECONDS,
    FileBatch,
    read_committed,
    watch_folder,
)


def start_review_ingestion(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> StreamingQuery:
    """Append each new file's labelled reviews to ``output/reviews`` and its malformed lines to ``output/quarantine``.

    ``output/ledger`` lists every file at any depth. A corrupt file adds no rows and does not stop the stream.
    """

    def load_batch(batch: FileBatch) -> DataFrame:
        result = take_in(batch.files, REVIEW_DUMP_FORMAT, f"{batch.staging}/dumps")
        batch.append(
            label_by_rating(result.records).select(file_name(), "review_text", "label"),
            "reviews",
        )
        batch.append(result.bad_lines, "quarantine")
        return result.ledger()

    return watch_folder(
        spark, folder, output, checkpoint, load_batch, follow, poll_seconds
    )


def read_ingested_reviews(spark: SparkSession, output: str) -> DataFrame:
    """Read the labelled reviews ingested so far."""
    return read_committed(
        spark, output, "reviews", "file_name string, review_text string, label int"
    )
