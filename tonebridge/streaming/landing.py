"""Ingest review, word-list and vector files as they land. The top-level subdirectory determines the source type."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonebridge.operators.corpus import union_all
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.sources import reviews, vector_files, word_lists
from tonebridge.sources.intake import IngestResult, take_in
from tonebridge.sources.listing import FILE_COLUMNS
from tonebridge.sources.scans import FileFormat
from tonebridge.sources.tables import SCHEMAS, VECTOR_SCHEMA
from tonebridge.streaming.folder_watch import (
    POLL_SECONDS,
    FileBatch,
    read_current,
    watch_folder,
)

REASON_UNKNOWN_SOURCE_TYPE = (
    "it does not lie in a folder that is named after a kind of file"
)
QUARANTINE_SCHEMA = "path string, raw_text string"


class SourceType(NamedTuple):
    """``take_in`` accepts a file listing and ``staging``. ``columns`` is its record schema, excluding ``path``."""

    take_in: Callable[..., IngestResult]
    columns: str

    @classmethod
    def of(cls, form: FileFormat, columns: str) -> SourceType:
        """Build a source type whose records keep ``split`` and ``record_no``, so they can be sorted in file order."""
        return cls(
            partial(take_in, form=form), f"split bigint, record_no bigint, {columns}"
        )


def build_source_types(vector_limit: int | None = None) -> dict[str, SourceType]:
    """Return the supported source types, keyed by the name of their landing directory and output table."""
    return {
        "reviews_jsonl": SourceType.of(
            reviews.REVIEW_DUMP_FORMAT, "overall double, review_text string"
        ),
        "reviews_csv": SourceType.of(
            reviews.LABELLED_CSV_FORMAT,
            "row_index bigint, overall double, review_text string",
        ),
        "reviews_gbk": SourceType.of(
            reviews.build_chinese_csv_format(),
            "source_file string, row_index string, content string, score double",
        ),
        "wordsim_tsv": SourceType.of(word_lists.WORDSIM_FILES, SCHEMAS["wordsim"]),
        "glossary_tsv": SourceType.of(
            word_lists.GLOSSARY_FILES, "cn1 string, en1 string"
        ),
        "vectors_text": SourceType(vector_files.ingest_text_vectors, VECTOR_SCHEMA),
        "vectors_binary": SourceType(
            partial(vector_files.ingest_binary_vectors, limit=vector_limit),
            VECTOR_SCHEMA,
        ),
    }


def start_landing_ingestion(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    vector_limit: int | None = None,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
    reload_changed: bool = False,
) -> StreamingQuery:
    """Append the records of each file under ``landing/<kind>``, with its path, to the table ``output/<kind>``.

    The source types are reviews_jsonl, reviews_csv, reviews_gbk, wordsim_tsv, glossary_tsv, vectors_text and
    vectors_binary. ``vector_limit`` caps the entries read from each binary vector file. Malformed lines go to
    ``output/quarantine``. ``output/ledger`` records each file's counts or rejection reason; rejected files add no
    rows. Storage errors never cause a rejection: they fail the run, and a restart retries the files.

    With ``reload_changed``, a file that is corrected or appended to is reloaded. Its earlier rows stay in storage,
    so read the tables with ``read_records`` and ``read_quarantine``, which return only each file's latest attempt.
    """
    load_batch = partial(_load_batch, build_source_types(vector_limit))
    return watch_folder(
        spark,
        landing,
        output,
        checkpoint,
        load_batch,
        follow,
        poll_seconds,
        reload_changed,
    )


def read_records(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """Read the records loaded so far for the source type ``kind``."""
    return read_current(
        spark, output, kind, f"path string, {build_source_types()[kind].columns}"
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the malformed lines from the files loaded so far."""
    return read_current(spark, output, "quarantine", QUARANTINE_SCHEMA)


def _load_batch(known: dict[str, SourceType], batch: FileBatch) -> DataFrame:
    spark = batch.files.sparkSession
    files_df = batch.with_path(batch.files).withColumn(
        "kind", F.regexp_extract("path", "^([^/]*)/", 1)
    )
    is_known = F.col("kind").isin(list(known))
    present_types = {
        row.kind
        for row in files_df.filter(is_known).select("kind").distinct().collect()
    }

    @inheritable_thread_target(spark)
    def load_source_type(name: str) -> IngestResult:
        source_files_df = files_df.filter(F.col("kind") == name).select(*FILE_COLUMNS)
        result = known[name].take_in(source_files_df, staging=f"{batch.staging}/{name}")
        batch.append(batch.with_path(result.records).drop("file"), name)
        return replace(
            result,
            rows=result.rows.select(
                "file", F.col(result.text).alias("text"), "bad_line"
            ),
        )

    # Load source types concurrently: they are independent, and one alone may have too few files to fill the cluster.
    with ThreadPoolExecutor(len(known)) as pool:
        results = list(
            pool.map(
                load_source_type,
                [
                    name
                    for name in known
                    if name in present_types or batch.was_begun(name)
                ],
            )
        )

    unknown_files_df = files_df.filter(~is_known).withColumn(
        "reason", F.coalesce("reason", F.lit(REASON_UNKNOWN_SOURCE_TYPE))
    )
    empty_df = dataframe_from_rows(
        spark, [], "file string, text string, bad_line string"
    )
    rows_df = union_all(empty_df, *(result.rows for result in results))
    combined = IngestResult(
        rows_df,
        union_all(
            unknown_files_df.select(*FILE_COLUMNS),
            *(result.files for result in results),
        ),
        "text",
    )
    batch.append(
        batch.with_path(combined.bad_lines).select("path", "raw_text"), "quarantine"
    )
    return combined.ledger()
