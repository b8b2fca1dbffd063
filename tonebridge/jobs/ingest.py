"""Ingest review files into one labelled corpus, detecting each file's format from its content rather than its name."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions.labels import label_polarity, label_threshold
from tonebridge.functions.text import parse_number
from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.sources.csv_files import header_and_records
from tonebridge.sources.intake import take_in
from tonebridge.sources.listing import list_files
from tonebridge.sources.reviews import CHINESE_CSV, ENGLISH_CSV, parse_review_dump
from tonebridge.sources.scans import (
    Columns,
    FileFormat,
    decode_lines,
    file_name,
    with_text_lines,
)
from tonebridge.sources.splits import BrokenFile, Split
from tonebridge.sources.tables import write_table

CSV_LAYOUTS = {
    "en_csv": replace(ENGLISH_CSV, columns=("rating", "text")),
    "zh_csv": replace(CHINESE_CSV, columns=("text", "rating")),
}
RAW_FIELDS = "layout string, line binary, rating string, text string"
UNRECOGNISED_FORMAT = "neither JSON lines nor a CSV of reviews"
EMPTY = "empty"


def ingest_reviews(
    spark: SparkSession, paths: list[str], output: str, null_values: Sequence[str] = ()
) -> JobResult:
    """Load English JSON Lines, English CSV and Chinese GBK CSV from files and directories into ``output/corpus``.

    The corpus contains file_name, layout, text and label for each record with non-null text and label. Malformed lines
    go to ``output/quarantine``. ``output/ledger`` lists every file with its read and kept record counts, or the reason
    it produced no records. Format detection runs in the read tasks, and large files are split across tasks.
    CSV fields that match one of ``null_values``, such as ``NA``, are treated as null.
    """
    file_format = FileFormat(
        RAW_FIELDS,
        partial(_decode, null_values),
        _label_records,
        "text",
        splittable=True,
        quoting=True,
    )
    ingest_result = take_in(list_files(spark, paths), file_format)
    is_valid = F.isnotnull("text") & F.isnotnull("label")
    corpus_df = write_table(
        ingest_result.records.filter(is_valid).select(
            file_name(), "layout", "text", "label"
        ),
        f"{output}/corpus",
    )
    totals = ingest_result.account(
        f"{output}/quarantine",
        f"{output}/ledger",
        n_kept=F.count_if(is_valid),
        layout=F.max("layout"),
    )
    return finish_job(output, corpus_df, totals | {"n_kept": corpus_df.count()})


def _decode(null_values: Sequence[str], split: Split) -> Iterator[Columns]:
    first_byte = _peek_first_byte(split)
    if first_byte == b"{":
        layout, batches = "en_jsonl", decode_lines(split)
    else:
        # Latin-1 is safe here: the expected column names are ASCII, and neither encoding uses
        # comma, quote or newline bytes inside a multibyte character.
        header, _ = header_and_records(split.whole(), "latin-1")
        layout = next(
            (
                name
                for name, candidate in CSV_LAYOUTS.items()
                if candidate.positions(header)
            ),
            None,
        )
        if layout is None:
            raise BrokenFile(UNRECOGNISED_FORMAT if first_byte else EMPTY)
        batches = replace(CSV_LAYOUTS[layout], null_values=null_values).decode(split)
    for columns in batches:
        yield columns | {"layout": pa.repeat(layout, len(next(iter(columns.values()))))}


def _peek_first_byte(split: Split) -> bytes:
    """Return the first byte of the file's first non-blank line, or empty bytes if there is none."""
    for block in split.whole().line_blocks():
        if match := re.search(
            rb"(?m)^(?=[^\S\n]*\S).", block.removeprefix(codecs.BOM_UTF8)
        ):
            return match[0]
    return b""


def _label_records(records: DataFrame) -> DataFrame:
    parsed_df = parse_review_dump(with_text_lines(records)).withColumn(
        "rating", parse_number(F.col("rating"))
    )
    layout, rating = F.col("layout"), F.col("rating")
    label = (
        F.when(layout == "en_jsonl", label_polarity("overall"))
        .when(layout == "zh_csv", label_threshold("rating"))
        .when(rating.isin(0, 1), rating.cast("int"))
    )
    labelled_df = parsed_df.withColumns(
        {"text": F.coalesce("review_text", "text"), "label": label}
    )
    return labelled_df.drop("rating", "overall", "review_text")
