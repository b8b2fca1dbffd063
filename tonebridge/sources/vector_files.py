"""Readers for word vectors in the word2vec text and binary formats.

Both formats start with a ``count dim`` header. A file that does not match its header is rejected
entirely, because a missing entry would shift the id of every later word. Invalid UTF-8 bytes are
removed from words, which are then deduplicated by keeping the first occurrence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.plans.arrays import from_matrix
from tonebridge.plans.lookup import lookup_join
from tonebridge.plans.ordering import with_running_totals
from tonebridge.plans.sizing import disable_broadcast
from tonebridge.plans.workspace import materialize
from tonebridge.sources.intake import IngestResult, take_in
from tonebridge.sources.listing import list_files
from tonebridge.sources.scans import Columns, FileFormat, file_name, number_records
from tonebridge.sources.splits import (
    LONGEST_RECORD,
    READ_BYTES,
    TOO_LONG,
    BrokenFile,
    Split,
)
from tonebridge.sources.tables import write_table

HEADER_PATTERN = r"^([0-9]{1,18}) ([1-9][0-9]{0,5}) *$"
REPLACEMENT_CHARACTER = "\ufffd"

REASON_INVALID_HEADER = "no valid header"
REASON_TOO_FEW_ENTRIES = "fewer entries than the header says"
REASON_DIMENSION_MISMATCH = "an entry does not have as many numbers as the header says"


class VectorReadResult(NamedTuple):
    """``vectors`` has file_name, word_id, word and vector; ``rejected`` has file_name and reason."""

    vectors: DataFrame
    rejected: DataFrame

    def write(self, output_dir: str) -> VectorReadResult:
        """Write both DataFrames as tables under ``output_dir`` and return the written data."""
        return VectorReadResult(
            *(
                write_table(df, f"{output_dir}/{name}")
                for name, df in self._asdict().items()
            )
        )


def read_text_vectors(spark: SparkSession, path: str) -> VectorReadResult:
    """Read all text vector files under ``path``. File names must be unique."""
    return _to_read_result(ingest_text_vectors(list_files(spark, path)))


def read_binary_vectors(
    spark: SparkSession, path: str, limit: int | None = None
) -> VectorReadResult:
    """Read all entries, or the first ``limit``, of each binary file under ``path``. File names must be unique."""
    return _to_read_result(ingest_binary_vectors(list_files(spark, path), limit=limit))


def ingest_text_vectors(files: DataFrame, staging: str | None = None) -> IngestResult:
    """Ingest text ``files`` as ``file, word_id, word, vector``. Uncompressed and bz2 files are splittable."""
    result = take_in(files, FileFormat.of_lines(_parse_text_line, "word"), staging)
    lines_df = number_records(result.rows, "line_no", per_file=True).withColumnRenamed(
        "line_no", "record_no"
    )
    headers_df = materialize(
        result.rows.filter(F.isnotnull("count")).select("file", "count", "dim")
    )
    entries_df = lookup_join(
        lines_df.drop("count", "dim"), headers_df, "file", salt_by="record_no"
    )
    entries_df = entries_df.filter(F.col("record_no").between(1, F.col("count")))

    dims_match = F.every(F.col("n_numbers").eqNullSafe(F.col("dim"))).alias("fitting")
    stats_df = entries_df.groupBy("file").agg(F.count("*").alias("n_found"), dims_match)
    rejection_reason = (
        F.when(F.col("count").isNull(), REASON_INVALID_HEADER)
        .when(F.coalesce("n_found", F.lit(0)) < F.col("count"), REASON_TOO_FEW_ENTRIES)
        .when(~F.col("fitting"), REASON_DIMENSION_MISMATCH)
    )
    validation_df = (
        files.join(headers_df, "file", "left")
        .join(stats_df, "file", "left")
        .select("file", rejection_reason.alias("fault"))
    )
    return _deduplicate_words(replace(result, rows=entries_df).rejecting(validation_df))


def ingest_binary_vectors(
    files: DataFrame, staging: str | None = None, limit: int | None = None
) -> IngestResult:
    """Ingest binary ``files`` as ``file, word_id, word, vector``. They are not splittable, so one task streams each."""
    file_format = FileFormat(
        "word string, vector array<float>",
        partial(_read_binary_entries, limit),
        lambda df: df,
        "word",
    )
    return _deduplicate_words(take_in(files, file_format, staging))


def _parse_text_line(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    header = F.when((F.col("split") == 0) & (F.col("record_no") == 0), line)
    parsed_df = lines.withColumns(
        {
            "count": F.regexp_extract(header, HEADER_PATTERN, 1).try_cast("bigint"),
            "dim": F.regexp_extract(header, HEADER_PATTERN, 2).try_cast("int"),
            "word": _delete_invalid_bytes(F.substring_index(line, " ", 1)),
            "vector": _parse_vector_values(line),
        }
    )
    # Store the size in its own column so a file can be validated without reading its vectors.
    vector_size = F.when(
        ~F.exists("vector", lambda x: x.isNull()), F.array_size("vector")
    )
    return parsed_df.withColumn("n_numbers", vector_size).drop("line")


def _delete_invalid_bytes(word: Column) -> Column:
    # Words contain no spaces, so a space can escape an original U+FFFD while those from make_valid_utf8 are removed.
    escaped = F.replace(word, F.lit(REPLACEMENT_CHARACTER), F.lit(" "))
    cleaned = F.replace(
        F.make_valid_utf8(escaped), F.lit(REPLACEMENT_CHARACTER), F.lit("")
    )
    return F.replace(cleaned, F.lit(" "), F.lit(REPLACEMENT_CHARACTER))


def _parse_vector_values(line: Column) -> Column:
    values_text = F.regexp_extract(line, r"^[^ ]*+ ([-+.0-9eE ]*+)\z", 1)
    return F.split(F.rtrim(values_text), " ").try_cast("array<float>")


def _read_binary_entries(limit: int | None, split: Split) -> Iterator[Columns]:
    stream = split.content()
    first_line = stream.readline(256).decode("ascii", "replace")
    header = re.match(HEADER_PATTERN, first_line.rstrip("\r\n"))
    if not header or not first_line.endswith("\n"):
        raise BrokenFile(REASON_INVALID_HEADER)
    count = int(header[1]) if limit is None else min(int(header[1]), limit)
    dim = int(header[2])
    # Matches an entry's word and vector, or the incomplete remainder of the buffer.
    entry_pattern = re.compile(rb"\n*+([^ ]*+) (.{%d})|(.+)" % (4 * dim), re.DOTALL)
    total_read, remainder = 0, b""
    while total_read < count:
        if not (buffer := stream.read(READ_BYTES)) or len(remainder) > LONGEST_RECORD:
            raise BrokenFile(TOO_LONG if buffer else REASON_TOO_FEW_ENTRIES)
        words, vectors, (*_, remainder) = zip(
            *entry_pattern.findall(remainder + buffer)
        )
        if batch_size := min(len(words) - bool(remainder), count - total_read):
            decoded_words = (
                b" ".join(words[:batch_size]).decode(errors="ignore").split(" ")
            )
            matrix = np.frombuffer(b"".join(vectors[:batch_size]), "<f4").reshape(
                batch_size, dim
            )
            yield {"word": pa.array(decoded_words), "vector": from_matrix(matrix)}
            total_read += batch_size
    # Read compressed files to EOF, since only the trailing checksum verifies the entries already read.
    while split.codec and stream.read(READ_BYTES):
        pass


def _deduplicate_words(result: IngestResult) -> IngestResult:
    """Keep the first occurrence of each word per file and assign word ids. Only the final join shuffles vectors."""
    first_seen_df = (
        result.rows.groupBy("file", "word")
        .agg(F.min("record_no").alias("record_no"))
        .drop("word")
    )
    ranked_df = with_running_totals(
        first_seen_df, ["file"], "record_no", {"rank": F.lit(1)}
    )
    deduped_df = (
        disable_broadcast(result.rows)
        .join(ranked_df, ["file", "record_no"])
        .withColumn("word_id", F.col("rank") - 1)
    )
    return replace(
        result, rows=deduped_df.select("file", "word_id", "word", "vector", "bad_line")
    )


def _to_read_result(result: IngestResult) -> VectorReadResult:
    if (
        duplicate := result.files.filter(F.isnull("reason"))
        .groupBy(file_name())
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"vector files must have distinct names, but there are several {duplicate.file_name}"
        )
    return VectorReadResult(
        result.records.select(file_name(), "word_id", "word", "vector"), result.rejected
    )
