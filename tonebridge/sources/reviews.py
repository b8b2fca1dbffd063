"""Readers and writers for review files: English JSON Lines dumps, labelled English CSV and Chinese GBK CSV."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions.text import parse_number
from tonebridge.sources.csv_files import CsvLayout, read_written_csv, write_csv
from tonebridge.sources.intake import IngestResult, take_in
from tonebridge.sources.listing import list_files
from tonebridge.sources.scans import (
    FileFormat,
    file_name,
    lines_matching,
    read_strictly,
)

ENGLISH_CSV = CsvLayout(("overall", "review_text"), (("overall", "reviewText"),))
# GB18030 is a superset of GBK, so it also decodes characters that GBK lacks.
CHINESE_CSV = CsvLayout(("content", "score"), (("content", "score"),), "GB18030")
CORPUS_COLUMNS = ("review_id", "label", "review_text")
# Captures the last standalone "pos" or "neg" in a file name.
SENTIMENT_FILENAME_PATTERN = r"(?s).*(?<![a-z])(pos|neg)(?:itive|ative)?(?![a-z])"

# Variants preserve the JSON type, whereas a string field would silently accept a number.
REVIEW_DUMP_SCHEMA = "overall variant, reviewText variant"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_review_dump(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` of a JSON Lines dump into ``overall``, ``review_text`` and ``bad_line``.

    A line that is not exactly one complete object, or has a field of the wrong type, is kept raw in ``bad_line``
    and its parsed columns are null.
    """
    # Spark stops parsing after the first value, so append a sentinel record to detect trailing content. The
    # sentinel holds the line's own hash, so the line cannot forge it and close the array early.
    line_hash = F.xxhash64("line").cast("string")
    json_array = F.concat(
        F.lit("["), "line", F.lit(',{"reviewText":"'), line_hash, F.lit('"}]')
    )
    parsed_df = lines_matching(lines, r"\S").withColumn(
        "parsed",
        F.from_json(
            json_array, f"array<struct<{REVIEW_DUMP_SCHEMA}>>", STRICT_JSON_OPTIONS
        ),
    )
    record = F.get("parsed", 0)
    is_valid = (
        (F.get("parsed", 1)["reviewText"].try_cast("string") == line_hash)
        & record.isNotNull()
        & _is_null_or_type(record["overall"], "BIGINT|DECIMAL|DOUBLE")
        & _is_null_or_type(record["reviewText"], "STRING")
    )
    return parsed_df.withColumns(
        {
            "overall": F.when(is_valid, record["overall"].try_cast("double")),
            "review_text": F.when(is_valid, record["reviewText"].try_cast("string")),
            "bad_line": F.when(is_valid, None).otherwise(F.col("line")),
        }
    ).drop("line", "parsed")


def _is_null_or_type(value: Column, type_pattern: str) -> Column:
    return value.isNull() | F.schema_of_variant(value).rlike(f"^(VOID|{type_pattern})")


def _parse_labelled(records: DataFrame) -> DataFrame:
    typed_columns = {
        "row_index": F.col("row_index").try_cast("bigint"),
        "overall": parse_number(F.col("overall")),
    }
    return records.withColumns(typed_columns)


def _parse_chinese(records: DataFrame) -> DataFrame:
    sentiment = F.nullif(
        F.regexp_extract(F.lower(file_name()), SENTIMENT_FILENAME_PATTERN, 1), F.lit("")
    ).alias("source_file")
    metadata_columns = records.drop("row_index", *CHINESE_CSV.columns).columns
    return records.select(
        *metadata_columns,
        sentiment,
        "row_index",
        "content",
        parse_number(F.col("score")).alias("score"),
    )


REVIEW_DUMP_FORMAT = FileFormat.of_lines(parse_review_dump, "review_text")
LABELLED_CSV_FORMAT = ENGLISH_CSV.format(_parse_labelled, "review_text")


def build_chinese_csv_format(
    by_name: bool = False, null_values: Sequence[str] = ()
) -> FileFormat:
    """Build the format for GBK review files. Fields are positional (index, content, score) unless ``by_name`` is set.

    ``source_file`` is ``pos`` or ``neg`` if the file name indicates a sentiment, and null otherwise.
    """
    return replace(CHINESE_CSV, by_name=by_name, null_values=null_values).format(
        _parse_chinese, "content"
    )


def read_review_dumps(spark: SparkSession, path: str) -> IngestResult:
    """Read all plain or compressed JSON Lines files under ``path`` and parse them with ``parse_review_dump``."""
    return take_in(list_files(spark, path), REVIEW_DUMP_FORMAT)


def read_labelled_csv(
    spark: SparkSession, path: str, null_values: Sequence[str] = ()
) -> DataFrame:
    """Read English reviews whose ``overall`` is already 0 or 1. Each file needs a header identifying its columns."""
    layout = replace(ENGLISH_CSV, null_values=null_values)
    return read_strictly(
        spark, path, replace(LABELLED_CSV_FORMAT, decode=layout.decode)
    )


def read_chinese_csv(
    spark: SparkSession,
    path: str,
    by_name: bool = False,
    null_values: Sequence[str] = (),
) -> DataFrame:
    """Read all files under ``path`` into one DataFrame using ``build_chinese_csv_format``."""
    return read_strictly(spark, path, build_chinese_csv_format(by_name, null_values))


def write_corpus(corpus_df: DataFrame, path: str) -> DataFrame:
    """Write a labelled corpus as CSV with the id as the first column, and return the written data."""
    write_csv(corpus_df.select(*CORPUS_COLUMNS), path)
    return read_corpus(corpus_df.sparkSession, path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus written by ``write_corpus``."""
    raw_df = read_written_csv(spark, path, CORPUS_COLUMNS)
    return raw_df.select(
        F.col("review_id").cast("bigint"), F.col("label").cast("int"), "review_text"
    )
