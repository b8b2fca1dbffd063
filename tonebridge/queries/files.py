"""Queries that ingest the raw files in ``landing_files`` and export tables to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.operators.corpus import union_all
from tonebridge.operators.vocabulary import ENGLISH_VOCABULARY_CAP
from tonebridge.queries.dataset import Dataset
from tonebridge.sources import reviews, vector_files, word_lists
from tonebridge.sources.csv_files import read_written_csv, write_csv
from tonebridge.sources.intake import IngestResult
from tonebridge.sources.scans import ORIGIN, file_name


def _accounted(dataset: Dataset, result: IngestResult) -> IngestResult:
    result.account(dataset.output("quarantine"), dataset.output("ledger"))
    return result


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating and text from each non-blank JSONL review line. Malformed lines are flagged and quarantined."""
    dataset = Dataset(spark, data_dir)
    result = _accounted(
        dataset, reviews.read_review_dumps(spark, dataset.landed("reviews_jsonl"))
    )
    return result.rows.select(
        file_name(), "overall", "review_text", F.isnotnull("bad_line").alias("is_bad")
    )


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled English CSV files, including the index column where present."""
    return reviews.read_labelled_csv(
        spark, Dataset(spark, data_dir).landed("reviews_csv")
    ).drop(*ORIGIN)


def scan_csv_gbk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the GBK-encoded CSV files of positive and negative Chinese reviews."""
    return reviews.read_chinese_csv(
        spark, Dataset(spark, data_dir).landed("reviews_gbk")
    ).drop(*ORIGIN)


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the word similarity and glossary TSV files. Lines with too many fields are quarantined."""
    dataset = Dataset(spark, data_dir)
    wordsim = _accounted(
        dataset, word_lists.read_wordsim_tsv(spark, dataset.landed("wordsim_tsv"))
    )
    glossary = _accounted(
        dataset, word_lists.read_glossary_tsv(spark, dataset.landed("glossary_tsv"))
    )
    return union_all(wordsim.records, glossary.records).select(
        file_name(), *word_lists.WORDSIM_FIELDS
    )


def scan_vectors_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text vector files that pass header validation, numbering entries in file order."""
    dataset = Dataset(spark, data_dir)
    return (
        vector_files.read_text_vectors(spark, dataset.landed("vectors_text"))
        .write(dataset.output("vectors"))
        .vectors
    )


def scan_vectors_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first million entries of each binary vector file that matches its header, numbered in file order."""
    dataset = Dataset(spark, data_dir)
    result = vector_files.read_binary_vectors(
        spark, dataset.landed("vectors_binary"), ENGLISH_VOCABULARY_CAP
    )
    return result.write(dataset.output("vectors")).vectors


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the glossary to CSV with its key as the index column, then read it back."""
    dataset = Dataset(spark, data_dir)
    glossary_df = dataset["glossary"]
    output_dir = dataset.output("glossary-csv")
    write_csv(glossary_df, output_dir)
    return read_written_csv(spark, output_dir, glossary_df.columns).withColumn(
        "line_id", F.col("line_id").cast("bigint")
    )


SINK_CSV_SQL = "SELECT line_id, cn1, en1 FROM glossary"
