"""Readers that load job inputs from paths in each supported format.

Records read from files are assigned IDs at load time, increasing in file order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.jobs.lexicon import existing_lexicon
from tonebridge.operators.corpus import label_by_rating
from tonebridge.operators.vocabulary import top_vocabulary
from tonebridge.plans.sizing import spread
from tonebridge.plans.workspace import materialize, scratch_path
from tonebridge.sources import reviews, vector_files, word_lists
from tonebridge.sources.intake import IngestResult
from tonebridge.sources.model_store import load_classifier, load_map
from tonebridge.sources.scans import number_records
from tonebridge.sources.tables import read_table, read_vector_pairs, write_table
from tonebridge.streaming.runtime import stream_table

OPTIONAL_COLUMNS = (
    "product_id",
    "reviewer_id",
    "summary",
    "verified",
    "reviewed_at",
    "score",
)


@dataclass(frozen=True)
class InputContext:
    """An input's name and path, the job's output path, and an optional limit that keeps the first N vectors."""

    spark: SparkSession
    name: str
    path: str
    output: str
    limit: int | None = None

    def table(self, table_name: str) -> DataFrame:
        """Read a table and validate that its required columns exist.

        An explicit schema reads missing columns as null, so the wrong table would otherwise look like an empty one.
        """
        df = read_table(self.spark, self.path, table_name)
        stored_columns = self.spark.read.parquet(self.path).columns
        if missing := [
            column
            for column in df.columns
            if column not in stored_columns and column not in OPTIONAL_COLUMNS
        ]:
            raise ValueError(
                f"{self.path} is no {table_name} table: it lacks {', '.join(missing)}"
            )
        return df

    def good_lines(self, ingest_result: IngestResult) -> DataFrame:
        """Return the valid records, and list malformed lines and rejected files under the output path.

        Raises ``ValueError`` only if files were rejected and none were loaded.
        """
        ledger_path = f"{self.output}/_ledger/{self.name}"
        totals = ingest_result.account(
            f"{self.output}/_quarantine/{self.name}", ledger_path
        )
        if totals["n_files_rejected"] and not totals["n_files_loaded"]:
            raise ValueError(f"no file at {self.path} can be read; see {ledger_path}")
        return ingest_result.records


def _load_review_dumps(at: InputContext) -> DataFrame:
    return number_records(
        at.good_lines(reviews.read_review_dumps(at.spark, at.path)), "review_id"
    )


def _load_labelled_csv(at: InputContext) -> DataFrame:
    records_df = number_records(
        materialize(reviews.read_labelled_csv(at.spark, at.path)), "review_id"
    )
    valid_df = records_df.filter(
        F.isnotnull("review_text") & F.col("overall").isin(0, 1)
    )
    return valid_df.select(
        "review_id", F.col("overall").cast("int").alias("label"), "review_text"
    )


def _load_chinese_csv(at: InputContext, by_name: bool) -> DataFrame:
    records_df = number_records(
        materialize(reviews.read_chinese_csv(at.spark, at.path, by_name)), "review_id"
    )
    # This expression is only evaluated by jobs that label reviews by source file.
    unknown_source_error = F.raise_error(
        F.format_string("the name of %s says neither pos nor neg", "file_name")
    )
    return records_df.withColumn(
        "source_file", F.coalesce("source_file", unknown_source_error)
    )


def _load_glossary_tsv(at: InputContext) -> DataFrame:
    return number_records(
        at.good_lines(word_lists.read_glossary_tsv(at.spark, at.path)), "line_id"
    )


def _load_lexicon_pairs(at: InputContext) -> DataFrame:
    return existing_lexicon(at.spark, at.path).read().select("src_word", "tgt_word")


def _require_single_vocabulary(read_result: vector_files.VectorReadResult) -> DataFrame:
    if rejected := read_result.rejected.first():
        raise ValueError(
            f"the vector file {rejected.file_name} is broken: {rejected.reason}"
        )
    vectors_df = write_table(
        read_result.vectors, scratch_path(read_result.vectors.sparkSession, "vectors")
    )
    if vectors_df.filter(F.col("word_id") == 0).count() > 1:
        raise ValueError(
            "give a single vector file, since each file numbers its words from 0"
        )
    return vectors_df.drop("file_name")


def _limit_vocabulary(at: InputContext, vectors_df: DataFrame) -> DataFrame:
    return vectors_df if at.limit is None else top_vocabulary(vectors_df, at.limit)


VECTOR_READERS = {
    "parquet": lambda at: _limit_vocabulary(at, at.table("en_vectors")),
    "text": lambda at: _limit_vocabulary(
        at,
        _require_single_vocabulary(vector_files.read_text_vectors(at.spark, at.path)),
    ),
    "binary": lambda at: _require_single_vocabulary(
        vector_files.read_binary_vectors(at.spark, at.path, at.limit)
    ),
}

# Readers keyed by job parameter name, then by format. The first format is the default.
READERS: dict[str, dict[str, Callable[[InputContext], Any]]] = {
    "en_reviews": {
        "parquet": lambda at: spread(at.table("en_reviews"), "review_id"),
        "jsonl": _load_review_dumps,
    },
    "corpus": {
        "parquet": lambda at: label_by_rating(at.table("en_reviews")),
        "jsonl": lambda at: label_by_rating(_load_review_dumps(at)),
        "csv": _load_labelled_csv,
        "prepared": lambda at: reviews.read_corpus(at.spark, at.path),
    },
    "zh_reviews": {
        "parquet": lambda at: spread(at.table("zh_reviews"), "review_id"),
        "gbk": lambda at: _load_chinese_csv(at, by_name=False),
        "gbk-by-name": lambda at: _load_chinese_csv(at, by_name=True),
    },
    "wordsim": {
        "parquet": lambda at: at.table("wordsim"),
        "tsv": lambda at: at.good_lines(word_lists.read_wordsim_tsv(at.spark, at.path)),
    },
    "glossary": {"parquet": lambda at: at.table("glossary"), "tsv": _load_glossary_tsv},
    "lexicon": {
        "csv": lambda at: word_lists.read_lexicon(at.spark, at.path),
        "stored": _load_lexicon_pairs,
    },
    "pairs": {"parquet": lambda at: read_vector_pairs(at.spark, at.path)},
    "zh_dictionary": {"parquet": lambda at: at.table("zh_dictionary")},
    "en_vectors": VECTOR_READERS,
    "zh_vectors": VECTOR_READERS,
    "model_weights": {"parquet": lambda at: at.table("model_weights")},
    "mapping": {"model": lambda at: load_map(at.spark, at.path)},
    "bilstm": {"model": lambda at: load_classifier(at.spark, at.path, "bilstm")},
    "stacked": {"model": lambda at: load_classifier(at.spark, at.path, "stacked")},
    "live_texts": {"parquet": lambda at: stream_table(at.spark, at.path, "live_texts")},
    "eval_logits": {
        "parquet": lambda at: stream_table(at.spark, at.path, "eval_logits")
    },
}
