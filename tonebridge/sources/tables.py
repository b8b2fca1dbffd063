"""Schemas, readers and writers for the Parquet tables used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonebridge.plans.sizing import spread

VECTOR_SCHEMA = "word_id bigint, word string, vector array<float>"
VECTOR_PAIR_SCHEMA = (
    "src_word string, tgt_word string, src_vector array<float>, tgt_vector array<float>"
)

SCHEMAS = {
    "en_reviews": (
        "review_id bigint, product_id string, reviewer_id string, overall double, review_text string, "
        "summary string, verified boolean, reviewed_at timestamp"
    ),
    "zh_reviews": (
        "review_id bigint, source_file string, row_index string, content string, score double, product_id string"
    ),
    "live_texts": "line_id bigint, session_id string, sent_at timestamp, text string",
    "wordsim": "cn1 string, cn2 string, en1 string, en2 string, score double",
    "glossary": "line_id bigint, cn1 string, en1 string",
    "zh_dictionary": "word string, freq bigint",
    "en_vectors": VECTOR_SCHEMA,
    "zh_vectors": VECTOR_SCHEMA,
    "model_weights": "name string, shape array<int>, weights array<float>",
    "eval_logits": "eval_id bigint, model_tag string, review_id bigint, logit double",
    "batch_losses": "run_id bigint, phase string, epoch int, step int, batch_rows int, loss double",
    "landing_files": "file_id bigint, kind string, file_name string, content binary",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_vector_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved lexicon of source and target words with their embeddings."""
    return spark.read.schema(VECTOR_PAIR_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the written data."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Tables:
    """A directory that stores each table as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def spread(self, name: str) -> DataFrame:
        """Read the table with at least one partition per core, for expensive per-row work."""
        df = self[name]
        return spread(df, df.columns[0])
