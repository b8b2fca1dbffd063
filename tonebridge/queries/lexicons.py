"""Queries over the bilingual lexicon and its source word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonebridge.jobs import lexicon as lexicon_jobs
from tonebridge.operators import lexicon
from tonebridge.queries.dataset import (
    LEXICON_SQL,
    OFFERED_PAIRS_SQL,
    VECTOR_PAIRS_SQL,
    Dataset,
)
from tonebridge.sources.tables import read_vector_pairs
from tonebridge.sources.word_lists import write_lexicon


def stack_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the similarity list to one complete word pair per row, keeping duplicates."""
    return lexicon.filter_complete_pairs(
        lexicon.extract_wordsim_pairs(Dataset(spark, data_dir)["wordsim"])
    )


STACK_PAIRS_SQL = f"""
SELECT src_word, tgt_word FROM ({OFFERED_PAIRS_SQL}) WHERE source = 'wordsim' AND src_word <> '' AND tgt_word <> ''
"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated word pairs from the similarity list."""
    return stack_pairs(spark, data_dir).distinct()


DISTINCT_PAIRS_SQL = f"SELECT DISTINCT * FROM ({STACK_PAIRS_SQL})"


def first_gloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source word and first gloss of each glossary line."""
    return lexicon.extract_glossary_pairs(Dataset(spark, data_dir)["glossary"])


FIRST_GLOSS_SQL = f"SELECT src_word, tgt_word, line_id FROM ({OFFERED_PAIRS_SQL}) WHERE source = 'glossary'"


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lexicon of the distinct Chinese-English pairs from both word lists and read it back."""
    dataset = Dataset(spark, data_dir)
    return lexicon_jobs.build_lexicon(
        dataset["wordsim"], dataset["glossary"], dataset.output("lexicon")
    ).rows


BUILD_LEXICON_SQL = LEXICON_SQL


def lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs in each word list before and after cleaning and deduplication."""
    dataset = Dataset(spark, data_dir)
    return lexicon.lexicon_counts(dataset["wordsim"], dataset["glossary"])


LEXICON_COUNTS_SQL = f"""
WITH offered AS (
    SELECT unnest([source, 'merged']) AS source, src_word, tgt_word, src_word <> '' AND tgt_word <> '' AS complete
    FROM ({OFFERED_PAIRS_SQL})
),
words AS (
    SELECT source, count(*) AS offered, count(*) FILTER (complete) AS whole,
           count(DISTINCT tgt_word) FILTER (complete) AS translations
    FROM offered GROUP BY source, src_word
)
SELECT source, sum(offered)::BIGINT AS n_offered, sum(whole)::BIGINT AS n_complete,
       sum(translations)::BIGINT AS n_distinct, count(*) FILTER (translations > 0) AS n_src_words,
       count(*) FILTER (translations > 1) AS n_ambiguous
FROM words GROUP BY source
"""


def embed_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the alignment training set: each lexicon pair with its source and target vectors."""
    dataset = Dataset(spark, data_dir)
    return lexicon_jobs.embed_lexicon(
        dataset.lexicon(),
        dataset["zh_vectors"],
        dataset["en_vectors"],
        dataset.output("pairs"),
    ).rows


EMBED_LEXICON_SQL = VECTOR_PAIRS_SQL


def vector_pairs_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the alignment training set through the lexicon CSV and saved pairs, as separate jobs would."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output("hand-over")
    saved_lexicon_df = write_lexicon(dataset.lexicon(), f"{output_dir}/lexicon")
    lexicon_jobs.embed_lexicon(
        saved_lexicon_df, dataset["zh_vectors"], dataset["en_vectors"], output_dir
    )
    return read_vector_pairs(spark, f"{output_dir}/pairs")


VECTOR_PAIRS_IO_SQL = VECTOR_PAIRS_SQL


def lexicon_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon pairs that cannot be used for alignment because a word is out of vocabulary."""
    dataset = Dataset(spark, data_dir)
    return lexicon.find_oov_pairs(
        dataset.lexicon(), dataset["zh_vectors"], dataset["en_vectors"]
    )


LEXICON_MISSES_SQL = f"""
SELECT src_word, tgt_word, zh.word IS NOT NULL AS src_known, en.word IS NOT NULL AS tgt_known
FROM ({LEXICON_SQL}) LEFT JOIN zh_vectors zh ON zh.word = src_word LEFT JOIN en_vectors en ON en.word = tgt_word
WHERE zh.word IS NULL OR en.word IS NULL
"""


def merge_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a stored lexicon from the similarity list, upsert the glossary and return the result."""
    dataset = Dataset(spark, data_dir)
    return lexicon_jobs.merge_lexicon(
        dataset.output("stored-lexicon"), dataset["wordsim"], dataset["glossary"]
    ).rows


MERGE_LEXICON_SQL = f"""
SELECT src_word, tgt_word, bool_or(source = 'wordsim') AS in_wordsim, min(line_id) AS first_line_id
FROM ({OFFERED_PAIRS_SQL}) WHERE src_word <> '' AND tgt_word <> '' GROUP BY src_word, tgt_word
"""


def lexicon_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs inserted or updated by upserting the glossary into a lexicon built from the similarity list."""
    dataset = Dataset(spark, data_dir)
    lexicon_path = dataset.output("stored-lexicon")
    base_version = lexicon_jobs.merge_lexicon(
        lexicon_path, wordsim=dataset["wordsim"]
    ).report["version"]
    lexicon_jobs.merge_lexicon(lexicon_path, glossary=dataset["glossary"])
    return lexicon_jobs.lexicon_changes(
        spark, lexicon_path, dataset.output("changes"), since=base_version
    ).rows


LEXICON_CHANGES_SQL = f"""
SELECT *, if(in_wordsim, 'updated', 'inserted') AS change FROM ({MERGE_LEXICON_SQL}) WHERE first_line_id IS NOT NULL
"""


def retract_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both word lists into a stored lexicon, delete out-of-vocabulary pairs and return the remaining rows."""
    dataset = Dataset(spark, data_dir)
    lexicon_path = dataset.output("stored-lexicon")
    merged_df = lexicon_jobs.merge_lexicon(
        lexicon_path, dataset["wordsim"], dataset["glossary"]
    ).rows
    oov_pairs_df = lexicon.find_oov_pairs(
        merged_df, dataset["zh_vectors"], dataset["en_vectors"]
    )
    return lexicon_jobs.retract_pairs(oov_pairs_df, lexicon_path).rows


RETRACT_PAIRS_SQL = f"""
SELECT * FROM ({MERGE_LEXICON_SQL})
WHERE src_word IN (SELECT word FROM zh_vectors) AND tgt_word IN (SELECT word FROM en_vectors)
"""
