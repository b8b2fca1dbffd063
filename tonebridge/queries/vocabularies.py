"""Vocabularies and length statistics of the two corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonebridge.operators import lengths, vocabulary
from tonebridge.operators.corpus import union_tagged
from tonebridge.operators.encoding import MAX_ENGLISH_TOKENS
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.queries.dataset import ENGLISH_WORDS_SQL, Dataset
from tonebridge.sources.model_store import STORED_STACKED_LENGTH

LENGTH_PERCENTILES = (50, 90, 95, 99)

_OCCURRENCES_SQL = f"""
SELECT review_id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word FROM ({ENGLISH_WORDS_SQL})
"""


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the English vocabulary: four special tokens, then distinct review tokens in order of first occurrence."""
    return vocabulary.build_vocabulary(
        Dataset(spark, data_dir).english_words(), "review_id"
    )


BUILD_VOCABULARY_SQL = f"""
SELECT word, 3 + row_number() OVER (ORDER BY min([review_id, place])) AS word_id FROM ({_OCCURRENCES_SQL}) GROUP BY word
UNION ALL VALUES ('<pad>', 0), ('<unk>', 1), ('<s>', 2), ('</s>', 3)
"""


def add_special_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the English vectors with zero vectors for any missing start, end, padding and unknown tokens."""
    extended_df, _ = vocabulary.add_special_tokens(
        Dataset(spark, data_dir)["en_vectors"]
    )
    return extended_df


ADD_SPECIAL_TOKENS_SQL = """
SELECT * FROM en_vectors
UNION ALL
SELECT (SELECT max(word_id) FROM en_vectors) + row_number() OVER (ORDER BY place), word,
       (SELECT [0::FLOAT FOR x IN vector] FROM en_vectors LIMIT 1)
FROM (VALUES (1, '<s>'), (2, '</s>'), (3, '<pad>'), (4, '<unk>')) AS specials(place, word)
ANTI JOIN en_vectors USING (word)
"""


def top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both vector tables, each limited to its model's vocabulary cap."""
    dataset = Dataset(spark, data_dir)
    caps = {
        "zh": vocabulary.CHINESE_VOCABULARY_CAP,
        "en": vocabulary.ENGLISH_VOCABULARY_CAP,
    }
    capped_vectors = {
        lang: vocabulary.top_vocabulary(dataset[f"{lang}_vectors"], cap)
        for lang, cap in caps.items()
    }
    return union_tagged("lang", capped_vectors)


TOP_VOCABULARY_SQL = """
SELECT 'zh' AS lang, * FROM zh_vectors WHERE word_id < 60000
UNION ALL SELECT 'en', * FROM en_vectors WHERE word_id < 1000000
"""


def find_oov_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the English tokens that have no pretrained vector, with their occurrence and review counts."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.unknown_words(dataset.english_words(), dataset["en_vectors"])


UNKNOWN_WORDS_SQL = f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT review_id) AS n_reviews
FROM ({_OCCURRENCES_SQL}) ANTI JOIN en_vectors USING (word) GROUP BY word
"""


def _get_tokenized_corpora(dataset: Dataset) -> dict[str, DataFrame]:
    return {
        "en_words": dataset.english_words(),
        "zh_words": dataset.chinese_words(),
        "zh_chars": dataset.chinese_chars(),
    }


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pretrained vector coverage for each corpus and tokenizer."""
    dataset = Dataset(spark, data_dir)
    vectors = {
        "en_words": dataset["en_vectors"],
        "zh_words": dataset["zh_vectors"],
        "zh_chars": dataset["zh_vectors"],
    }
    coverage = {
        name: vocabulary.coverage(df, vectors[name])
        for name, df in _get_tokenized_corpora(dataset).items()
    }
    return union_tagged("tokenizer", coverage)


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each corpus's vocabulary size, for sizing an embedding table before building it."""
    corpora = _get_tokenized_corpora(Dataset(spark, data_dir))
    return union_tagged(
        "tokenizer",
        {name: vocabulary.estimate_vocabulary_size(df) for name, df in corpora.items()},
    )


def length_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padding length for Chinese reviews, its underlying statistics and the fraction of reviews covered."""
    budget = lengths.length_budget(Dataset(spark, data_dir).chinese_words())
    return dataframe_from_rows(spark, [budget], lengths.LENGTH_BUDGET_SCHEMA)


def length_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of reviews in each corpus that are shorter than its stored classifier's input length."""
    dataset = Dataset(spark, data_dir)
    en_coverage_df = lengths.length_coverage(
        dataset.english_words(), MAX_ENGLISH_TOKENS
    )
    zh_coverage_df = lengths.length_coverage(
        dataset.chinese_words(), STORED_STACKED_LENGTH
    )
    return union_tagged("corpus", {"en": en_coverage_df, "zh": zh_coverage_df})


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of review length in both languages."""
    dataset = Dataset(spark, data_dir)
    corpora = {"en": dataset.english_words(), "zh": dataset.chinese_words()}
    quantiles = {
        name: lengths.length_quantiles(df, LENGTH_PERCENTILES)
        for name, df in corpora.items()
    }
    return union_tagged("corpus", quantiles)
