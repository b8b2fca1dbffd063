"""Queries that clean, tokenize and segment review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions import linguistic, sequences, text
from tonebridge.jobs.discovery import measure_discovery
from tonebridge.operators import vocabulary, word_discovery
from tonebridge.operators.encoding import MAX_ENGLISH_TOKENS
from tonebridge.queries.dataset import ENGLISH_WORDS_SQL, Dataset

_PUNCTUATION_SQL = """.!/_,$%^*(+"''~@#&—！，。？、￥…（）"""


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each Chinese review using both the compact and the spaced cleaning profile."""
    return Dataset(spark, data_dir)["zh_reviews"].select(
        "review_id",
        text.strip_compact("content").alias("compact"),
        text.strip_spaced("content").alias("spaced"),
    )


STRIP_PUNCTUATION_SQL = rf"""
SELECT review_id,
       regexp_replace(content, '[{_PUNCTUATION_SQL}\p{{Z}}\x09-\x0D\x85]', '', 'g') AS compact,
       regexp_replace(content, '[{_PUNCTUATION_SQL})]', '', 'g') AS spaced
FROM zh_reviews
"""


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English review's tokens up to the classifier's length limit, and the untruncated token count."""
    head = sequences.truncate_head("tokens", MAX_ENGLISH_TOKENS).alias("tokens")
    return (
        Dataset(spark, data_dir)
        .english_words()
        .select("review_id", head, F.array_size("tokens").alias("n_tokens"))
    )


TOKENIZE_WORDS_SQL = f"""
SELECT review_id, tokens[:300] AS tokens, len(tokens)::INTEGER AS n_tokens FROM ({ENGLISH_WORDS_SQL})
"""


def truncate_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each English review to the classifier's length limit and count the dropped tokens."""
    head = sequences.truncate_head("tokens", MAX_ENGLISH_TOKENS)
    n_dropped = F.array_size("tokens") - F.array_size(head)
    return (
        Dataset(spark, data_dir)
        .english_words()
        .select("review_id", head.alias("kept"), n_dropped.alias("n_cut"))
    )


TRUNCATE_HEAD_SQL = f"""
SELECT review_id, tokens[:300] AS kept, len(tokens[301:])::INTEGER AS n_cut FROM ({ENGLISH_WORDS_SQL})
"""


def tokenize_linguistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each full English review with linguistic rules: split contractions, preserve numbers and addresses."""
    reviews_df = Dataset(spark, data_dir).spread("en_reviews")
    docs_df = reviews_df.select(
        "review_id", linguistic.tokenize_linguistic("review_text").alias("tokens")
    )
    return docs_df.withColumn("n_tokens", F.array_size("tokens"))


def tokenize_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each Chinese review into characters, the input format of the cross-lingual scorer."""
    return Dataset(spark, data_dir).chinese_chars()


TOKENIZE_CHARS_SQL = f"""
SELECT review_id, regexp_extract_all(regexp_replace(content, '[ {_PUNCTUATION_SQL})]', '', 'g'), '(?s).') AS tokens
FROM zh_reviews
"""


def segment_chinese(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each Chinese review into its most probable sequence of dictionary words."""
    return Dataset(spark, data_dir).chinese_words()


def discover_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-dictionary words in the Chinese reviews, with the supporting statistics for each."""
    dataset = Dataset(spark, data_dir)
    return word_discovery.discover_words(
        dataset.chinese_words(), dataset.segmenter.words
    )


def recover_held_out_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the dictionary and report whether discovery finds each frequent out-of-dictionary term."""
    dataset = Dataset(spark, data_dir)
    inputs = (
        dataset.spread("zh_reviews"),
        dataset["zh_dictionary"],
        dataset["zh_vectors"],
    )
    return measure_discovery(*inputs, dataset.output("withheld-words")).rows


def segment_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each Chinese review using the dictionary plus the words found by ``discover_words``."""
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.spread("zh_reviews").select("review_id", "content")
    return word_discovery.segment_with_new_words(
        reviews_df, "content", dataset["zh_dictionary"]
    ).drop("content")


def flatten_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all Chinese reviews into one indexed word sequence. Whitespace ends a word; ASCII spaces are dropped."""
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.spread("zh_reviews").select("review_id", "content")
    docs_df = dataset.segmenter.segment(
        reviews_df, text.strip_spaced("content"), clean=False
    )
    return vocabulary.flatten_tokens(docs_df, "review_id")


def extract_han(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the words to translate: the first run of Han characters in each token of the raw Chinese reviews."""
    docs_df = Dataset(spark, data_dir)["zh_reviews"].select(
        "review_id", text.tokenize_words("content").alias("tokens")
    )
    return vocabulary.extract_han(docs_df, "review_id")


EXTRACT_HAN_SQL = r"""
WITH docs AS (
    SELECT review_id, regexp_extract_all(content, '[\p{L}\p{N}]+|[^\p{L}\p{N} \t\r\n]') AS tokens FROM zh_reviews
),
tokens AS (SELECT review_id, generate_subscripts(tokens, 1) - 1 AS position, unnest(tokens) AS token FROM docs)
SELECT review_id, position::INTEGER AS position, regexp_extract(token, '[\x{4E00}-\x{9FA5}]+') AS han_word
FROM tokens WHERE han_word <> ''
"""
