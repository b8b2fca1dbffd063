"""Queries that encode reviews as classifier inputs: token ids, padded batches and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions import sequences
from tonebridge.functions.text import tokenize_words
from tonebridge.operators import encoding
from tonebridge.operators.alignment import fit_diagonal_alignment
from tonebridge.operators.corpus import label_by_rating
from tonebridge.operators.lengths import length_budget
from tonebridge.operators.vocabulary import (
    CHINESE_VOCABULARY_CAP,
    PAD,
    add_special_tokens,
    top_vocabulary,
)
from tonebridge.plans.workspace import materialize
from tonebridge.queries.dataset import ENGLISH_WORDS_SQL, LABELLED_REVIEWS_SQL, Dataset
from tonebridge.queries.vocabularies import ADD_SPECIAL_TOKENS_SQL

BATCH_SIZE = 64


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each English review as vocabulary ids, wrapped in start and end tokens."""
    dataset = Dataset(spark, data_dir)
    return encoding.encode_tokens(
        dataset.english_words(), *add_special_tokens(dataset["en_vectors"])
    )


ENCODE_TOKENS_SQL = f"""
WITH words AS ({ADD_SPECIAL_TOKENS_SQL}),
marked AS (
    SELECT review_id, ['<s>'] || tokens[:300] || ['</s>'] AS items FROM ({ENGLISH_WORDS_SQL}) WHERE tokens IS NOT NULL
),
items AS (SELECT review_id, generate_subscripts(items, 1) AS place, unnest(items) AS word FROM marked),
encoded AS (
    SELECT review_id, list(coalesce(word_id, (SELECT word_id FROM words WHERE word = '<unk>')) ORDER BY place) AS ids
    FROM items LEFT JOIN words USING (word) GROUP BY review_id
)
SELECT review_id, ids FROM en_reviews LEFT JOIN encoded USING (review_id)
"""


def _encode_chinese_reviews(dataset: Dataset) -> DataFrame:
    return encoding.encode_capped(
        dataset.chinese_words(), dataset["zh_vectors"], CHINESE_VOCABULARY_CAP
    )


def _get_model_vocabulary(dataset: Dataset) -> DataFrame:
    return top_vocabulary(dataset["zh_vectors"], CHINESE_VOCABULARY_CAP)


def encode_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each Chinese review as ids in the model's vocabulary, mapping out-of-vocabulary words to 0."""
    return _encode_chinese_reviews(Dataset(spark, data_dir))


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each encoded Chinese review back to text to show the classifier's effective input."""
    dataset = Dataset(spark, data_dir)
    return encoding.decode_ids(
        _encode_chinese_reviews(dataset), _get_model_vocabulary(dataset)
    )


def pad_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad or left-truncate each encoded Chinese review to the corpus's length budget."""
    encoded_df = materialize(_encode_chinese_reviews(Dataset(spark, data_dir)))
    padded_ids = sequences.pad_fixed(
        "ids", length_budget(encoded_df, "ids").budget or 0
    )
    return encoded_df.select(
        "review_id", F.array_size("ids").alias("n_tokens"), padded_ids.alias("ids")
    )


def embed_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each encoded Chinese review as a sequence of word vectors."""
    dataset = Dataset(spark, data_dir)
    return encoding.embed_sequence(
        _encode_chinese_reviews(dataset), _get_model_vocabulary(dataset)
    )


def embed_mixed_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the Chinese and English words of the Chinese reviews in a shared space using per-dimension scaling."""
    dataset = Dataset(spark, data_dir)
    zh_df = dataset["zh_vectors"]
    en_df = dataset["en_vectors"]
    scale = [
        row.weight or 0.0
        for row in sorted(
            fit_diagonal_alignment(dataset["glossary"], zh_df, en_df).collect()
        )
    ]
    return encoding.embed_mixed_script(
        dataset.chinese_words(), "review_id", zh_df, en_df, scale
    )


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled English reviews to training batches of 64, ordered by review id."""
    labelled_df = label_by_rating(Dataset(spark, data_dir)["en_reviews"])
    return encoding.assign_batches(
        labelled_df.select("review_id"), ["review_id"], BATCH_SIZE
    )


ASSIGN_BATCHES_SQL = f"""
SELECT review_id, n // 64 AS batch_id, (n % 64)::INTEGER AS slot
FROM (SELECT review_id, row_number() OVER (ORDER BY review_id) - 1 AS n FROM ({LABELLED_REVIEWS_SQL}))
"""


def pad_to_batch_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build English training batches, each padded to its longest sequence, with unpadded lengths and labels."""
    dataset = Dataset(spark, data_dir)
    vocab_df, special_ids = add_special_tokens(dataset["en_vectors"])
    labelled_df = label_by_rating(dataset["en_reviews"]).select(
        "review_id", "label", "review_text"
    )
    docs_df = encoding.assign_batches(labelled_df, ["review_id"], BATCH_SIZE).select(
        "review_id", "batch_id", "label", tokenize_words("review_text").alias("tokens")
    )
    padded_df = encoding.pad_to_batch_max(
        encoding.encode_tokens(docs_df, vocab_df, special_ids), special_ids[PAD]
    )
    return padded_df.select("review_id", "batch_id", "label", "true_length", "ids")


PAD_TO_BATCH_MAX_SQL = f"""
SELECT review_id, batch_id, label, len(ids)::INTEGER AS true_length,
       list_resize(ids, max(len(ids)) OVER (PARTITION BY batch_id),
                   (SELECT word_id FROM ({ADD_SPECIAL_TOKENS_SQL}) WHERE word = '<pad>')) AS ids
FROM ({ASSIGN_BATCHES_SQL})
JOIN ({LABELLED_REVIEWS_SQL}) USING (review_id)
JOIN ({ENCODE_TOKENS_SQL}) USING (review_id)
"""
