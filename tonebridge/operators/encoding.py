"""Conversions between tokens, ids and vectors. Null sequences always stay null."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.functions.sequences import (
    add_boundary_markers,
    pad_right,
    truncate_head,
)
from tonebridge.functions.text import HAN
from tonebridge.operators.corpus import union_tagged
from tonebridge.operators.vocabulary import (
    END,
    START,
    UNKNOWN,
    top_vocabulary,
    filter_used_vectors,
    vector_dim,
)
from tonebridge.plans.lookup import lookup_elements, lookup_join
from tonebridge.plans.ordering import with_position
from tonebridge.plans.workspace import materialize

MAX_ENGLISH_TOKENS = 300


def encode_tokens(
    docs: DataFrame,
    vocabulary: DataFrame,
    special_ids: dict[str, int],
    max_tokens: int = MAX_ENGLISH_TOKENS,
) -> DataFrame:
    """Replace ``tokens`` with ``ids``: the start marker, the first ``max_tokens`` tokens, and the end marker.

    ``vocabulary`` and ``special_ids`` are the outputs of ``add_special_tokens``.
    """
    truncated_df = docs.withColumn("tokens", truncate_head("tokens", max_tokens))
    encoded_df = lookup_elements(
        truncated_df,
        "tokens",
        vocabulary.select("word", "word_id"),
        "ids",
        special_ids[UNKNOWN],
    )
    return encoded_df.withColumn(
        "ids", add_boundary_markers("ids", special_ids[START], special_ids[END])
    ).drop("tokens")


def encode_capped(docs: DataFrame, vectors: DataFrame, vocab_size: int) -> DataFrame:
    """Replace ``tokens`` with ``ids``, using 0 for unknown words and for ids at or above ``vocab_size``."""
    word_ids = top_vocabulary(vectors, vocab_size).select("word", "word_id")
    return lookup_elements(docs, "tokens", word_ids, "ids", default=0).drop("tokens")


def decode_ids(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``decoded``, their concatenated words. Id 0 (padding or unknown) becomes a space."""
    words = vectors.filter(F.col("word_id") != 0).select("word_id", "word")
    decoded_df = lookup_elements(docs, "ids", words, "decoded", default=" ")
    return decoded_df.withColumn("decoded", F.array_join("decoded", "")).drop("ids")


def embed_sequence(docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Replace ``ids`` with their ``vectors``, using a zero vector for ids without an embedding."""
    zero_vector = [0.0] * vector_dim(vectors)
    return lookup_elements(
        docs, "ids", vectors.select("word_id", "vector"), "vectors", zero_vector
    ).drop("ids")


def embed_mixed_script(
    docs: DataFrame,
    id_col: str,
    chinese_vectors: DataFrame,
    english_vectors: DataFrame,
    scale: list[float],
) -> DataFrame:
    """Return one row per token that has an embedding for its script, multiplying Chinese vectors by ``scale``."""
    docs = materialize(docs.select(id_col, "tokens"))
    han = chinese_vectors.filter(F.col("word").rlike(HAN)).select("word", "vector")
    latin = english_vectors.filter(F.col("word").rlike("[A-Za-z]")).select(
        "word", "vector"
    )
    vector_f64 = F.col("vector").cast("array<double>")
    vector = F.when(
        F.col("script") == "han",
        F.zip_with(vector_f64, F.lit(scale), lambda x, w: x * w),
    ).otherwise(vector_f64)
    used_vectors = filter_used_vectors(
        union_tagged("script", {"han": han, "latin": latin}), docs
    )
    lookup_df = materialize(
        used_vectors.select(
            F.col("word").alias("token"), "script", vector.alias("vector")
        )
    )
    tokens = docs.select(id_col, F.posexplode("tokens").alias("position", "token"))
    embedded_df = lookup_join(tokens, lookup_df, "token", salt_by=id_col, how="inner")
    return embedded_df.select(id_col, "position", "token", "script", "vector")


def assign_batches(df: DataFrame, order_by: list[str], batch_size: int) -> DataFrame:
    """Split the ordered rows into batches, adding ``batch_id`` and ``slot``. Only the last batch may be partial."""
    position = F.col("position")
    return (
        with_position(df, order_by)
        .withColumn("batch_id", F.call_function("div", position, F.lit(batch_size)))
        .withColumn("slot", (position % batch_size).cast("int"))
        .drop("position")
    )


def pad_to_batch_max(
    batches: DataFrame, pad_value: object, sequence_col: str = "ids"
) -> DataFrame:
    """Right-pad each sequence to the maximum length within its ``batch_id``, and add its unpadded ``true_length``."""
    with_lengths = batches.withColumn("true_length", F.array_size(sequence_col))
    max_length = F.max("true_length").over(Window.partitionBy("batch_id"))
    return with_lengths.withColumn(
        sequence_col, pad_right(sequence_col, max_length, pad_value)
    )
