"""Word-by-word translation using a vector mapping or a glossary.

Each distinct word is translated once into a lookup table, which is then applied to the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.models.affine import AffineMap
from tonebridge.operators.alignment import PAIR_COLUMNS
from tonebridge.operators.lexicon import first_translations, flag_known_words
from tonebridge.operators.neighbours import nearest_word, nearest_words
from tonebridge.operators.vocabulary import vector_dim
from tonebridge.plans.lookup import semi_join_keys, lookup_elements, lookup_join
from tonebridge.plans.workspace import materialize


def filter_single_characters(vectors: DataFrame) -> DataFrame:
    """Keep single-character words, the only ones a character token can match. This needs no corpus scan."""
    return vectors.filter(F.length("word") == 1)


def translate_words(
    source: DataFrame, target: DataFrame, mapping: AffineMap
) -> DataFrame:
    """Return src_word, tgt_word and cosine for the target word nearest to each mapped source vector, if any."""
    return nearest_word(source, target, mapping).select(*PAIR_COLUMNS, "cosine")


def candidate_translations(
    source: DataFrame, target: DataFrame, mapping: AffineMap, k: int
) -> DataFrame:
    """Return src_word, rank, tgt_word and cosine for the ``k`` target words nearest to each mapped source vector."""
    return nearest_words(source, target, k, mapping).drop("tgt_id")


def join_translation_vectors(translations: DataFrame, target: DataFrame) -> DataFrame:
    """Join each source word to its translation's vector. Returns word, tgt_word and vector (null if missing)."""
    pairs = materialize(translations.select(*PAIR_COLUMNS))
    vectors = target.select(F.col("word").alias("tgt_word"), "vector")
    matched_vectors = materialize(
        semi_join_keys(vectors, pairs.select("tgt_word"), "tgt_word")
    )
    joined = lookup_join(pairs, matched_vectors, "tgt_word", salt_by="src_word")
    return materialize(
        joined.select(F.col("src_word").alias("word"), "tgt_word", "vector")
    )


def fill_missing_vectors(translation_vectors: DataFrame, dim: int) -> DataFrame:
    """Select word and vector from the output of ``join_translation_vectors``, using zeros for untranslated words."""
    zeros = F.array_repeat(F.lit(0).cast("float"), dim)
    return translation_vectors.select(
        "word", F.coalesce("vector", zeros).alias("vector")
    )


def translate_tokens(
    docs: DataFrame, translation_vectors: DataFrame, dim: int
) -> DataFrame:
    """Replace ``tokens`` with ``words`` and ``vectors``. Untranslated tokens map to null and a zero vector."""
    translated = lookup_elements(
        docs, "tokens", translation_vectors.select("word", "tgt_word"), "words"
    )
    return lookup_elements(
        translated,
        "tokens",
        fill_missing_vectors(translation_vectors, dim),
        "vectors",
        [0.0] * dim,
    ).drop("tokens")


def lookup_translation(docs: DataFrame, glossary: DataFrame) -> DataFrame:
    """Replace ``tokens`` with glossary ``translations`` (null if missing) and count the matches in ``n_translated``."""
    translated = lookup_elements(
        docs, "tokens", materialize(first_translations(glossary)), "translations"
    )
    return translated.withColumn(
        "n_translated", F.array_size(F.array_compact("translations"))
    ).drop("tokens")


def _filter_source_words(source: DataFrame, pairs: DataFrame) -> DataFrame:
    return materialize(semi_join_keys(source, pairs.select("src_word"), "word"))


def translate_held_out(
    pairs: DataFrame, target: DataFrame, mapping: AffineMap
) -> DataFrame:
    """Compute predicted_word, cosine and correct for embedded pairs in the ``test`` split. Other pairs get nulls."""
    is_test = F.col("split") == "test"
    held_out = pairs.filter(is_test).select(
        F.xxhash64("src_word"), "src_word", "src_vector"
    )
    words = materialize(
        held_out.toDF("word_id", "word", "vector").dropDuplicates(["word"])
    )
    pairs = pairs.select(*PAIR_COLUMNS, "split")
    translations = translate_words(words, target, mapping)
    predictions = materialize(
        translations.select(
            "src_word", F.col("tgt_word").alias("predicted_word"), "cosine"
        )
    )
    return lookup_join(pairs, predictions, "src_word", salt_by="tgt_word").select(
        *PAIR_COLUMNS,
        "split",
        F.when(is_test, F.col("predicted_word")).alias("predicted_word"),
        F.when(is_test, F.col("cosine")).alias("cosine"),
        F.when(is_test, F.col("predicted_word").eqNullSafe(F.col("tgt_word"))).alias(
            "correct"
        ),
    )


def translation_precision(
    lexicon: DataFrame,
    source: DataFrame,
    target: DataFrame,
    mapping: AffineMap,
    ks: Sequence[int] = (1, 5, 10),
) -> DataFrame:
    """Compute precision@k on in-vocabulary pairs: the share of source words with a lexicon translation in the top k."""
    known_pairs = materialize(
        flag_known_words(lexicon, source, target).filter(
            F.col("src_known") & F.col("tgt_known")
        )
    )
    words = _filter_source_words(source, known_pairs)
    candidates = candidate_translations(words, target, mapping, max(ks))
    first_hits = (
        candidates.join(known_pairs, PAIR_COLUMNS, "left_semi")
        .groupBy("src_word")
        .agg(F.min("rank").alias("rank"))
    )
    hits = (
        F.struct(F.lit(k).alias("k"), F.count_if(F.col("rank") <= k).alias("n_hits"))
        for k in ks
    )
    n_words = F.lit(words.count()).cast("bigint")
    return (
        first_hits.agg(F.array(*hits).alias("hits"))
        .select(F.inline("hits"))
        .select(
            "k",
            n_words.alias("n_words"),
            "n_hits",
            F.try_divide("n_hits", n_words).alias("hit_rate"),
        )
    )


def check_dimensions(source: DataFrame, target: DataFrame, mapping: AffineMap) -> None:
    """Fail fast if the mapping's input and output dimensions do not match the source and target vectors."""
    actual_dims = vector_dim(source, default=mapping.input_dim), vector_dim(
        target, default=mapping.output_dim
    )
    if actual_dims != (mapping.input_dim, mapping.output_dim):
        raise ValueError(
            f"the map leads from {mapping.input_dim} to {mapping.output_dim} dimensions, "
            f"but the vectors have {actual_dims[0]} and {actual_dims[1]}"
        )
