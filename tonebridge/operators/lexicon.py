"""The bilingual lexicon: pairs of a Chinese ``src_word`` and an English ``tgt_word``, compared by exact match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import first_gloss, is_non_empty
from tonebridge.operators.corpus import union_all, union_tagged
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.lookup import lookup_join
from tonebridge.plans.sizing import shuffle_partition_count

SOURCED_LEXICON_SCHEMA = (
    "src_word string, tgt_word string, in_wordsim boolean, first_line_id bigint"
)


def extract_wordsim_pairs(wordsim: DataFrame) -> DataFrame:
    """Extract both translation pairs from each row of a word-similarity list, including incomplete pairs."""
    pairs = (
        F.struct(F.col(f"cn{n}").alias("src_word"), F.col(f"en{n}").alias("tgt_word"))
        for n in (1, 2)
    )
    return wordsim.select(F.inline(F.array(*pairs)))


def extract_glossary_pairs(glossary: DataFrame) -> DataFrame:
    """Extract the word and its first gloss from each glossary line, including incomplete pairs."""
    return glossary.select(
        F.col("cn1").alias("src_word"), first_gloss("en1").alias("tgt_word"), "line_id"
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs where neither word is null or empty."""
    return pairs.filter(is_non_empty("src_word") & is_non_empty("tgt_word"))


def build_lexicon(wordsim: DataFrame, glossary: DataFrame) -> DataFrame:
    """Union and deduplicate the complete pairs from both sources. A word may have several translations."""
    return filter_complete_pairs(
        union_all(
            extract_wordsim_pairs(wordsim),
            extract_glossary_pairs(glossary).drop("line_id"),
        )
    ).distinct()


def lexicon_counts(wordsim: DataFrame, glossary: DataFrame) -> DataFrame:
    """Count raw, complete and distinct pairs and their Chinese words, per source and combined (``merged``)."""
    raw_pairs = union_tagged(
        "source",
        {
            "wordsim": extract_wordsim_pairs(wordsim),
            "glossary": extract_glossary_pairs(glossary),
        },
    )
    count_exprs = {
        name: F.count_if(F.col("source") == name) for name in ("wordsim", "glossary")
    } | {"merged": F.count("*")}
    pair_counts = raw_pairs.groupBy("src_word", "tgt_word").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    is_complete = is_non_empty("src_word") & is_non_empty("tgt_word")
    word_counts = (
        pair_counts.unpivot(["src_word", "tgt_word"], list(count_exprs), "source", "n")
        .groupBy("source", "src_word")
        .agg(
            F.sum("n").alias("offered"),
            F.sum(F.when(is_complete, F.col("n"))).alias("complete"),
            F.count_if(is_complete & (F.col("n") > 0)).alias("translations"),
        )
    )
    metrics = {
        "n_offered": F.col("offered"),
        "n_complete": F.col("complete"),
        "n_distinct": F.col("translations"),
        "n_src_words": (F.col("translations") > 0).cast("bigint"),
        "n_ambiguous": (F.col("translations") > 1).cast("bigint"),
    }
    totals = word_counts.groupBy("source").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items())
    )
    sources = dataframe_from_rows(
        wordsim.sparkSession, zip(count_exprs), "source string"
    )
    return sources.join(totals, "source", "left").fillna(0)


def _join_on_side(
    pairs: DataFrame, side: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    salt_col = "tgt_word" if side == "src" else "src_word"
    prefixed_df = lookup_df.toDF(*(f"{side}_{name}" for name in lookup_df.columns))
    return lookup_join(pairs, prefixed_df, f"{side}_word", salt_by=salt_col, how=how)


def embed_lexicon(
    lexicon: DataFrame, src_vectors: DataFrame, tgt_vectors: DataFrame
) -> DataFrame:
    """Add ``src_vector`` and ``tgt_vector``, dropping pairs where either word has no embedding."""
    # Repartition first: adding vectors makes rows about 100x larger, too large for partitions sized for words.
    pairs = lexicon.repartition(
        shuffle_partition_count(lexicon.sparkSession),
        F.xxhash64("src_word", "tgt_word"),
    )
    pairs = _join_on_side(pairs, "src", src_vectors.select("word", "vector"), "inner")
    pairs = _join_on_side(pairs, "tgt", tgt_vectors.select("word", "vector"), "inner")
    return pairs.select(*lexicon.columns, "src_vector", "tgt_vector")


def flag_known_words(
    lexicon: DataFrame, src_vectors: DataFrame, tgt_vectors: DataFrame
) -> DataFrame:
    """Add ``src_known`` and ``tgt_known``: whether each word has an embedding. The vector column is not read."""
    pairs = lexicon
    for side, vectors in (("src", src_vectors), ("tgt", tgt_vectors)):
        joined_df = _join_on_side(
            pairs, side, vectors.select("word", F.lit(1).alias("known")), "left"
        )
        pairs = joined_df.withColumn(f"{side}_known", F.isnotnull(f"{side}_known"))
    return pairs.select(*lexicon.columns, "src_known", "tgt_known")


def find_oov_pairs(
    lexicon: DataFrame, src_vectors: DataFrame, tgt_vectors: DataFrame
) -> DataFrame:
    """Return the pairs that ``embed_lexicon`` drops, with flags showing which word is out of vocabulary."""
    return flag_known_words(lexicon, src_vectors, tgt_vectors).filter(
        ~(F.col("src_known") & F.col("tgt_known"))
    )


def first_translations(glossary: DataFrame) -> DataFrame:
    """Return one pair per Chinese word, using the first gloss from its earliest line that has one."""
    pairs = filter_complete_pairs(extract_glossary_pairs(glossary))
    return pairs.groupBy("src_word").agg(
        F.min_by("tgt_word", "line_id").alias("tgt_word")
    )


def merge_pairs(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming pairs into a lexicon with schema ``SOURCED_LEXICON_SCHEMA``.

    Pairs with a ``line_id`` come from a glossary, the others from a similarity list. The merge uses only
    max and min aggregates, so it is idempotent and independent of batch order.
    """
    from_glossary = "line_id" in incoming_df.columns
    updates_df = filter_complete_pairs(incoming_df).withColumnRenamed(
        "line_id", "first_line_id"
    )
    return (
        union_all(
            existing_df, updates_df.withColumn("in_wordsim", F.lit(not from_glossary))
        )
        .groupBy("src_word", "tgt_word")
        .agg(
            F.max("in_wordsim").alias("in_wordsim"),
            F.min("first_line_id").alias("first_line_id"),
        )
    )
