"""Evaluate word vectors by correlating their cosine similarities with human similarity ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import is_non_empty
from tonebridge.models.affine import AffineMap
from tonebridge.operators.corpus import union_tagged
from tonebridge.operators.lexicon import embed_lexicon
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.plans.lookup import semi_join_keys
from tonebridge.plans.ordering import with_position
from tonebridge.plans.sizing import broadcast_if_small
from tonebridge.plans.workspace import materialize

# The two (word column, embedding space) pairs used by each comparison.
COMPARISONS = {
    "zh": (("cn1", "zh"), ("cn2", "zh")),
    "en": (("en1", "en"), ("en2", "en")),
    "zh_en": (("cn1", "mapped"), ("en2", "en")),
    "en_zh": (("en1", "en"), ("cn2", "mapped")),
}
# Round cosines so that values differing only by floating-point noise share a rank.
COSINE_DECIMALS = 9


def similarity_correlations(
    wordsim: DataFrame, source: DataFrame, target: DataFrame, mapping: AffineMap
) -> DataFrame:
    """Return ``comparison, n_pairs, n_used, pearson, spearman`` for each entry in ``COMPARISONS``.

    ``n_pairs`` counts rows with a finite score and both words present, including duplicates. Of these, only pairs
    whose vectors both exist and are nonzero are used in the correlations.
    """

    def build_pair_struct(name: str) -> Column:
        words = (
            F.when(is_non_empty(word_col), _namespaced_key(F.lit(space), word_col))
            for word_col, space in COMPARISONS[name]
        )
        return F.struct(
            F.lit(name).alias("comparison"),
            next(words).alias("src_word"),
            next(words).alias("tgt_word"),
        )

    scored = wordsim.filter(F.abs("score") < float("inf"))
    pairs = scored.select(
        "score", F.inline(F.array(*map(build_pair_struct, COMPARISONS)))
    ).dropna()
    vectors = _unit_vectors(scored, source, target, mapping)
    cosine = F.round(_dot("src_vector", "tgt_vector"), COSINE_DECIMALS).alias("cosine")
    similarities = materialize(
        embed_lexicon(pairs, vectors, vectors).select("comparison", "score", cosine)
    )
    return (
        dataframe_from_rows(wordsim.sparkSession, zip(COMPARISONS), "comparison string")
        .join(
            pairs.groupBy("comparison").agg(F.count("*").alias("n_pairs")),
            "comparison",
            "left",
        )
        .join(
            correlations(similarities, "comparison", "score", "cosine"),
            "comparison",
            "left",
        )
        .fillna(0, ["n_pairs", "n_used"])
    )


def correlations(df: DataFrame, group_col: str, x: str, y: str) -> DataFrame:
    """Compute ``n_used, pearson, spearman`` for each group of a materialized DataFrame.

    Correlations are null if either column is constant, and ties get their average rank. Only distinct values are
    sorted, and no group is collected into a single task.
    """

    def safe_corr(left_col: str, right_col: str) -> Column:
        has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        return F.when(
            has_variance,
            F.try_divide(
                F.covar_pop(left_col, right_col),
                F.stddev_pop(left_col) * F.stddev_pop(right_col),
            ),
        )

    ranked = df
    for value_col in (x, y):
        # Positions are global, so each group's ranks have a constant offset, which does not affect the correlation.
        ties = with_position(
            df.groupBy(group_col, value_col).count(),
            [group_col, value_col],
            span="count",
        )
        ranks = ties.select(
            group_col,
            value_col,
            (F.col("position") + F.col("count") / 2).alias(f"{value_col}_rank"),
        )
        ranked = ranked.join(
            broadcast_if_small(materialize(ranks)), [group_col, value_col]
        )
    return ranked.groupBy(group_col).agg(
        F.count("*").alias("n_used"),
        safe_corr(x, y).alias("pearson"),
        safe_corr(f"{x}_rank", f"{y}_rank").alias("spearman"),
    )


def _unit_vectors(
    wordsim: DataFrame, source: DataFrame, target: DataFrame, mapping: AffineMap
) -> DataFrame:
    """Return unit vectors for the ``wordsim`` words in all three spaces, projecting and normalizing each only once."""
    chinese, english = (
        semi_join_keys(
            vectors.select("word", "vector"),
            wordsim.select(F.explode(F.array(*word_cols))),
            "word",
        )
        for vectors, word_cols in ((source, ("cn1", "cn2")), (target, ("en1", "en2")))
    )
    mapped = materialize(chinese.withColumn("vector", mapping.project("vector")))
    all_vectors = union_tagged(
        "space", {"zh": chinese, "en": english, "mapped": mapped}
    )
    nonzero = all_vectors.withColumn("length", F.sqrt(_dot("vector", "vector"))).filter(
        F.col("length") > 0
    )
    unit = F.zip_with(
        "vector",
        F.array_repeat("length", F.array_size("vector")),
        lambda x, norm: x / norm,
    )
    return materialize(
        nonzero.select(
            _namespaced_key(F.col("space"), "word").alias("word"), unit.alias("vector")
        )
    )


def _namespaced_key(space: Column, word_col: str) -> Column:
    return F.concat_ws(":", space, word_col)


def _dot(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
