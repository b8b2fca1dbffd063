"""Align the word vectors of two languages and evaluate the alignment.

``pairs`` is an embedded lexicon with the columns ``src_word, tgt_word, src_vector, tgt_vector``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import split_white_space
from tonebridge.models.affine import AffineMap, fit_affine
from tonebridge.operators.lexicon import embed_lexicon, first_translations
from tonebridge.operators.neighbours import mutual_neighbours
from tonebridge.operators.sampling import split_random
from tonebridge.operators.vocabulary import vector_dim
from tonebridge.plans.workspace import materialize, materialize_repartitioned

PAIR_COLUMNS = ["src_word", "tgt_word"]


def fit_on_train_pairs(
    pairs: DataFrame, test_fraction: float, seed: int, ridge: float = 0.0
) -> tuple[AffineMap, DataFrame]:
    """Hold out a random test set and fit on the rest. Return the map and the pairs with a ``split`` column."""
    split_pairs = split_random(pairs, PAIR_COLUMNS, test_fraction, seed)
    train_pairs = split_pairs.filter(F.col("split") == "train")
    return (
        fit_affine(
            train_pairs,
            vector_dim(pairs, "src_vector"),
            vector_dim(pairs, "tgt_vector"),
            ridge,
        ),
        split_pairs,
    )


def project_vectors(vectors: DataFrame, mapping: AffineMap) -> DataFrame:
    """Project the ``vector`` column into the target space."""
    return vectors.withColumn("vector", mapping.project("vector"))


def compare_maps(pairs: DataFrame, maps: dict[str, AffineMap]) -> DataFrame:
    """Return ``map_name, n_pairs, mse`` for each map, computed in a single pass."""
    mse_columns = (
        F.avg(mapping.squared_error("src_vector", "tgt_vector"))
        for mapping in maps.values()
    )
    metrics = pairs.agg(
        F.count("*").alias("n_pairs"),
        *(mse.alias(name) for name, mse in zip(maps, mse_columns)),
    )
    return metrics.unpivot("n_pairs", list(maps), "map_name", "mse").select(
        "map_name", "n_pairs", "mse"
    )


def fit_diagonal_alignment(
    glossary: DataFrame, source: DataFrame, target: DataFrame
) -> DataFrame:
    """Fit one scale factor per dimension and return ``dim, n_used, weight``.

    ``weight`` is the mean ratio of target to source value over the glossary's word occurrences. Phrases are split
    into words, and each word uses its own first translation. Zero divisors are skipped.
    """
    word_counts = (
        glossary.select(F.explode(split_white_space("cn1")).alias("src_word"))
        .groupBy("src_word")
        .count()
    )
    pairs = embed_lexicon(
        word_counts.join(first_translations(glossary), "src_word"), source, target
    )
    components = pairs.select(
        "count", "tgt_vector", F.posexplode("src_vector").alias("dim", "divisor")
    )
    ratio = F.get("tgt_vector", "dim").cast("double") / F.col("divisor")
    mean_ratios = (
        components.filter(F.col("divisor") != 0)
        .groupBy("dim")
        .agg(
            F.sum("count").alias("n_used"),
            (F.sum(ratio * F.col("count")) / F.sum("count")).alias("weight"),
        )
    )
    dims = source.sparkSession.range(vector_dim(source), numPartitions=1).select(
        F.col("id").cast("int").alias("dim")
    )
    return dims.join(mean_ratios, "dim", "left").fillna({"n_used": 0})


class RefinementResult(NamedTuple):
    """The final map, its matches (``src_word, tgt_word, cosine, in_seed``), and the match count per iteration."""

    mapping: AffineMap
    matches: DataFrame
    match_counts: list[int]


def refine_alignment(
    lexicon: DataFrame, source: DataFrame, target: DataFrame, max_iterations: int = 3
) -> RefinementResult:
    """Iteratively refit on the seed lexicon plus the latest mutual neighbours, stopping early if matches converge."""
    if max_iterations < 1:
        raise ValueError("refinement needs at least one iteration")
    seed_pairs = materialize(lexicon.select(*PAIR_COLUMNS))
    source, target = (
        materialize_repartitioned(vectors, "word_id") for vectors in (source, target)
    )
    dims = vector_dim(source), vector_dim(target)
    train_pairs = seed_pairs
    prev_matches = None
    match_counts = []
    for _ in range(max_iterations):
        mapping = fit_affine(embed_lexicon(train_pairs, source, target), *dims)
        matches = materialize(mutual_neighbours(source, target, mapping))
        match_counts.append(matches.count())
        if (
            prev_matches is not None
            and match_counts[-1] == match_counts[-2]
            and matches.join(prev_matches, PAIR_COLUMNS, "left_anti").isEmpty()
        ):
            break
        train_pairs = seed_pairs.unionByName(matches.select(*PAIR_COLUMNS)).distinct()
        prev_matches = matches
    flagged_matches = matches.join(
        seed_pairs.withColumn("in_seed", F.lit(True)), PAIR_COLUMNS, "left"
    ).fillna({"in_seed": False})
    return RefinementResult(mapping, flagged_matches, match_counts)
