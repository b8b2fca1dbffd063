"""Evaluate Chinese word discovery on held-out dictionary words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import HAN
from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.operators.segmentation import Segmenter
from tonebridge.operators.word_discovery import (
    DiscoveryRules,
    discover_words,
    frequent_terms,
)
from tonebridge.sources.tables import write_table

# Allowed term lengths, in consecutive Han characters.
TERM_LENGTHS = range(2, 5)


def measure_discovery(
    zh_reviews: DataFrame,
    zh_dictionary: DataFrame,
    zh_vectors: DataFrame,
    output: str,
    rules: DiscoveryRules = DiscoveryRules(),
    one_in: int = 5,
    min_reviews: int = 10,
) -> JobResult:
    """Hold out one in every ``one_in`` dictionary terms, run word discovery, and report precision and recall.

    ``output/terms`` lists terms that appear in at least ``min_reviews`` reviews but not in the remaining dictionary,
    with columns word, n_reviews, withheld, has_vector and found. Precision is the fraction of discovered terms that
    were held out or have a vector. Recall is the fraction of held-out terms with a vector that were discovered.
    """
    valid_df = zh_dictionary.filter(F.isnotnull("word") & (F.col("freq") > 0))
    remaining_df = valid_df.filter(~_is_sampled(one_in))
    holdout_df = valid_df.filter(_is_sampled(one_in))
    texts_df = zh_reviews.select("content")
    segmenter = Segmenter(remaining_df)
    discovered_df = discover_words(
        segmenter.segment(texts_df, "content"), segmenter.words, rules
    )

    terms_df = frequent_terms(texts_df, "content", TERM_LENGTHS, min_reviews).join(
        remaining_df, "word", "left_anti"
    )
    flag_sources = {
        "withheld": holdout_df,
        "has_vector": zh_vectors,
        "found": discovered_df,
    }
    for flag, words_df in flag_sources.items():
        terms_df = terms_df.join(
            words_df.select("word").distinct().withColumn(flag, F.lit(True)),
            "word",
            "left",
        )
    terms_df = write_table(
        terms_df.withColumnRenamed("n_rows", "n_reviews").fillna(
            False, list(flag_sources)
        ),
        f"{output}/terms",
    )

    is_found = F.col("found")
    is_relevant = F.col("withheld") & F.col("has_vector")
    report_df = terms_df.agg(
        F.count("*").alias("n_terms"),
        F.count_if(is_found).alias("n_found"),
        F.count_if(is_relevant).alias("n_sought"),
        F.avg(
            F.when(is_found, F.col("withheld") | F.col("has_vector")).cast("int")
        ).alias("precision"),
        F.avg(F.when(is_relevant, is_found).cast("int")).alias("recall"),
    )
    return finish_job(output, terms_df, report_df.first().asDict())


def _is_sampled(one_in: int) -> Column:
    """Sample terms deterministically by the sum of their code points, which is independent of their usage."""
    code_point_sum = sum(
        F.ascii(F.substring("word", position, 1))
        for position in range(1, TERM_LENGTHS.stop)
    )
    return F.col("word").rlike(rf"^{HAN}{{{TERM_LENGTHS[0]},{TERM_LENGTHS[-1]}}}\z") & (
        code_point_sum % one_in == 0
    )
