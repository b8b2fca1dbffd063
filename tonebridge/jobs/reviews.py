"""Convert star-rated English reviews into a labelled corpus, written as CSV to ``output/corpus``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.operators.corpus import label_by_rating
from tonebridge.operators.sampling import balance_classes
from tonebridge.sources.reviews import write_corpus

DEFAULT_CLASS_SIZE = 350_000
DEFAULT_SEED = 17


def prepare_reviews(en_reviews: DataFrame, output: str) -> JobResult:
    """Write all reviews that have text and a positive or negative rating."""
    corpus_df, written_counts = _write_with_counts(label_by_rating(en_reviews), output)
    return finish_job(output, corpus_df, {"written": written_counts})


def prepare_balanced_reviews(
    en_reviews: DataFrame,
    output: str,
    class_size: int = DEFAULT_CLASS_SIZE,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Write a balanced random sample of positive and negative reviews, with at most ``class_size`` per class."""
    labelled_df = label_by_rating(en_reviews)
    eligible_counts = labelled_df.agg(*_label_counts()).first().asDict()
    corpus_df, written_counts = _write_with_counts(
        balance_classes(labelled_df, ["review_id"], class_size, seed), output
    )
    return finish_job(
        output, corpus_df, {"eligible": eligible_counts, "written": written_counts}
    )


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(("negative", "positive"))
    ]


def _write_with_counts(labelled_df: DataFrame, output: str) -> tuple[DataFrame, dict]:
    observation = Observation()
    observed_df = labelled_df.select("review_id", "label", "review_text").observe(
        observation, *_label_counts()
    )
    corpus_df = write_corpus(observed_df, f"{output}/corpus")
    return corpus_df, observation.get
