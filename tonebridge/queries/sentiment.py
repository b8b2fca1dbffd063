"""Queries that score reviews with the stored classifiers and analyse the predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.functions.sequences import pad_fixed
from tonebridge.jobs.crosslingual import score_crosslingual, transfer_scores
from tonebridge.operators import metrics
from tonebridge.operators.corpus import label_by_source
from tonebridge.operators.encoding import decode_ids, encode_capped
from tonebridge.operators.lexicon import first_translations
from tonebridge.operators.sampling import sample_n
from tonebridge.operators.scoring import ChineseScorer, EnglishScorer, TransferScorer
from tonebridge.operators.translation import join_translation_vectors
from tonebridge.plans.workspace import materialize
from tonebridge.queries.corpora import SPOT_CHECK_SEED, SPOT_CHECK_SIZE
from tonebridge.queries.dataset import Dataset


def _transfer_inputs(dataset: Dataset) -> tuple:
    en_vectors_df = dataset["en_vectors"]
    return (
        dataset["zh_vectors"],
        en_vectors_df,
        dataset.weights.map(),
        dataset.weights.bilstm(en_vectors_df),
    )


def _by_characters(dataset: Dataset) -> DataFrame:
    return transfer_scores(dataset.spread("zh_reviews"), *_transfer_inputs(dataset))


def _build_chinese_scorer(dataset: Dataset) -> ChineseScorer:
    return ChineseScorer(
        dataset.weights.stacked(dataset["zh_vectors"]), dataset.segmenter
    )


def score_bilstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each English review with the stored BiLSTM."""
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.spread("en_reviews").select("review_id", "review_text")
    scored_df = EnglishScorer(dataset.weights.bilstm(dataset["en_vectors"])).score(
        reviews_df, "review_text"
    )
    return scored_df.select("review_id", "probability", "prediction")


def score_stacked_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sentiment of each Chinese review with the stored monolingual classifier."""
    dataset = Dataset(spark, data_dir)
    scored_df = _build_chinese_scorer(dataset).score(
        dataset.spread("zh_reviews").select("review_id", "content"), "content"
    )
    return scored_df.select("review_id", "probability", "prediction")


def crosslingual_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the Chinese reviews with the English classifier, mapping each character to its nearest English word."""
    dataset = Dataset(spark, data_dir)
    return score_crosslingual(
        dataset.spread("zh_reviews"),
        *_transfer_inputs(dataset),
        dataset.output("crosslingual"),
    ).rows


def crosslingual_sentiment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the Chinese reviews as in ``crosslingual_sentiment``, but translate words instead of characters."""
    dataset = Dataset(spark, data_dir)
    reviews_df = dataset.spread("zh_reviews")
    output_dir = dataset.output("crosslingual-words")
    return score_crosslingual(
        reviews_df, *_transfer_inputs(dataset), output_dir, dataset["zh_dictionary"]
    ).rows


def lexicon_transfer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the Chinese reviews with the English classifier via glossary lookup, as a baseline for the learned map."""
    dataset = Dataset(spark, data_dir)
    translation_vectors_df = join_translation_vectors(
        first_translations(dataset["glossary"]), dataset["en_vectors"]
    ).filter(F.isnotnull("vector"))
    scorer = TransferScorer(
        dataset.weights.bilstm(dataset["en_vectors"]), translation_vectors_df
    )
    scored_df = scorer.score(dataset.chinese_words(), F.col("tokens"))
    return scored_df.select("review_id", "n_embedded", "probability", "prediction")


def crosslingual_sample_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cross-lingual micro-F1 by scoring only a random sample of 100 reviews."""
    dataset = Dataset(spark, data_dir)
    sample_df = sample_n(
        dataset["zh_reviews"].filter(F.isnotnull("content")),
        ["review_id"],
        SPOT_CHECK_SIZE,
        SPOT_CHECK_SEED,
    )
    scored_df = materialize(
        transfer_scores(sample_df, *_transfer_inputs(dataset)).select(
            "review_id", "label", "prediction"
        )
    )
    micro_f1 = (
        metrics.with_accuracy(metrics.confusion_matrix(scored_df)).first().micro_f1
    )
    return scored_df.withColumn("micro_f1", F.lit(micro_f1).cast("double"))


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-lingual sentiment by product, including its accuracy against the star ratings."""
    dataset = Dataset(spark, data_dir)
    scored_df = transfer_scores(
        dataset.spread("zh_reviews").filter(F.isnotnull("product_id")),
        *_transfer_inputs(dataset),
    )
    return metrics.sentiment_summary(scored_df, ["product_id"]).drop("n_correct")


def accuracy_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-lingual accuracy by the fraction of a review's characters that have a vector, in 10% buckets."""
    scored_df = _by_characters(Dataset(spark, data_dir)).filter(F.isnotnull("n_tokens"))
    coverage_bucket = F.floor(
        F.col("n_embedded") * 10.0 / F.greatest("n_tokens", F.lit(1))
    ).cast("int")
    summary_df = metrics.sentiment_summary(
        scored_df, [coverage_bucket.alias("coverage_tenths")]
    )
    return summary_df.select("coverage_tenths", "n_reviews", "n_correct", "accuracy")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews for each combination of label, cross-lingual prediction and monolingual prediction."""
    dataset = Dataset(spark, data_dir)
    crosslingual_df = _by_characters(dataset).select(
        "content", "label", F.col("prediction").alias("crosslingual")
    )
    # Checkpoint between the classifiers; in one task, both would hold their Python workers and tables in memory at once.
    predictions_df = (
        _build_chinese_scorer(dataset)
        .score(materialize(crosslingual_df), "content")
        .withColumnRenamed("prediction", "native")
    )
    return metrics.agreement_counts(predictions_df, ["label", "crosslingual", "native"])


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Chinese reviews whose monolingual prediction differs from the source-file label, with decoded model input."""
    dataset = Dataset(spark, data_dir)
    model = dataset.weights.stacked(dataset["zh_vectors"])
    labelled_df = label_by_source(
        dataset.spread("zh_reviews").filter(F.isnotnull("content"))
    )
    scored_df = ChineseScorer(model, dataset.segmenter).score(labelled_df, "content")
    misclassified_df = metrics.filter_misclassified(scored_df).select(
        "review_id", "label", "prediction", "probability", "tokens"
    )
    encoded_df = encode_capped(misclassified_df, model.vectors, model.cap)
    return decode_ids(
        encoded_df.withColumn("ids", pad_fixed("ids", model.length)), model.vectors
    )
