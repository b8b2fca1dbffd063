"""Publish models for live scoring of Chinese text. Running scorers load each new version automatically."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tonebridge.jobs.results import JobResult, finish_job
from tonebridge.models.affine import AffineMap
from tonebridge.models.classifier import Classifier, InvalidModelError
from tonebridge.operators.scoring import TRANSLATED_CHARACTERS, translated_vectors
from tonebridge.operators.translation import filter_single_characters
from tonebridge.operators.vocabulary import top_vocabulary
from tonebridge.plans.literals import dataframe_from_rows
from tonebridge.sources.model_store import restore_version, save_classifier
from tonebridge.streaming.live_scoring import LIVE_VOCABULARY_CAP


def publish_crosslingual(
    zh_vectors: DataFrame,
    en_vectors: DataFrame,
    mapping: AffineMap,
    bilstm: Classifier,
    output: str,
) -> JobResult:
    """Adapt the English classifier to Chinese characters and publish it as the current model at ``output``.

    Each character is saved with the vector of its nearest English word, so scoring needs no nearest-neighbour search.
    """
    chars_df = filter_single_characters(zh_vectors)
    vectors_df = translated_vectors(bilstm, mapping, chars_df, en_vectors).join(
        chars_df.drop("vector"), "word"
    )
    model = replace(
        bilstm,
        vectors=vectors_df,
        cap=None,
        tokenizer=TRANSLATED_CHARACTERS,
        added_tokens=(),
    )
    return _finish_release(
        vectors_df.sparkSession, output, save_classifier(model, output)
    )


def publish_chinese(
    stacked: Classifier,
    zh_dictionary: DataFrame | None,
    output: str,
    cap: int = LIVE_VOCABULARY_CAP,
) -> JobResult:
    """Publish the Chinese-only classifier, limited to word IDs below ``cap``, as the current model at ``output``.

    The model is saved with ``zh_dictionary`` if provided, otherwise with its training dictionary.
    """
    dictionary_df = stacked.dictionary if zh_dictionary is None else zh_dictionary
    cap = min(cap, stacked.cap)
    if dictionary_df is None:
        raise InvalidModelError(
            "the model was saved without a dictionary, so one has to be given"
        )
    model = replace(
        stacked,
        vectors=top_vocabulary(stacked.vectors, cap),
        cap=cap,
        dictionary=dictionary_df,
    )
    return _finish_release(
        dictionary_df.sparkSession, output, save_classifier(model, output)
    )


def restore_model(spark: SparkSession, output: str, version: int) -> JobResult:
    """Roll back the model at ``output`` to an earlier version."""
    restore_version(spark, output, version)
    return _finish_release(spark, output, version)


def _finish_release(spark: SparkSession, output: str, version: int) -> JobResult:
    return finish_job(
        output,
        dataframe_from_rows(spark, [(version,)], "version int"),
        {"version": version},
    )
