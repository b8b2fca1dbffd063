"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.llm.words import release_memory


@dataclass(frozen=True)
class SampleLimits:
    """Labelled rows are sampled in a seeded random order until the ``rows`` or ``text_bytes`` limit is reached."""

    rows: int
    text_bytes: int
    seed: int = 17


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return ``doc_id, text, label`` for a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id, label``).

    Texts are never truncated, and null text is treated as empty. Rows with a null id or any other label are dropped,
    and duplicates count once. Sampling runs on ids and lengths, so no text outside the sample is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("version")
    )
    sort_keys = [F.xxhash64(F.lit(limits.seed), "doc_id"), "doc_id", "version", "label"]
    sampled_keys = (
        texts.select("doc_id", "version", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes") <= limits.text_bytes)
        .join(
            labels.filter(F.col("label").isin(0, 1)).select(
                "doc_id", F.col("label").cast("int")
            ),
            "doc_id",
        )
        .distinct()
        .orderBy(*sort_keys)
        .limit(limits.rows)
        .withColumn("so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(F.col("so_far") <= limits.text_bytes)
    )
    # Safe to broadcast: at most ``limits.rows`` rows were sampled.
    sample = texts.join(
        F.broadcast(sampled_keys.select("doc_id", "version", "label")),
        ["doc_id", "version"],
    )
    return sample.select("doc_id", "text", "label").distinct()


def fit_on_executor(
    sample: DataFrame,
    fit: Callable[[pa.ChunkedArray, np.ndarray], pa.Table],
    schema: str,
) -> pa.Table:
    """Train a sequential learner on one executor over the deterministically sorted sample, and return the model."""

    def fit_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        if not batches:
            return []
        table = pa.Table.from_batches(batches)
        return fit(table["text"], table["label"].to_numpy()).to_batches()

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from fit_batches(list(batches))
        release_memory()

    return (
        sample.coalesce(1)
        .sortWithinPartitions("doc_id", "label", "text")
        .mapInArrow(fit_partition, schema)
        .toArrow()
    )


def shuffled_epoch_indices(
    num_examples: int, min_steps: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the example index for each step, using full reshuffled epochs that cover at least ``min_steps`` steps."""
    return np.concatenate(
        [rng.permutation(num_examples) for _ in range(-(-min_steps // num_examples))]
    )
