"""Incrementally update each classifier's confusion matrix from a stream of logged logits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonebridge.operators.metrics import (
    CONFUSION_CELLS,
    confusion_matrix,
    join_logits_to_labels,
    with_accuracy,
)
from tonebridge.plans.lookup import semi_join_keys
from tonebridge.sources.snapshots import SnapshotTable
from tonebridge.streaming.redeliveries import deduplicate_stream
from tonebridge.streaming.runtime import start, make_upsert_handler

EVALUATION_SCHEMA = "model_tag string, true_pos bigint, false_pos bigint, true_neg bigint, false_neg bigint, accuracy double"


def start_evaluation(
    eval_logits: DataFrame,
    en_reviews: DataFrame,
    output: str,
    checkpoint: str,
    follow: bool = False,
) -> StreamingQuery:
    """Evaluate the stream of logits against the static reviews table and upsert the metrics for each model."""

    def merge_metrics(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        matched_reviews_df = semi_join_keys(
            en_reviews, batch_df.select("review_id"), "review_id"
        )
        batch_counts_df = confusion_matrix(
            join_logits_to_labels(batch_df, matched_reviews_df),
            ["model_tag"],
            weight="n",
        )
        combined_df = stored_df.drop("accuracy").unionByName(batch_counts_df)
        totals_df = combined_df.groupBy("model_tag").agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
        )
        return with_accuracy(totals_df).select(stored_df.columns)

    table = SnapshotTable(eval_logits.sparkSession, output, EVALUATION_SCHEMA)
    return start(
        deduplicate_stream(eval_logits, "eval_id"),
        make_upsert_handler(table, merge_metrics),
        checkpoint,
        follow,
    )


def read_evaluation(spark: SparkSession, output: str) -> DataFrame:
    """Read the evaluation metrics as of the last committed batch."""
    return SnapshotTable(spark, output, EVALUATION_SCHEMA).read()
