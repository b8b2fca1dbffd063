"""Evaluation metrics for binary classifiers. All are derived from sums, so they can be aggregated across batches."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.labels import label_polarity, nan_to_null
from tonebridge.functions.scores import cross_entropy, predict_label, probability

# Maps each cell of the confusion matrix to its (label, prediction).
CONFUSION_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (0, 1),
    "true_neg": (0, 0),
    "false_neg": (1, 0),
}


def with_decisions(df: DataFrame, inclusive: bool = False) -> DataFrame:
    """Add ``probability`` and a binary ``prediction``, both derived from ``logit``."""
    return df.withColumns(
        {
            "probability": probability("logit"),
            "prediction": predict_label("logit", inclusive),
        }
    )


def join_logits_to_labels(log_entries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join deduplicated log entries to review polarity labels, returning model_tag, label, prediction, n and loss.

    Entries are pre-aggregated per review, with the loss for both possible labels, so a review logged millions of
    times contributes at most two rows per model to the join. ``loss`` is the sum over the ``n`` entries.
    """
    aggregated_df = (
        log_entries.filter(nan_to_null("logit").isNotNull())
        .groupBy("review_id", "model_tag", predict_label("logit").alias("prediction"))
        .agg(
            F.count("*").alias("n"),
            *(
                F.sum(cross_entropy("logit", F.lit(y))).alias(f"loss_{y}")
                for y in (0, 1)
            ),
        )
    )
    labels = reviews.select(
        "review_id", label_polarity("overall").alias("label")
    ).filter(F.isnotnull("label"))
    loss = F.when(F.col("label") == 1, F.col("loss_1")).otherwise(F.col("loss_0"))
    return aggregated_df.join(labels, "review_id").select(
        "model_tag", "label", "prediction", "n", loss.alias("loss")
    )


def confusion_cells(weight: str | None = None) -> list[Column]:
    """Build the four confusion matrix aggregates of ``label`` and ``prediction``, weighted by ``weight`` if given."""
    row_weight = F.lit(1) if weight is None else F.col(weight)
    return [
        F.sum(
            F.when(
                (F.col("label") == label) & (F.col("prediction") == prediction),
                row_weight,
            ).otherwise(0)
        ).alias(cell)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]


def confusion_matrix(
    df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix of each group as a single row."""
    return df.groupBy(*group_cols).agg(*confusion_cells(weight))


def with_accuracy(matrices: DataFrame) -> DataFrame:
    """Add n_entries, n_correct, accuracy and micro_f1, which equals accuracy for single-label classification."""
    total = sum(F.col(cell) for cell in CONFUSION_CELLS)
    n_correct = F.col("true_pos") + F.col("true_neg")
    accuracy = F.try_divide(n_correct, total)
    return matrices.withColumns(
        {
            "n_entries": total,
            "n_correct": n_correct,
            "accuracy": accuracy,
            "micro_f1": accuracy,
        }
    )


def classification_report(
    matrices: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return five rows per confusion matrix: each class, macro and weighted averages, and accuracy. 0 / 0 yields 0."""

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    def compute_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
        f1 = safe_divide(2 * tp, 2 * tp + fp + fn)
        return [safe_divide(tp, tp + fp), safe_divide(tp, tp + fn), f1]

    def build_row(name: str, metrics: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(column)
            for metric, column in zip(metrics, ("precision", "recall", "f1"))
        )
        return F.struct(
            F.lit(name).alias("row_name"), *metric_cols, support.alias("support")
        )

    true_pos, false_pos, true_neg, false_neg = map(F.col, CONFUSION_CELLS)
    negative = compute_metrics(true_neg, false_neg, false_pos)
    positive = compute_metrics(true_pos, false_pos, false_neg)
    n_negative = true_neg + false_pos
    n_positive = true_pos + false_neg
    total = n_negative + n_positive
    report_rows = F.array(
        build_row("0", negative, n_negative),
        build_row("1", positive, n_positive),
        build_row("macro", [(a + b) / 2 for a, b in zip(negative, positive)], total),
        build_row(
            "weighted",
            [
                safe_divide(a * n_negative + b * n_positive, total)
                for a, b in zip(negative, positive)
            ],
            total,
        ),
        build_row("accuracy", [safe_divide(true_pos + true_neg, total)] * 3, total),
    )
    return matrices.select(*group_cols, F.inline(report_rows))


def log_loss(aggregated_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute n_entries, mean_loss and perplexity from rows whose ``loss`` is the sum over ``n`` entries."""
    totals = aggregated_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n_entries"), (F.sum("loss") / F.sum("n")).alias("mean_loss")
    )
    return totals.withColumn("perplexity", F.exp("mean_loss"))


def sentiment_summary(
    scores: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Compute review counts, mean probability and accuracy for each group of labelled scores."""
    is_correct = F.col("prediction") == F.col("label")
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("n_reviews"),
        F.count("prediction").alias("n_scored"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.count_if(is_correct).alias("n_correct"),
        F.avg("probability").alias("mean_probability"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def filter_misclassified(scores: DataFrame) -> DataFrame:
    """Return the scored rows whose prediction differs from their label."""
    return scores.filter(F.col("prediction") != F.col("label"))


def agreement_counts(df: DataFrame, decision_cols: Sequence[str]) -> DataFrame:
    """Count ``n_reviews`` for every combination of the binary ``decision_cols``, including those with no rows."""

    def count_combination(combination: tuple[int, ...]) -> Column:
        values = [
            F.lit(value).alias(name) for name, value in zip(decision_cols, combination)
        ]
        return F.struct(
            *values,
            F.count_if(F.struct(*decision_cols) == F.struct(*values)).alias(
                "n_reviews"
            ),
        )

    counts = F.array(
        *map(count_combination, product((0, 1), repeat=len(decision_cols)))
    )
    return df.agg(counts.alias("cells")).select(F.inline("cells"))
