"""Queries that evaluate past classifiers and training runs from their logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonebridge.functions.scores import predict_label, probability
from tonebridge.operators import loss_curves, metrics
from tonebridge.queries.dataset import Dataset

_LOGITS_SQL = "SELECT DISTINCT eval_id, model_tag, review_id, if(isnan(logit), NULL, logit) AS logit FROM eval_logits"

LABELLED_LOGITS_SQL = f"""
SELECT model_tag, logit, (overall > 3)::INTEGER AS label, (logit > 0)::INTEGER AS prediction
FROM ({_LOGITS_SQL}) JOIN en_reviews USING (review_id)
WHERE logit IS NOT NULL AND overall <> 3 AND NOT isnan(overall)
"""

_LOSSES_SQL = (
    "SELECT DISTINCT * REPLACE (if(isnan(loss), NULL, loss) AS loss) FROM batch_losses"
)


def _labelled_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return metrics.join_logits_to_labels(
        dataset["eval_logits"].distinct(), dataset["en_reviews"]
    )


def _confusion_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(
        _labelled_logits(spark, data_dir), ["model_tag"], weight="n"
    )


def classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged logit to a probability and to predictions using strict and inclusive thresholds."""
    logits_df = (
        Dataset(spark, data_dir)["eval_logits"].select("eval_id", "logit").distinct()
    )
    return logits_df.select(
        "eval_id",
        probability("logit").alias("probability"),
        predict_label("logit").alias("strict_prediction"),
        predict_label("logit", inclusive=True).alias("inclusive_prediction"),
    )


CLASSIFY_SQL = f"""
SELECT eval_id, 1 / (1 + exp(-logit)) AS probability,
       (logit > 0)::INTEGER AS strict_prediction, (logit >= 0)::INTEGER AS inclusive_prediction
FROM ({_LOGITS_SQL})
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and micro-F1 for each logged classifier."""
    metrics_df = metrics.with_accuracy(_confusion_by_model(spark, data_dir))
    return metrics_df.select(
        "model_tag", "n_entries", "n_correct", "accuracy", "micro_f1"
    )


ACCURACY_SQL = f"""
SELECT model_tag, count(*) AS n_entries, count(*) FILTER (label = prediction) AS n_correct,
       n_correct / n_entries AS accuracy, n_correct / n_entries AS micro_f1
FROM ({LABELLED_LOGITS_SQL}) GROUP BY model_tag
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, with support, for each logged classifier."""
    return metrics.classification_report(
        _confusion_by_model(spark, data_dir), ["model_tag"]
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH counts AS (
    SELECT model_tag, class, count(*) FILTER (label = class) AS support, count(*) FILTER (prediction = class) AS called,
           count(*) FILTER (label = class AND prediction = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_LOGITS_SQL})) GROUP BY model_tag, class
),
classes AS (
    SELECT *, hits / greatest(called, 1) AS p, hits / greatest(support, 1) AS r,
           CASE WHEN hits > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f
    FROM counts
)
SELECT model_tag, class::VARCHAR AS row_name, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL SELECT model_tag, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model_tag
UNION ALL
SELECT model_tag, 'weighted', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT
FROM classes GROUP BY model_tag
UNION ALL
SELECT model_tag, 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY model_tag
"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-entropy and perplexity for each logged classifier."""
    return metrics.log_loss(_labelled_logits(spark, data_dir), ["model_tag"])


LOG_LOSS_SQL = f"""
SELECT model_tag, count(*) AS n_entries, avg(CASE WHEN z > 40 THEN z ELSE ln(1 + exp(z)) END) AS mean_loss,
       exp(mean_loss) AS perplexity
FROM (SELECT model_tag, CASE WHEN label = 1 THEN -logit ELSE logit END AS z FROM ({LABELLED_LOGITS_SQL}))
GROUP BY model_tag
"""


def running_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean loss within each epoch for every logged batch."""
    return loss_curves.running_loss(Dataset(spark, data_dir)["batch_losses"])


RUNNING_LOSS_SQL = f"""
SELECT run_id, phase, epoch, step, avg(loss) OVER (PARTITION BY run_id, phase, epoch ORDER BY step) AS running_loss
FROM ({_LOSSES_SQL})
"""


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batch and row counts, loss and perplexity for each logged training and validation epoch."""
    return loss_curves.epoch_loss(Dataset(spark, data_dir)["batch_losses"])


EPOCH_LOSS_SQL = f"""
SELECT run_id, phase, epoch, count(*) AS n_batches, sum(batch_rows)::BIGINT AS n_rows, avg(loss) AS batch_mean_loss,
       weighted_avg(loss, batch_rows) AS row_mean_loss, exp(batch_mean_loss) AS perplexity
FROM ({_LOSSES_SQL}) WHERE loss IS NOT NULL GROUP BY run_id, phase, epoch
"""


def training_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate learning rate reduction on plateau and early stopping for each logged run."""
    return loss_curves.replay_schedule(Dataset(spark, data_dir)["batch_losses"])


TRAINING_SCHEDULE_SQL = f"""
WITH RECURSIVE epochs AS (
    SELECT run_id, epoch, row_mean_loss AS loss, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS n
    FROM ({EPOCH_LOSS_SQL}) WHERE phase = 'valid'
),
replay AS (
    SELECT *, 0.001::DOUBLE AS rate, loss AS mark, loss AS best, 0 AS waited FROM epochs WHERE n = 1
    UNION ALL
    SELECT e.*, CASE WHEN e.loss < mark - 1e-4 THEN rate ELSE greatest(rate * 0.1, 1e-8) END,
           CASE WHEN e.loss < mark - 1e-4 THEN e.loss ELSE mark END, least(best, e.loss),
           CASE WHEN e.loss < best THEN 0 ELSE waited + 1 END
    FROM replay r JOIN epochs e ON e.run_id = r.run_id AND e.n = r.n + 1 WHERE waited < 5
)
SELECT run_id, epoch, loss AS valid_loss, rate AS next_rate, waited = 0 AS new_best, waited = 5 AS stops FROM replay
"""
