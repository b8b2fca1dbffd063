"""Job result type and reporting helpers."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonebridge.sources.files import read_json, write_json
from tonebridge.sources.tables import write_table

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


class JobResult(NamedTuple):
    """A job's main output table and reported metrics."""

    rows: DataFrame
    report: dict


def finish_job(output: str, df: DataFrame, report: dict) -> JobResult:
    """Log the report and save it in ``output``. It is written last, so it also serves as the completion marker."""
    write_json(df.sparkSession, f"{output}/{REPORT_FILE}", report)
    log.info("finished %s: %s", output, json.dumps(report))
    return JobResult(df, report)


def write_scores(df: DataFrame, output: str, *extra_columns: str) -> JobResult:
    """Finish a scoring job by writing scores to ``output/scores`` and reporting the scored and positive counts."""
    scores_df = write_table(
        df.select("review_id", "probability", "prediction", *extra_columns),
        f"{output}/scores",
    )
    counts_df = scores_df.agg(
        F.count("prediction").alias("n_scored"),
        F.count_if(scores_df.prediction == 1).alias("n_positive"),
    )
    return finish_job(output, scores_df, counts_df.first().asDict())


def load_report(spark: SparkSession, output: str) -> dict | None:
    """Load the job report from ``output``, or return None if the job has not finished."""
    return read_json(spark, f"{output}/{REPORT_FILE}")


def summary_to_dict(summary_df: DataFrame) -> dict:
    """Collect a small summary DataFrame into a nested dict for a report, keyed by its first column."""
    key_column, *metric_columns = summary_df.columns
    return {
        str(row[key_column]): {name: row[name] for name in metric_columns}
        for row in sorted(summary_df.collect())
    }
