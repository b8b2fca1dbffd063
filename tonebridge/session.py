"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression makes plans markedly slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tonebridge", conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (conf or {}))
        .getOrCreate()
    )
