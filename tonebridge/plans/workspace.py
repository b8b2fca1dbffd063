"""Checkpointing and intermediate table storage in the cluster's shared directory."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tonebridge.plans.sizing import disable_broadcast, spread

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonebridge-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/tonebridge/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint that survives executor loss.

    If ``free_shuffles`` is set, delete upstream shuffle files immediately instead of waiting for garbage collection.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    checkpointed_df = df.checkpoint()
    if free_shuffles:
        df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def materialize_repartitioned(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with at least one partition per core. Use this for data that is read repeatedly."""
    checkpointed_df = materialize(df)
    repartitioned_df = spread(checkpointed_df, key)
    return (
        checkpointed_df
        if repartitioned_df is checkpointed_df
        else materialize(repartitioned_df)
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined back on its potentially skewed grouping key.

    Spark only optimizes a skew join if both sides read directly from a shuffle, so the aggregate is checkpointed first.
    """
    return disable_broadcast(materialize(aggregated_df))


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            (
                spark.conf.unset(key)
                if previous_value is None
                else spark.conf.set(key, previous_value)
            )
