"""Checksums for detecting whether saved results still match their input data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_checksum(df: DataFrame) -> str:
    """Compute a checksum over all rows, including duplicates, that is independent of row order and partitioning."""
    # Spark's hash skips nulls, so include null flags to distinguish which columns were null.
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    n_rows, hash_sum = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20)"))).first()
    return f"{n_rows}:{hash_sum}"
