"""Deduplicate redelivered rows in a stream, however late the duplicates arrive.

Ids are mostly sequential, so seen ids are tracked in bitmaps. The id space is split into ranges (``_stretch``), and
each range is distributed round-robin across shards (``_lane``). Each shard is one state row: a compressed bitmap of
about 4,000 ids. Sharding spreads consecutive ids over many tasks, whereas plain ranges would send them all to one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructField, TimestampType

DEDUP_STATE_CONF_KEY = "spark.tonebridge.redeliveryState"
DEDUP_HORIZON_CONF_KEY = "spark.tonebridge.redeliveryHorizon"
ID_RANGE_BITS = 18
# A prime, so that ids incrementing by ten or by a power of two still use every shard.
SHARDS_PER_RANGE = 61
IDS_PER_SHARD = (1 << ID_RANGE_BITS) // SHARDS_PER_RANGE + 1


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the non-null integer column ``key``. Rows are never dropped for arriving late.

    By default, all keys are tracked in bitmaps. Sparse keys such as hashes do not share bitmaps, so for those set
    ``DEDUP_STATE_CONF_KEY`` to ``keys``, which keeps one state row per key. If duplicates are known to arrive within,
    say, ``7 days`` of the first delivery, set ``DEDUP_HORIZON_CONF_KEY`` to retain per-key state only that long.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    # Stateful operators have no map-side combine, so all duplicates of a hot key would otherwise reach one task.
    prededuped_df = stream_df.mapInArrow(deduplicate_within_batches, stream_df.schema)
    conf = stream_df.sparkSession.conf
    if horizon := conf.get(DEDUP_HORIZON_CONF_KEY, None):
        watermarked_df = prededuped_df.withColumn(
            "_arrived", F.current_timestamp()
        ).withWatermark("_arrived", horizon)
        return watermarked_df.dropDuplicatesWithinWatermark([key]).drop("_arrived")
    state_mode = conf.get(DEDUP_STATE_CONF_KEY, "bitmaps")
    if state_mode not in ("bitmaps", "keys"):
        raise ValueError(
            f"{DEDUP_STATE_CONF_KEY} must be bitmaps or keys, not {state_mode}"
        )
    return (
        _deduplicate_with_bitmaps(prededuped_df, key)
        if state_mode == "bitmaps"
        else prededuped_df.dropDuplicates([key])
    )


def _deduplicate_with_bitmaps(stream_df: DataFrame, key: str) -> DataFrame:
    # Pass values as strings, since pandas loses precision on long columns containing nulls and treats NaN as null.
    string_columns = [_cast_to_string(field) for field in stream_df.schema]
    offset = F.pmod(F.col(key), 1 << ID_RANGE_BITS)
    index_columns = {
        "_stretch": F.shiftright(key, ID_RANGE_BITS),
        "_lane": offset % SHARDS_PER_RANGE,
        "_bit": F.floor(offset / SHARDS_PER_RANGE),
    }
    sharded_df = stream_df.select(
        *(column.alias(name) for name, column in index_columns.items()), *string_columns
    )
    deduped_df = sharded_df.groupBy("_stretch", "_lane").applyInPandasWithState(
        _filter_unseen_rows,
        sharded_df.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduped_df.select(*map(_cast_from_string, stream_df.schema))


def _filter_unseen_rows(
    _lane: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(IDS_PER_SHARD, bool)
    if state.exists:
        seen[:] = np.unpackbits(
            np.frombuffer(zlib.decompress(state.get[0]), np.uint8), count=IDS_PER_SHARD
        )
    for pdf in frames:
        bit_positions, first_indices = np.unique(
            pdf["_bit"].to_numpy(np.int64), return_index=True
        )
        unseen_indices = first_indices[~seen[bit_positions]]
        seen[bit_positions] = True
        yield pdf.iloc[unseen_indices]
    state.update((zlib.compress(np.packbits(seen)),))


def _cast_to_string(field: StructField) -> Column:
    value = (
        F.unix_micros(field.name)
        if isinstance(field.dataType, TimestampType)
        else F.col(field.name)
    )
    return value.cast("string").alias(field.name)


def _cast_from_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        return F.timestamp_micros(F.col(field.name).cast("long")).alias(field.name)
    return F.col(field.name).cast(field.dataType)
