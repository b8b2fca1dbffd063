"""Tests for stream deduplication with state that is much smaller than the input."""

from __future__ import annotations

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, collect_rows
from tonebridge.streaming import redeliveries, runtime

SCHEMA = pa.schema(
    {
        "id": "int64",
        "big": "int64",
        "x": "float64",
        "at": pa.timestamp("us", "UTC"),
        "s": "string",
    }
)


@pytest.fixture
def deliver(spark, tmp_path, setting):
    """Provide a function that writes rows to a new source file and restarts the stream.

    It returns the emitted rows, each with its partition ID, and the number of state rows.
    """
    setting("spark.sql.shuffle.partitions", "4")
    (source_dir := tmp_path / "source").mkdir()

    def ingest_rows(rows):
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
        )
        emitted_rows = []
        pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
        stream_df = spark.readStream.schema(
            "id long, big long, x double, at timestamp, s string"
        ).parquet(str(source_dir))

        def collect_batch(batch_df, _):
            emitted_rows.extend(
                collect_rows(batch_df.select("*", F.spark_partition_id()))
            )

        query = runtime.start(
            redeliveries.deduplicate_stream(stream_df, "id"),
            collect_batch,
            f"{tmp_path}/checkpoint",
        )
        query.awaitTermination()
        return emitted_rows, query.lastProgress.stateOperators[0].numRowsTotal

    return ingest_rows


def test_sequential_ids_share_state_rows_and_span_all_partitions(deliver):
    first_rows, _ = deliver([(n,) for n in range(0, 90_000, 2)] + [(4,)] * 30_000)
    second_rows, n_state_rows = deliver([(n,) for n in range(0, 90_000, 3)])
    assert sorted(row[0] for row in first_rows + second_rows) == [
        n for n in range(90_000) if n % 2 == 0 or n % 3 == 0
    ]
    assert (
        n_state_rows == redeliveries.SHARDS_PER_RANGE
        and len({row[-1] for row in second_rows}) == 4
    )


@pytest.mark.parametrize("state", ["bitmaps", "keys"])
def test_boundary_ids_do_not_collide_and_values_are_preserved(deliver, setting, state):
    setting(redeliveries.DEDUP_STATE_CONF_KEY, state)
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    dst_overlap_ts = datetime(2024, 10, 27, 0, 30, 0, 123_457, UTC)
    values = [
        (2**63 - 1, float("nan"), dst_overlap_ts, ""),
        (None,) * 4,
        (-1, 0.1 + 0.2, dst_overlap_ts, "好\0"),
    ]
    ids = [
        -(2**63),
        -(2**18),
        -61,
        -1,
        0,
        1,
        61,
        2**18 - 1,
        2**18,
        2**53 + 1,
        2**63 - 1,
    ]
    rows = [(key, *values[n % 3]) for n, key in enumerate(ids)]
    emitted_rows = deliver(rows[::2] * 2)[0] + deliver(rows)[0]
    assert_same_rows([row[:-1] for row in emitted_rows], rows, tolerance=0)
