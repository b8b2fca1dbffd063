"""Shuffle array elements to numbered receivers, keeping the row count low for any number of receivers.

A shuffle has per-row overhead, so a sender packs all elements for one receiver into one row of arrays. With millions of
receivers, that would still be nearly one row per element, so a sender instead targets a bounded number of receiver
ranges. One pseudorandomly chosen receiver in each range acts as a relay and forwards the elements within that range.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonebridge.plans.arrays import to_contiguous, sorted_distinct, to_lists

MAX_FAN_OUT = 8_192

# The receiver id of each element, followed by the data columns.
Payload = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes one or more payloads, each defined by its column names and types, using the ``receiver`` column."""

    receivers: int
    loads: tuple[dict[str, str], ...]

    @property
    def schema(self) -> str:
        """The message schema as a DDL string."""
        fields = [
            f"{name} array<{dtype}>"
            for payload in self.loads
            for name, dtype in payload.items()
        ]
        return ", ".join(
            [
                "receiver int",
                *fields,
                *(f"{name} array<int>" for name in self._addresses()),
            ]
        )

    def pack(self, *payloads: Payload) -> pa.Table:
        """Pack all payloads into at most ``MAX_FAN_OUT`` messages. Call this inside the sending task."""
        return self._pack(payloads, self._range_sizes()[0])

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Route packed messages through any required relay hops until ``receiver`` is the final destination."""

        def relay(df: DataFrame, size: int) -> DataFrame:
            def repack(table: pa.Table) -> pa.Table:
                return self._pack(
                    [
                        unpack_messages(table, dest_col, *payload)
                        for dest_col, payload in zip(self._addresses(), self.loads)
                    ],
                    size,
                )

            return df.groupBy("receiver").applyInArrow(repack, self.schema)

        for size in self._range_sizes()[1:]:
            messages = relay(messages, size)
        return messages.drop(*self._addresses())

    def _addresses(self) -> list[str]:
        """Return the names of the columns holding each element's final receiver, or none if no relay is needed."""
        return (
            [f"to_{index}" for index in range(len(self.loads))]
            if self.receivers > MAX_FAN_OUT
            else []
        )

    def _range_sizes(self) -> list[int]:
        hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= self.receivers)
        fan_out = min(math.ceil(self.receivers ** (1 / hops)), MAX_FAN_OUT)
        return [fan_out**remaining_hops for remaining_hops in reversed(range(hops))]

    def _pack(
        self, payloads: list[Payload] | tuple[Payload, ...], size: int
    ) -> pa.Table:
        range_dtype = np.min_scalar_type(self.receivers // size)
        ranges = [(dest_ids // size).astype(range_dtype) for dest_ids, *_ in payloads]
        target_ranges = sorted_distinct(np.concatenate(ranges))
        # The sum is independent of input order, so a retried task picks the same relays.
        relay_offset = (
            zlib.crc32(sum(dest_ids.sum(dtype=np.int64) for dest_ids, *_ in payloads))
            % size
        )
        message = {"receiver": target_ranges.astype(np.int32) * size + relay_offset}
        destinations = []
        for (dest_ids, *columns), names, range_ids in zip(payloads, self.loads, ranges):
            order = np.argsort(range_ids, kind="stable")
            lengths = np.diff(
                np.searchsorted(range_ids[order], target_ranges), append=len(range_ids)
            )
            message |= {
                name: to_lists(values[order], lengths)
                for name, values in zip(names, columns)
            }
            destinations.append(
                to_lists(
                    dest_ids[order if size > 1 else []].astype(np.int32),
                    lengths * (size > 1),
                )
            )
        return pa.table(message | dict(zip(self._addresses(), destinations)))


def unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named array column across all messages into one NumPy array."""
    return [
        to_contiguous(messages[name]).flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]
