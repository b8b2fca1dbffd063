"""Bloom filter that discards substrings missing from a table before they are materialized or shuffled.

The filter uses a few bytes per key, capped at the broadcast limit. It has no false negatives but some false positives,
so it must be followed by an exact join or count. A saturated filter affects only performance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.plans.arrays import concat_ranges, to_lists
from tonebridge.plans.sizing import broadcast_limit

# Each key sets bits in a single 64-bit slot. These values give a false positive rate of about 1 in 500.
BITS_PER_KEY, KEYS_PER_SLOT = 5, 3
MIN_SLOTS = 1_024
# Includes the slot index, which is collected to the driver along with the slot.
SLOT_BYTES = 16

_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9


class StringBuffer:
    """Strings concatenated as UTF-8 ``data``, with their byte offsets in ``bounds``. Nulls are treated as empty."""

    def __init__(self, strings: pa.Array) -> None:
        strings = strings.fill_null("").cast(pa.string())
        self.data = np.frombuffer(
            pc.binary_join(to_lists(strings, [len(strings)]), "")[0].as_buffer(),
            np.uint8,
        )
        self.bounds = np.concatenate(
            [[0], np.cumsum(pc.binary_length(strings).to_numpy(), dtype=np.int64)]
        )

    def take(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Extract the substrings between the given byte offsets."""
        offsets = np.concatenate([[0], np.cumsum(stops - starts)])
        data = self.data[concat_ranges(starts, stops - starts)]
        substrings = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return substrings.cast(pa.string())

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute a position-independent polynomial hash of each substring between the given byte offsets."""
        sums, inverse_powers = self._prefix_sums
        hashes = (sums[stops] - sums[starts]) * inverse_powers[starts]
        hashes = (hashes ^ hashes >> 32) * _MIXER
        return hashes ^ hashes >> 32

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumprod(np.broadcast_to(np.uint64(_BASE), len(self.data)), out=sums[1:])
        sums[1:] *= self.data
        return np.cumsum(sums, out=sums), np.cumprod(
            np.broadcast_to(np.uint64(pow(_BASE, -1, 1 << 64)), len(sums))
        )


class KeyFilter:
    """A Bloom filter over the single string column of ``keys``, broadcast for use inside tasks."""

    def __init__(self, keys: DataFrame) -> None:
        spark = keys.sparkSession
        n_slots = max(
            MIN_SLOTS,
            min(keys.count() // KEYS_PER_SLOT, broadcast_limit(spark) // SLOT_BYTES),
        )

        def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                buffer = StringBuffer(batch[0])
                yield pa.record_batch(
                    [
                        *_slots_and_masks(
                            buffer.hashes(buffer.bounds[:-1], buffer.bounds[1:]),
                            n_slots,
                        )
                    ],
                    ["slot", "bits"],
                )

        key_masks = keys.mapInArrow(hash_keys, "slot bigint, bits bigint")
        slot_masks = (
            key_masks.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        slots = np.zeros(n_slots, np.int64)
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        self._slots = spark.sparkContext.broadcast(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test hashes from ``StringBuffer.hashes`` for membership. False means the string is definitely not a key."""
        slot_indices, masks = _slots_and_masks(hashes, len(self._slots.value))
        return self._slots.value[slot_indices] & masks == masks


def _slots_and_masks(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Derive a slot index from the upper half of each hash and a bitmask from the lower half."""
    masks = np.zeros_like(hashes)
    for n in range(BITS_PER_KEY):
        masks |= 1 << (hashes >> 6 * n & 63)
    return ((hashes >> 32) * n_slots >> 32).view(np.int64), masks.view(np.int64)
