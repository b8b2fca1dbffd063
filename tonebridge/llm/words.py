"""Tokenize texts and hash their words, processing size-bounded slices to limit memory use."""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tonebridge.plans.arrays import ArrowColumn, to_contiguous, pieces

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Intermediate arrays are tens of times larger than the text, so batches are processed in slices.
SLICE_BYTES = 1 << 20
STRETCH_BYTES = 2 * SLICE_BYTES
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Words up to this length use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
SHORT_WORD_BYTES = 32
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is 64 MB, and the JVM and the worker each hold several off-heap copies of a batch. The config
    is read when a plan executes, not when it is built, so it is left set. It does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def compute_text_slices(texts: ArrowColumn, size: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices covering about ``size`` bytes of text each.

    An oversized text ends its slice and is not split. Tokenizing it all at once uses tens of times its size in
    memory; ``TokenizedTexts.in_stretches`` avoids this.
    """
    return pieces(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1, size
    )


def iter_text_slices(
    texts: ArrowColumn, size: int = SLICE_BYTES
) -> Iterator[ArrowColumn]:
    """Yield the texts in each slice from ``compute_text_slices``."""
    return (texts[row_slice] for row_slice in compute_text_slices(texts, size))


def map_text_slices(
    column: Column | str,
    kernel: Callable[[pa.Array], pa.Array],
    kind: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a string or binary column one slice at a time, returning a column of type ``kind``."""

    @F.arrow_udf(kind)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_memory()
            yield from map(kernel, iter_text_slices(batch, size))
        release_memory()

    return apply_kernel(column)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and glibc retains freed memory unless it is explicitly trimmed.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets. Nulls are treated as empty."""
    column = to_contiguous(texts.cast(pa.large_binary()).fill_null(b""))
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy array of the segments of ``data`` between consecutive byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, zero-padding past the end."""
    hashes = values.astype(np.uint64)
    for offset in range(1, length):
        hashes *= MULTIPLIER
        hashes[:-offset] += values[offset:]
    return splitmix64(hashes)


def remaining_lengths(lengths: np.ndarray) -> np.ndarray:
    """Return the suffix length at each position of concatenated sequences with the given ``lengths``."""
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum())


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened into one sequence: word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: ArrowColumn, separators: bytes = WHITESPACE, fold_case: bool = False
    ) -> TokenizedTexts:
        """Tokenize ``texts`` on the given ASCII separators. ``fold_case`` lowercases only A to Z."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes().lower() if fold_case else data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            np.frombuffer(raw, np.uint8),
            offsets,
            starts,
            ends,
            np.diff(np.searchsorted(starts, offsets)),
        )

    @classmethod
    def in_stretches(
        cls, texts: ArrowColumn, separators: bytes, fold_case: bool, overlap: int = 0
    ) -> Iterator[tuple[TokenizedTexts, int]]:
        """Tokenize like ``of``, in chunks of about ``STRETCH_BYTES`` split on word boundaries.

        Each chunk has an entry for every text, holding only the part that falls within the chunk. It starts with up
        to ``overlap`` preceding words and is yielded with the number of words repeated. Every n-gram of
        ``overlap + 1`` words is therefore complete in the chunk where its last word first appears.
        """
        data, offsets = text_bytes(texts)
        boundary_pattern = re.compile(b"[%b]|\\Z" % re.escape(separators))
        start = 0
        end = 0
        overlap_count = 0
        while True:
            # Advance by at least the overlap's byte length to keep runtime linear, however far apart the words are.
            end = boundary_pattern.search(
                memoryview(data), end + max(STRETCH_BYTES, end - start)
            ).start()
            words = cls.of(
                split_buffer(data, offsets.clip(start, end)), separators, fold_case
            )
            yield words, overlap_count
            if end == len(data):
                return
            overlap_count = min(overlap, len(words.starts))
            start = start + int(words.starts[-overlap_count]) if overlap_count else end

    def firsts(self) -> np.ndarray:
        """Return the index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        boundaries = np.concatenate(
            [[0], np.stack([self.starts, self.ends], axis=1).ravel()]
        )
        return split_buffer(self.data, boundaries).take(
            np.arange(1, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

        hashes = splitmix64(
            lengths.astype(np.uint64) * MULTIPLIER
            ^ uint64_view[self.starts] & masks[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            bytes_left = lengths[pending] - offset
            hashes[pending] = splitmix64(
                hashes[pending]
                ^ uint64_view[self.starts[pending] + offset]
                & masks[np.minimum(bytes_left, 8)]
            )
            pending = pending[bytes_left > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes
