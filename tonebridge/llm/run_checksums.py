"""Executor-side CRC-32 of every word n-gram, matching ``zlib.crc32`` without building the n-gram strings.

CRC-32 is linear: the checksum of ``a + b`` is the checksum of ``a`` shifted by ``len(b)`` zero bytes, XORed with the
checksum of ``b``. Each word is therefore read once, eight bytes at a time, and extending an n-gram costs four table
lookups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import xor

import numpy as np

from tonebridge.llm.words import TokenizedTexts

# Maximum word length covered by the lookup tables. Longer words fall back to zlib, one at a time.
SHORT_WORD_BYTES = 48


class RunChecksums:
    """Computes n-gram checksums from lookup tables that can be reused across texts."""

    def __init__(self) -> None:
        crc_table = np.array(
            [zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)],
            np.uint32,
        )
        shift_tables = [
            np.arange(256, dtype=np.uint32)
            << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        ]
        for _ in range(SHORT_WORD_BYTES + 1):
            shift_tables.append(
                crc_table[shift_tables[-1] & 255] ^ shift_tables[-1] >> 8
            )
        # Each checksum byte's contribution after a shift, indexed by [byte position, zero byte count, byte value].
        self._carried = np.stack(shift_tables, axis=1)
        self._of_pairs = [
            (self._carried[0, n - 1, :, None] ^ self._carried[0, n]).ravel()
            for n in (8, 6, 4, 2)
        ]
        self._of_zeros, self._of_space_and_zeros = (
            np.array(
                [zlib.crc32(prefix + bytes(n)) for n in range(SHORT_WORD_BYTES + 1)],
                np.uint32,
            )
            for prefix in (b"", b" ")
        )

    def of(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        """For n = 1, 2, 3, ..., yield the checksums of the space-joined n-grams ending at each word.

        N-grams cross text boundaries and wrap around from the last word to the first.
        """
        lengths = words.ends - words.starts
        long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
        long_words = [
            words.data[start:end]
            for start, end in zip(words.starts[long_indices], words.ends[long_indices])
        ]
        lengths[long_indices] = 0
        raw_crcs = self._beyond_zeros(words, lengths)
        ngram_crcs = raw_crcs ^ self._of_zeros.take(lengths)
        suffix_crcs = raw_crcs ^ self._of_space_and_zeros.take(lengths)
        ngram_crcs[long_indices] = list(map(zlib.crc32, long_words))
        while True:
            yield ngram_crcs
            prefix_crcs = np.roll(ngram_crcs, 1)
            ngram_crcs = self._carry(prefix_crcs, lengths + 1) ^ suffix_crcs
            ngram_crcs[long_indices] = [
                zlib.crc32(word, zlib.crc32(b" ", crc))
                for word, crc in zip(long_words, prefix_crcs[long_indices])
            ]

    def _beyond_zeros(self, words: TokenizedTexts, lengths: np.ndarray) -> np.ndarray:
        """Return the checksum of each word's last ``lengths`` bytes, XORed with the checksum of as many zero bytes."""
        padded = np.concatenate([np.zeros(8, np.uint8), words.data])
        blocks_by_end = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], "<u8")

        def hash_blocks(ends: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            byte_pairs = (
                (blocks_by_end[ends] & masks.take(remaining, mode="clip"))
                .astype("<u8", copy=False)
                .view("<u2")
            )
            return reduce(
                xor,
                (
                    table.take(byte_pairs[position::4])
                    for position, table in enumerate(self._of_pairs)
                ),
            )

        raw_crcs = hash_blocks(words.ends, lengths)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining = lengths[pending_indices] - offset
            raw_crcs[pending_indices] ^= self._carry(
                hash_blocks(words.ends[pending_indices] - offset, remaining), offset
            )
            pending_indices = pending_indices[remaining > 8]
        return raw_crcs

    def _carry(
        self, checksums: np.ndarray, n_zero_bytes: np.ndarray | int
    ) -> np.ndarray:
        crc_bytes = checksums.astype("<u4", copy=False).view(np.uint8)
        row_offsets = np.int64(256) * n_zero_bytes
        return reduce(
            xor,
            (
                table.take(row_offsets + crc_bytes[position::4])
                for position, table in enumerate(self._carried)
            ),
        )
