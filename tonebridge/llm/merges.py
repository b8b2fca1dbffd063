"""Byte-pair merges over many words at once. For use inside tasks."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd

NO_MERGE = np.iinfo(np.uint32).max
ABSORBED = -1
# Scanning for the lowest rank costs the square of a word's length, so longer words get a heap.
SHORT_WORD_BYTES = 128


def byte_alphabet() -> str:
    """The character that stands for each byte in a vocabulary: itself if it prints, else one from U+0100 on."""
    spare = iter(range(256, 512))
    return "".join(
        chr(byte if chr(byte).isprintable() and byte != 32 else next(spare))
        for byte in range(256)
    )


class MergeTable:
    """The ranked merges of a byte-level vocabulary. ``word_end`` is the suffix that marks a word's last token."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: list[tuple[str, str]],
        word_end: str = "",
    ) -> None:
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self.results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self.byte_ids = np.array([vocabulary[symbol] for symbol in byte_alphabet()])
        self.last_byte_ids = np.array(
            [vocabulary[symbol + word_end] for symbol in byte_alphabet()]
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each left id with its right id, or ``NO_MERGE``."""
        return self.pairs.get_indexer(left << 32 | right).astype(np.uint32)

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each byte of the words between ``offsets``: the id of the token that starts there, or ``ABSORBED``."""
        tokens = self.byte_ids[data]
        tokens[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        first_ranks = self.ranks(tokens, np.roll(tokens, -1))
        first_ranks[offsets[1:] - 1] = NO_MERGE
        starts = offsets[:-1].astype(np.int32)
        lengths = np.diff(offsets)
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            place = slice(offsets[word], offsets[word + 1])
            tokens[place] = self._merge_long(
                tokens[place].tolist(), first_ranks[place].tolist()
            )

        # Every step takes one part from each word, so words join in when the others are down to their length.
        widest = min(lengths.max(initial=0), SHORT_WORD_BYTES)
        bounds = np.empty((0, widest), np.int32)
        ranks = np.empty((0, widest), np.uint32)
        for width in range(widest, 1, -1):
            joining = starts[lengths == width, None] + np.arange(width, dtype=np.int32)
            bounds = np.concatenate([bounds, joining])
            ranks = np.concatenate([ranks, first_ranks[joining]])
            bounds, ranks = self._merge_once(tokens, bounds, ranks)
        return tokens

    def _merge_once(
        self, tokens: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each word's lowest-ranked merge, the leftmost of equals, and drop the words that have none.

        A word is a row: ``bounds`` holds where its parts start, ``ranks`` the rank of each part with the next.
        """
        best = ranks.argmin(axis=1)
        lowest = ranks[np.arange(len(best)), best]
        going = lowest != NO_MERGE
        rows = np.flatnonzero(going)
        best = best[going]
        width = bounds.shape[1] - 1
        tokens[bounds[rows, best]] = self.results[lowest[going]]
        tokens[bounds[rows, best + 1]] = ABSORBED

        stays = np.repeat(going[:, None], width + 1, axis=1)
        stays[rows, best + 1] = False
        bounds = bounds[stays].reshape(-1, width)
        ranks = ranks[stays].reshape(-1, width)

        ranks[:, -1] = NO_MERGE
        for left in (best - 1, best):
            rows = np.flatnonzero((left >= 0) & (left < width - 1))
            cells = rows * width + left[rows]
            ranks.put(
                cells,
                self.ranks(tokens[bounds.take(cells)], tokens[bounds.take(cells + 1)]),
            )
        return bounds, ranks

    def _merge_long(self, tokens: list[int], ranks: list[int]) -> list[int]:
        """The same merges in the same order, with a heap and a linked list."""
        end = len(tokens)
        before = list(range(-1, end))
        after = list(range(1, end + 1))
        heap = sorted(
            (rank, place) for place, rank in enumerate(ranks) if rank != NO_MERGE
        )
        while heap:
            rank, place = heapq.heappop(heap)
            if ranks[place] != rank:
                continue
            gone = after[place]
            tokens[place], tokens[gone] = int(self.results[rank]), ABSORBED
            ranks[place] = ranks[gone] = NO_MERGE
            after[place], before[after[gone]] = after[gone], place
            for left in (before[place], place):
                if left >= 0 and after[left] < end:
                    pair = tokens[left] << 32 | tokens[after[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else NO_MERGE
                    )
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens
