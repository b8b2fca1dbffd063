"""MinHash signatures of word shingles, and the tests that a candidate pair has to pass. For use inside tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tonebridge.llm.words import TokenizedTexts, ngram_hashes
from tonebridge.plans.arrays import ArrowColumn, pieces, run_starts, concat_ranges

# Each minimum is kept as 16 bits, so the four of a band are one 64-bit integer.
ROWS_PER_BAND = 4
BANDS_PER_BATCH = 8
HASHES_PER_BATCH = ROWS_PER_BAND * BANDS_PER_BATCH
# So many shingles stay in the processor's cache while one permutation after another is applied.
SHINGLES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Two texts are alike if the Jaccard similarity of their shingles is at least ``percent`` in a hundred.

    Words are split at ASCII white space, with A to Z lower-cased. A shingle is ``shingle_words`` words in a row,
    or all the words of a shorter text. There are enough bands for a pair right at the threshold to share none
    with less than ``miss_probability``, and a candidate is dropped only once the probability that it is alike
    has fallen below that too.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent < 100
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @cached_property
    def bands(self) -> int:
        needed = math.log(self.miss_probability) / math.log1p(
            -((self.percent / 100) ** ROWS_PER_BAND)
        )
        return BANDS_PER_BATCH * math.ceil(needed / BANDS_PER_BATCH)

    @cached_property
    def fewest_matches(self) -> list[int]:
        """After each batch of minima, how many must have matched for a candidate to stay.

        Under a uniform prior, ``m`` matches in ``n`` give the similarity the posterior Beta(m + 1, n - m + 1). Its
        mass above ``t`` is the chance that a binomial(n + 1, t) is at most ``m`` (Satuluri and Parthasarathy,
        "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
        """
        threshold, fewest = self.percent / 100, []
        for compared in range(
            HASHES_PER_BATCH, self.bands * ROWS_PER_BAND + 1, HASHES_PER_BATCH
        ):
            binomial = np.polynomial.polynomial.polypow(
                [1 - threshold, threshold], compared + 1
            )
            fewest.append(
                int(np.searchsorted(np.cumsum(binomial), self.miss_probability))
            )
        return fewest

    def shingle_hashes(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every shingle, repeats included, and how many of them each text has."""
        words = TokenizedTexts.of(texts, fold_case=True)
        gap = self.shingle_words - 1
        # Zeros after every text let a short text's only shingle end where the text does.
        spaced = np.zeros(len(words.starts) + gap * len(texts), np.uint64)
        spaced[np.arange(len(words.starts)) + gap * words.owners()] = words.hashes()
        counts = np.maximum(words.counts - gap, words.counts > 0)
        starts = concat_ranges(words.firsts() + gap * np.arange(len(texts)), counts)
        return ngram_hashes(spaced, self.shingle_words)[starts], counts

    def sign(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the number of distinct shingles and the signature: a 64-bit integer for each band."""
        shingles, counts = self.shingle_hashes(texts)
        sizes = np.zeros(len(texts), np.int64)
        minima = np.zeros((len(texts), self.bands * ROWS_PER_BAND), np.uint32)
        filled = np.flatnonzero(counts)
        ends = np.cumsum(counts)
        for some in (
            filled[rows] for rows in pieces(counts[filled], SHINGLES_PER_CHUNK)
        ):
            starts = ends[some] - counts[some]
            sizes[some], minima[some] = self._minima(
                shingles[starts[0] : ends[some[-1]]], starts - starts[0]
            )
        return sizes, (minima * np.uint32(0x9E3779B1) >> 16).astype(np.uint16).view(
            np.int64
        )

    def plausible(
        self, signatures: np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """The numbers of those pairs of rows that no batch of minima rules out, the most promising first."""
        batches = signatures.view(np.uint16).reshape(
            len(signatures), len(self.fewest_matches), HASHES_PER_BATCH
        )
        alive = np.arange(len(first))
        matches = np.zeros(len(first), np.int64)
        for batch, fewest in enumerate(self.fewest_matches):
            if not len(alive):
                break
            matches += (
                batches[first[alive], batch] == batches[second[alive], batch]
            ).sum(axis=1)
            alive = alive[matches >= fewest]
            matches = matches[matches >= fewest]
        return alive[np.argsort(-matches, kind="stable")]

    def shingle_set(self, text: str) -> set[bytes]:
        """The shingles themselves, with no hashing."""
        words = text.encode().lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[skip:]
                        for skip in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def alike(
        self, shared: np.ndarray, first_size: int, second_sizes: np.ndarray
    ) -> np.ndarray:
        """Whether sets of these sizes are alike, given how many shingles they share."""
        return 100 * shared >= self.percent * (first_size + second_sizes - shared)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Shingle hashes are well mixed already, so multiplying by an odd number is permutation enough."""
        return (
            np.random.PCG64(0).random_raw(self.bands * ROWS_PER_BAND).astype(np.uint32)
            | 1
        )

    def _minima(
        self, shingles: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for own in np.split(shingles, starts[1:]):
            own.sort()
        new = run_starts(shingles)
        new[starts] = True
        short = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        minima = [
            np.minimum.reduceat(np.multiply(short, odd, out=permuted), starts)
            for odd in self._multipliers
        ]
        return np.add.reduceat(new, starts, dtype=np.int64), np.stack(minima, axis=1)
