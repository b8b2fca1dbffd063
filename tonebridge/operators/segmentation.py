"""Dictionary-based Chinese word segmentation using a unigram language model.

A run of ASCII letters and digits is one token, as is any other single non-Han character. A run of Han
characters is segmented to maximise the sum of ``ln(freq / total)`` over its words, with a frequency of 1
for out-of-vocabulary characters. Ties go to the segmentation with the longer first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from tonebridge.functions.text import HAN, HAN_FIRST, HAN_LAST, strip_compact
from tonebridge.operators.han_runs import split_han_characters
from tonebridge.plans.arrays import ArrowColumn, pieces, to_lists
from tonebridge.plans.key_filter import KeyFilter
from tonebridge.plans.lookup import TaskLookup
from tonebridge.plans.sizing import total_bytes
from tonebridge.plans.workspace import materialize

TIE_TOLERANCE = 1e-9
CHARACTERS_PER_CHUNK = 50_000

# One level of a trie: the sorted (parent node, character) keys, and ln(freq) of the words that end there.
TrieLevel = tuple[np.ndarray, np.ndarray]


class Segmenter:
    """Segments text with a ``(word, freq)`` table. Sums duplicates and ignores rows without a word or positive freq."""

    def __init__(self, dictionary: DataFrame) -> None:
        valid_entries = dictionary.filter(F.isnotnull("word") & (F.col("freq") > 0))
        valid_entries = valid_entries.select("word", F.col("freq").cast("double"))
        total, size_bytes = valid_entries.agg(
            F.sum("freq"), total_bytes(valid_entries)
        ).first()
        self.total = total or 1.0
        self.words = (
            valid_entries.filter(F.col("word").rlike(rf"^{HAN}+\z"))
            .groupBy("word")
            .agg(F.sum("freq").alias("freq"))
        )
        self._lookup = TaskLookup(self.words, "word", _build_trie, size_bytes)

    def segment(
        self,
        df: DataFrame,
        text_col: Column | str,
        output_col: str = "tokens",
        clean: bool = True,
    ) -> DataFrame:
        """Add the tokens of ``text_col``, or null for null text. With ``clean``, apply ``strip_compact`` first."""
        column = F.col(text_col) if isinstance(text_col, str) else text_col
        return self._lookup.apply(
            df,
            strip_compact(column) if clean else column,
            partial(_segment_batch, log_total=math.log(self.total)),
            StructField(output_col, ArrayType(StringType())),
            needed_keys=self._possible_words,
        )

    def _possible_words(self, text_col: Column) -> Column:
        return self._word_finder(text_col)

    @cached_property
    def _word_finder(self) -> Callable[[Column], Column]:
        """A UDF that lists the candidate words in a text. Only needed when the dictionary is too large to broadcast."""
        words = materialize(self.words.select("word"))
        lengths = sorted({1, *words.agg(F.collect_set(F.length("word"))).first()[0]})
        key_filter = KeyFilter(words)

        @F.arrow_udf(ArrayType(StringType()))
        def find_candidate_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chars in (
                chars for batch in batches for chars in split_han_characters(batch)
            ):
                starts_by_length = [
                    chars.passing(chars.runs(length), length, key_filter)
                    for length in lengths
                ]
                starts = np.concatenate(starts_by_length)
                word_lengths = np.repeat(lengths, [*map(len, starts_by_length)])
                order = np.argsort(starts, kind="stable")
                words_per_row = np.bincount(chars.row[starts], minlength=chars.n_rows)
                yield to_lists(
                    chars.strings(starts[order], word_lengths[order]), words_per_row
                )

        return find_candidate_words


def _to_code_points(texts: ArrowColumn) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the concatenated texts, their code points, and the offsets of the text boundaries."""
    texts = texts.fill_null("")
    joined = "".join(texts.to_pylist())
    offsets = np.concatenate(
        [[0], np.cumsum(pc.utf8_length(texts).to_numpy(), dtype=np.int64)]
    )
    return (
        joined,
        np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64),
        offsets,
    )


def _build_trie(words: pa.Table) -> list[TrieLevel]:
    _, codes, offsets = _to_code_points(words["word"])
    positions = offsets[:-1]
    ends = offsets[1:]
    log_freq = np.log(words["freq"].to_numpy())
    nodes = np.zeros(len(positions), np.int64)
    levels = []
    while len(positions):
        keys, nodes = np.unique(nodes << 16 | codes[positions], return_inverse=True)
        scores = np.full(len(keys), -np.inf)
        has_next = positions + 1 < ends
        scores[nodes[~has_next]] = log_freq[~has_next]
        levels.append((keys, scores))
        positions = positions[has_next] + 1
        ends = ends[has_next]
        log_freq = log_freq[has_next]
        nodes = nodes[has_next]
    return levels


def _find_words(
    codes: np.ndarray, remaining: np.ndarray, trie: list[TrieLevel]
) -> tuple[np.ndarray, ...]:
    """Return each candidate word's start, length and ln(freq). ``remaining`` is the Han run length from each position."""
    starts = np.flatnonzero(remaining)
    candidates = [(starts, np.ones(len(starts), np.int64), np.zeros(len(starts)))]
    nodes = np.zeros(len(starts), np.int64)
    for length, (keys, scores) in enumerate(trie, 1):
        fits = remaining[starts] >= length
        starts = starts[fits]
        lookup_keys = nodes[fits] << 16 | codes[starts + length - 1]
        nodes = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
        in_trie = keys[nodes] == lookup_keys
        starts, nodes = starts[in_trie], nodes[in_trie]
        is_word = scores[nodes] > -np.inf
        candidates.append(
            (starts[is_word], np.full(is_word.sum(), length), scores[nodes[is_word]])
        )
    return tuple(np.concatenate(column) for column in zip(*candidates))


def _best_word_lengths(
    codes: np.ndarray, remaining: np.ndarray, trie: list[TrieLevel], log_total: float
) -> np.ndarray:
    """For each Han position, return the length of the first word in the best segmentation of the rest of its run."""
    starts, lengths, log_freq = _find_words(codes, remaining, trie)
    order = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max(initial=0)))[starts],
        kind="stable",
    )
    starts = starts[order]
    lengths = lengths[order]
    log_prob = log_freq[order] - log_total
    # The last element of ``best_scores`` is a sentinel for the end of a run.
    next_starts = np.where(lengths < remaining[starts], starts + lengths, len(codes))
    best_scores = np.append(np.full(len(codes), -np.inf), 0.0)
    # Solve all runs at once by dynamic programming, working backwards from their ends.
    bounds = np.flatnonzero(np.diff(remaining[starts], prepend=0, append=-1))
    for group in map(slice, bounds[:-1], bounds[1:]):
        np.maximum.at(
            best_scores,
            starts[group],
            log_prob[group] + best_scores[next_starts[group]],
        )
    is_optimal = (
        log_prob + best_scores[next_starts] >= best_scores[starts] - TIE_TOLERANCE
    )
    best_lengths = np.zeros(len(codes), np.int64)
    np.maximum.at(best_lengths, starts[is_optimal], lengths[is_optimal])
    return best_lengths


def _segment_batch(
    texts: pa.Array, trie: list[TrieLevel], log_total: float
) -> Iterator[pa.Array]:
    for chunk in pieces(
        pc.utf8_length(texts).fill_null(0).to_numpy(), CHARACTERS_PER_CHUNK
    ):
        yield _segment(texts[chunk], trie, log_total)


def _segment(texts: pa.Array, trie: list[TrieLevel], log_total: float) -> pa.Array:
    joined, codes, offsets = _to_code_points(texts)
    is_han = (codes >= HAN_FIRST) & (codes <= HAN_LAST)
    is_alphanumeric = np.isin(
        codes, [code for code in range(128) if chr(code).isalnum()]
    )
    char_class = is_han + 2 * is_alphanumeric
    is_token_start = np.append(
        (char_class == 0) | (np.diff(char_class, prepend=-1) != 0), True
    )
    is_token_start[offsets] = True

    run_bounds = np.flatnonzero(is_token_start)
    remaining = (
        np.repeat(run_bounds[1:], np.diff(run_bounds)) - np.arange(len(codes))
    ) * is_han
    best_lengths = _best_word_lengths(codes, remaining, trie, log_total)
    positions = np.flatnonzero(is_token_start[:-1] & is_han)
    while len(positions):
        is_token_start[positions] = True
        positions = (positions + best_lengths[positions])[
            best_lengths[positions] < remaining[positions]
        ]

    token_bounds = np.flatnonzero(is_token_start)
    utf8_bytes = (
        1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    byte_bounds = np.concatenate([[0], np.cumsum(utf8_bytes)])[token_bounds].astype(
        np.int32
    )
    tokens = pa.StringArray.from_buffers(
        len(byte_bounds) - 1, pa.py_buffer(byte_bounds), pa.py_buffer(joined.encode())
    )
    return to_lists(
        tokens, np.diff(np.searchsorted(token_bounds, offsets)), texts.is_null()
    )
