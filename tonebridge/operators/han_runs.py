"""Extract and count n-grams (runs) of adjacent Han characters or tokens.

A text has several n-grams per character or token, and most of the longer ones are unique. Each task therefore emits
rows only for the n-grams that pass a key filter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.functions.text import HAN_FIRST, HAN_LAST
from tonebridge.plans.arrays import list_lengths, pieces, sorted_distinct
from tonebridge.plans.key_filter import KeyFilter, StringBuffer
from tonebridge.plans.sizing import cores
from tonebridge.plans.workspace import materialize

UNITS_PER_CHUNK = 200_000
# Each task aggregates the n-grams of about this many units, so its counts fit in memory regardless of corpus size.
UNITS_PER_TASK = 2_000_000


class TextUnits:
    """The units (characters or tokens) of a chunk of rows, with ``lengths`` giving the unit count per row.

    Unit ``n`` spans bytes ``starts[n]`` to ``stops[n]`` of ``text`` and belongs to row ``row[n]``. Only units flagged
    in ``is_valid`` form n-grams.
    """

    def __init__(
        self,
        text: StringBuffer,
        starts: np.ndarray,
        stops: np.ndarray,
        is_valid: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        self._text = text
        self._starts = starts
        self._stops = stops
        self.n_rows = len(lengths)
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        positions = np.arange(len(is_valid))
        ends = np.where(is_valid, np.cumsum(lengths)[self.row], positions)
        self._room = np.minimum.accumulate(ends[::-1])[::-1] - positions

    def runs(self, size: int) -> np.ndarray:
        """Return the start position of every n-gram of ``size`` units."""
        return np.flatnonzero(self._room >= size)

    def passing(
        self, positions: np.ndarray, size: int, key_filter: KeyFilter
    ) -> np.ndarray:
        """Return the start positions whose n-grams pass ``key_filter``. False positives are possible."""
        return positions[
            key_filter.may_hold(
                self._text.hashes(
                    self._starts[positions], self._stops[positions + size - 1]
                )
            )
        ]

    def strings(self, positions: np.ndarray, size: int | np.ndarray) -> pa.Array:
        """Return the text of the n-gram starting at each position."""
        return self._text.take(
            self._starts[positions], self._stops[positions + size - 1]
        )

    def beside(self, positions: np.ndarray, offset: int) -> pa.Array:
        """Return the unit at ``offset`` from each position, or null if it falls outside the row."""
        neighbours = (positions + offset).clip(0, len(self.row) - 1)
        in_row = (neighbours == positions + offset) & (
            self.row[neighbours] == self.row[positions]
        )
        return pc.if_else(in_row, self.strings(neighbours, 1), None)


# Splits a batch of values into units, yielding consecutive chunks of whole rows.
UnitSplitter = Callable[[pa.Array], Iterator[TextUnits]]


def split_han_characters(texts: pa.Array) -> Iterator[TextUnits]:
    """Split texts into character units."""
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    for chunk in pieces(lengths, UNITS_PER_CHUNK):
        text = StringBuffer(texts[chunk])
        code_points = np.frombuffer(
            text.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        bounds = np.append(np.flatnonzero(text.data & 0xC0 != 0x80), len(text.data))
        yield TextUnits(
            text,
            bounds[:-1],
            bounds[1:],
            (code_points >= HAN_FIRST) & (code_points <= HAN_LAST),
            lengths[chunk],
        )


def split_han_tokens(docs: pa.Array) -> Iterator[TextUnits]:
    """Split token arrays into token units. Tokens within an n-gram are separated by spaces."""
    lengths = list_lengths(docs)
    for chunk in pieces(lengths, UNITS_PER_CHUNK):
        tokens = docs[chunk].flatten().fill_null("").cast(pa.string())
        is_han = pc.match_substring_regex(
            tokens, rf"^[{chr(HAN_FIRST)}-{chr(HAN_LAST)} ]+\z"
        )
        text = StringBuffer(pc.binary_join_element_wise(tokens, "", " "))
        yield TextUnits(
            text,
            text.bounds[:-1],
            text.bounds[1:] - 1,
            is_han.to_numpy(zero_copy_only=False),
            lengths[chunk],
        )


def find_frequent_ngrams(
    df: DataFrame,
    cut: UnitSplitter,
    n_units: int,
    sizes: range,
    min_count: int,
    once_per_row: bool = False,
) -> list[DataFrame]:
    """Return a materialized (``run``, ``count``) DataFrame per size, of n-grams seen at least ``min_count`` times.

    ``df`` has a single column with ``n_units`` units in total. The prefix and suffix of a frequent n-gram are also
    frequent (the Apriori property), so sizes are counted in order and most rare n-grams are pruned before the shuffle.
    """
    n_partitions = max(cores(df.sparkSession), math.ceil(n_units / UNITS_PER_TASK))
    results: list[DataFrame] = []
    for size in sizes:
        shorter = (
            (size - sizes.step, KeyFilter(results[-1].select("run")))
            if results
            else None
        )
        count_fn = partial(
            _count_ngrams,
            cut=cut,
            size=size,
            shorter=shorter,
            once_per_row=once_per_row,
        )
        # Chunks are pre-aggregated. Aggregating a whole partition before the shuffle would save little and would spill.
        partial_counts = df.mapInArrow(
            count_fn, "run string, count bigint"
        ).repartition(n_partitions, "run")
        counts = partial_counts.groupBy("run").agg(F.sum("count").alias("count"))
        results.append(materialize(counts.filter(F.col("count") >= min_count)))
    return results


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    cut: UnitSplitter,
    size: int,
    shorter: tuple[int, KeyFilter] | None,
    once_per_row: bool,
) -> Iterator[pa.RecordBatch]:
    for units in (units for batch in batches for units in cut(batch[0])):
        positions = units.runs(size)
        if shorter:
            prev_size, key_filter = shorter
            shift = size - prev_size
            positions = (
                units.passing(
                    units.passing(positions, prev_size, key_filter) + shift,
                    prev_size,
                    key_filter,
                )
                - shift
            )
        ngrams = units.strings(positions, size).dictionary_encode()
        ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
        if once_per_row:
            ngram_ids = (
                sorted_distinct(ngram_ids * units.n_rows + units.row[positions])
                // units.n_rows
            )
        # Sorted n-grams compress better.
        yield pa.record_batch(
            [ngrams.dictionary, np.bincount(ngram_ids)], ["run", "count"]
        ).sort_by("run")
