"""Exact BM25 ranking of documents for text queries, using integer arithmetic.

A BM25 score is the inner product of the query's term counts and the document's weighted, saturated term counts.
The search runs in three steps:

1. A single scan reduces each document to its length and its term frequencies for the query vocabulary. If that
   vocabulary is too large to broadcast, the corpus is scanned once per query block instead.
2. The term frequencies are aggregated into corpus statistics.
3. Queries are broadcast in blocks of bounded size. Each task vectorizes its documents, searches ball trees built
   over them, and emits its top k for each query.

Neither texts nor postings are shuffled, so a term that appears in every document does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.llm.ball_tree import BallTreeNode, BestFirstSearch, SparseRows
from tonebridge.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    map_text_slices,
    iter_text_slices,
    release_memory,
)
from tonebridge.plans.arrays import (
    ArrowColumn,
    to_contiguous,
    list_lengths,
    pieces,
    lookup_indices,
    run_starts,
    sum_by_key,
    to_lists,
)
from tonebridge.plans.blocks import Block, in_broadcast_blocks
from tonebridge.plans.sizing import fits_broadcast
from tonebridge.plans.workspace import materialize

COUNTED = "struct<length: long, terms: array<int>, counts: array<int>>"
ENTRIES_PER_TREE = 500_000
# Approximate size of a query group, counting each query's distinct terms plus one entry per query.
ENTRIES_PER_SEARCH = 16_384
# Broadcast overhead per term on top of its text: an offset and a weight.
BYTES_PER_TERM = 16

# Text lengths, (text, term) pairs packed into one integer each, and the frequency of each pair.
Tally = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths. All divisions round down.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` and term frequency ``tf``
    in a document of length ``n`` contributes ``w * (10**9 * tf // (1000 * tf + k1 * m))``, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 100 - b + b * n * N // L``.
    """

    k1: int = 12
    b: int = 25

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must be from 0 to 100")


@dataclass(frozen=True, eq=False)
class _CorpusStatistics:
    n_documents: int
    n_terms: int
    weights: Broadcast

    @classmethod
    def of(cls, counts_df: DataFrame, width: int) -> _CorpusStatistics:
        n_documents, n_terms = counts_df.agg(
            F.count_if(F.col("length") > 0), F.sum("length")
        ).first()
        doc_freqs = (
            counts_df.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        weights = np.zeros(width, np.int64)
        ratios = (2 * n_documents + 2) / (2 * doc_freqs["count"].to_numpy() + 1)
        weights[doc_freqs["term"].to_numpy()] = [
            math.floor(1000 * math.log(ratio)) for ratio in ratios
        ]
        return cls(
            n_documents, n_terms, counts_df.sparkSession.sparkContext.broadcast(weights)
        )

    def vectors(self, counts: SparseRows, lengths: list[int], bm25: Bm25) -> SparseRows:
        # Use Python integers so the product cannot overflow on a large corpus.
        norms = np.array(
            [
                100 - bm25.b + bm25.b * length * self.n_documents // self.n_terms
                for length in lengths
            ]
        )
        saturated = (
            10**9
            * counts.values
            // (1000 * counts.values + bm25.k1 * np.repeat(norms, counts.lengths))
        )
        return replace(counts, values=self.weights.value[counts.columns] * saturated)


class _TermCounts(NamedTuple):
    """Materialized ``doc_id`` and ``COUNTED`` fields for all documents. Terms are indices into ``vocabulary``."""

    rows: DataFrame
    vocabulary: Broadcast
    statistics: _CorpusStatistics

    @classmethod
    def of(cls, documents: DataFrame, terms: pa.Array) -> _TermCounts:
        vocabulary = documents.sparkSession.sparkContext.broadcast(terms)
        counts = map_text_slices(
            "text", lambda texts: _count_terms(texts, vocabulary.value), COUNTED
        ).alias("counted")
        counts_df = materialize(
            documents.select(F.col("doc_id").cast("long"), counts).select(
                "doc_id", "counted.*"
            )
        )
        return cls(counts_df, vocabulary, _CorpusStatistics.of(counts_df, len(terms)))


def rank_documents(
    items: DataFrame, documents: DataFrame, k: int, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents for each query in ``items`` as ``item_id, rank, doc_id, score``.

    ``items`` has columns ``item_id, text``. A term is a run of ASCII letters, ASCII digits and non-ASCII characters,
    with A to Z lowercased. Terms must match exactly, and a repeated query term counts once per occurrence. Only
    positive scores are returned, so an item may have fewer than ``k`` rows, or none. Ties are broken by ascending
    ``doc_id``.

    Very long texts are tokenized in chunks. Null texts and texts without terms match nothing and do not affect the
    statistics. Documents with a null id count toward the statistics but are not returned, and duplicate documents are
    ranked separately. Items with a null id are dropped, and items are deduplicated by id, keeping the minimum text.
    The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = items.select(F.col("item_id").cast("long"), "text").dropna()
    queries = queries.groupBy("item_id").agg(F.min("text").alias("text"))
    n_items = queries.count()

    @cache
    def get_shared_term_counts() -> _TermCounts | None:
        vocabulary = _collect_vocabulary(queries)
        return None if vocabulary is None else _TermCounts.of(documents, vocabulary)

    def search_block(block: Block) -> DataFrame:
        shared = get_shared_term_counts() if len(block.value) < n_items else None
        counts_df, vocabulary, statistics = shared or _TermCounts.of(
            documents, _build_vocabulary(block.value["text"])
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _search_partition(
                batches, block.value, vocabulary.value, statistics, bm25, k
            )
            release_memory()

        candidates = counts_df.filter(
            F.isnotnull("doc_id") & (F.array_size("terms") > 0)
        )
        hits = candidates.mapInArrow(
            scan_partition, "item_id long, doc_id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        )
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
            F.col("rank") <= k
        )

    return in_broadcast_blocks(queries, search_block)


def _iter_terms(texts: ArrowColumn) -> Iterator[TokenizedTexts]:
    return (
        tokens
        for tokens, _ in TokenizedTexts.in_stretches(
            texts, NOT_ALPHANUMERIC, fold_case=True
        )
    )


def _build_vocabulary(texts: ArrowColumn) -> pa.Array:
    term_arrays = [
        pc.unique(tokens.spelled())
        for chunk in iter_text_slices(texts)
        for tokens in _iter_terms(chunk)
    ]
    return pc.unique(pa.chunked_array(term_arrays, pa.large_binary()))


def _collect_vocabulary(items: DataFrame) -> pa.Array | None:
    """Collect the distinct terms of all items, or return None if they are too large to broadcast."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(
                {"term": _build_vocabulary(batch["text"]).cast(pa.binary())}
            )
            for batch in batches
        )

    terms = materialize(
        items.select("text").mapInArrow(extract_terms, "term binary").distinct()
    )
    n_bytes = terms.agg(F.sum(F.octet_length("term") + BYTES_PER_TERM)).first()[0] or 0
    return (
        to_contiguous(terms.toArrow()["term"].cast(pa.large_binary()))
        if fits_broadcast(terms, n_bytes)
        else None
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's total term count, plus the ids and frequencies of its in-vocabulary terms."""

    def count_chunk(tokens: TokenizedTexts) -> Tally:
        term_ids = lookup_indices(tokens.spelled(), vocabulary)
        keys = np.sort((tokens.owners() << 32 | term_ids)[term_ids < len(vocabulary)])
        starts = np.flatnonzero(run_starts(keys))
        return tokens.counts, keys[starts], np.diff(starts, append=len(keys))

    def merge_counts(acc: Tally, partial: Tally) -> Tally:
        lengths, keys, counts = zip(acc, partial)
        keys, counts = sum_by_key(np.concatenate(keys), np.concatenate(counts)[:, None])
        return sum(lengths), keys, counts[:, 0]

    lengths, keys, counts = reduce(merge_counts, map(count_chunk, _iter_terms(texts)))
    sizes = np.bincount(keys >> 32, minlength=len(texts))
    list_arrays = (
        to_lists(values.astype(np.int32), sizes) for values in (keys, counts)
    )
    return pa.StructArray.from_arrays(
        [lengths, *list_arrays], ["length", "terms", "counts"]
    )


def _to_sparse_rows(batch: pa.RecordBatch | pa.Table, width: int) -> SparseRows:
    terms, counts = (
        to_contiguous(batch[name]).flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    return SparseRows(list_lengths(batch["terms"]), terms, counts, width)


def _search_partition(
    batches: Iterator[pa.RecordBatch],
    items: pa.Table,
    vocabulary: pa.Array,
    corpus: _CorpusStatistics,
    bm25: Bm25,
    k: int,
) -> Iterator[pa.RecordBatch]:
    if not len(items):
        return
    term_counts = pa.chunked_array(
        [_count_terms(texts, vocabulary) for texts in iter_text_slices(items["text"])]
    )
    queries = _to_sparse_rows(pa.Table.from_struct_array(term_counts), len(vocabulary))
    groups = []
    # Project each query group onto its own terms, which gives the tightest ball tree bounds.
    for rows in pieces(queries.lengths + 1, ENTRIES_PER_SEARCH):
        terms = np.unique(queries.take(rows).columns)
        groups.append(
            (rows, terms, BestFirstSearch(queries.take(rows).only_columns(terms), k))
        )

    for chunk in (
        batch[rows]
        for batch in batches
        for rows in pieces(list_lengths(batch["terms"]), ENTRIES_PER_TREE)
    ):
        vectors = corpus.vectors(
            _to_sparse_rows(chunk, len(vocabulary)), chunk["length"].to_pylist(), bm25
        )
        for _, terms, search in groups:
            search.visit(
                BallTreeNode(vectors.only_columns(terms), chunk["doc_id"].to_numpy())
            )

    for rows, _, search in groups:
        hits = np.nonzero(search.scores)
        item_ids = items["item_id"][rows].to_numpy()[hits[0]]
        yield pa.record_batch(
            {
                "item_id": item_ids,
                "doc_id": search.ids[hits],
                "score": search.scores[hits],
            }
        )
