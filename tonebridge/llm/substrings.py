"""Substring deduplication: remove passages that occur in an earlier document, using fixed-size blocks as anchors.

With blocks of ``b`` words, any span of ``2b - 1`` words contains one of its document's non-overlapping blocks,
so only those blocks need to be indexed:

1. **Probe.** The index is probed with the rolling window of ``b`` words at every position of every document. A
   block that occurs anywhere else is a hit. Probes are only four bytes, since false positives are cheap.
2. **Find the earliest source.** Each hit is expanded into the ``b`` full windows that contain it. Windows are grouped
   by fingerprint to find the first occurrence, which avoids generating pairs for widely shared passages.
   Consecutive windows from the same source are merged into one maximal match.
3. **Verify.** Each match is checked against the source text. On a fingerprint collision, the source's words are
   sent back and the match is trimmed to the spans that agree word for word.

Texts are shuffled once, into chunks of bounded size. All other data is shuffled as packed arrays (see ``post``).
Senders deduplicate their values, so even a passage found in every document costs its receiver one entry per chunk.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonebridge.llm.post import Payload, ShuffleChannel, unpack_messages
from tonebridge.llm.words import (
    TokenizedTexts,
    split_buffer,
    release_memory,
    ngram_hashes,
    compute_text_slices,
)
from tonebridge.plans.arrays import (
    to_contiguous,
    first_occurrence_indices,
    list_lengths,
    lookup_indices,
    run_starts,
    concat_ranges,
    to_lists,
)
from tonebridge.plans.sizing import cores
from tonebridge.plans.workspace import materialize

# Bytes of text that a task loads at a time, and bytes of text whose hashes go to one receiver.
CHUNK_BYTES, PART_BYTES = 4 << 20, 8 << 20
REPEAT = "struct<start: int, length: int, source_id: long, source_start: int>"
FINDINGS = f"n_words long, n_removed long, repeats array<{REPEAT}>"
WINDOWS = {"windows": "long", "doc_ids": "long", "positions": "int", "chunks": "int"}
# CLAIMS are candidate matches. QUESTIONS ask the source to verify each distinct passage against a 128-bit digest.
CLAIMS = {
    "row": "int",
    "start": "int",
    "length": "int",
    "source_id": "long",
    "source_start": "int",
    "question": "int",
}
QUESTIONS = {
    "asker": "int",
    "number": "int",
    "size": "int",
    "id": "long",
    "at": "int",
    "high": "long",
    "low": "long",
}


def remove_repeats(documents: DataFrame, window: int) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the input texts.
    Whitespace between the remaining words is preserved, so a text without repeats (including null or empty) is
    returned unchanged. Rows that share an id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Each text is loaded in full, which takes tens of times its size in memory.

    Returns every row and column, plus three columns that replace any of the same name: ``n_words``,
    ``n_removed`` and ``repeats``, which lists each maximal match, in word offsets, with its earliest source.

    Words are removed only if the whole match is verified against its source by 128 bits of SHA-256. Sources are
    found by 64-bit fingerprints within partitions of bounded size, so fewer than one window in 10**13 is missed
    because of a collision.
    """
    stats_schema = StructType.fromDDL(FINDINGS)
    documents = documents.drop(*stats_schema.names)
    corpus_bytes = (
        documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
            0
        ]
        or 0
    )
    min_partitions = 4 * cores(documents.sparkSession)
    chunks, num_partitions = (
        max(math.ceil(corpus_bytes / target_bytes), min_partitions)
        for target_bytes in (CHUNK_BYTES, PART_BYTES)
    )

    chunked = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), chunks).cast("int").alias("chunk"),
        F.col("doc_id").cast("long"),
        "text",
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )
    hits = materialize(
        _find_anchor_hits(chunked.drop("row"), window, chunks, num_partitions),
        free_shuffles=True,
    )
    sources = _find_earliest_sources(chunked, hits, window, chunks, num_partitions)
    hits_and_sources = hits.unionByName(sources, allowMissingColumns=True)

    verified = _verify_matches(chunked, hits_and_sources, window, chunks)
    cleaned_schema = StructType([chunked.schema["row"]]).add("text", "string")
    deduplicated = _apply_per_chunk(
        chunked,
        verified,
        lambda rows, messages: _remove_matched_spans(rows, messages, window),
        StructType([*cleaned_schema, *stats_schema]),
    )
    restored = deduplicated.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    )
    return restored.select("row.*", *stats_schema.names)


class _Blocks:
    """Tokenized documents, with fixed-size blocks for those that have an id and at least ``window`` words."""

    def __init__(self, rows: pa.Table | pa.RecordBatch, window: int) -> None:
        self.words = TokenizedTexts.of(rows["text"])
        self.length = (window + 1) // 2
        self.hashes, self.firsts = self.words.hashes(), self.words.firsts()
        has_id = to_contiguous(rows["doc_id"]).is_valid().to_numpy(zero_copy_only=False)
        self.counts = np.where(
            has_id & (self.words.counts >= window), self.words.counts, 0
        )
        self.rolling = ngram_hashes(self.hashes, self.length)
        blocks_per_row = self.counts // self.length
        self.rows = np.repeat(np.arange(len(rows)), blocks_per_row)
        self.starts = self.firsts[self.rows] + self.length * concat_ranges(
            np.zeros_like(blocks_per_row), blocks_per_row
        )


class _CandidateWindows:
    """The windows around a chunk's anchor hits, ordered by document id and position."""

    def __init__(self, rows: pa.Table, anchors: np.ndarray, window: int) -> None:
        self.blocks = blocks = _Blocks(rows, window)
        is_hit = _is_in(blocks.rolling[blocks.starts].view(np.int64), anchors)
        starts = (blocks.starts[is_hit, None] + np.arange(1 - blocks.length, 1)).ravel()
        row_idx = np.repeat(blocks.rows[is_hit], blocks.length)
        positions = starts - blocks.firsts[row_idx]
        in_bounds = (positions >= 0) & (positions + window <= blocks.counts[row_idx])
        self.starts = starts[in_bounds]
        self.rows = row_idx[in_bounds]
        self.positions = positions[in_bounds].astype(np.int32)
        self.doc_ids = rows["doc_id"].fill_null(0).to_numpy()[self.rows]

        encoded = pc.dictionary_encode(
            pa.array(ngram_hashes(blocks.hashes, window)[self.starts].view(np.int64))
        )
        # The distinct fingerprints, each window's dictionary code, and the first window with each fingerprint.
        self.fingerprints = encoded.dictionary.to_numpy()
        self.codes = encoded.indices.to_numpy()
        self.earliest = np.flatnonzero(run_starts(np.maximum.accumulate(self.codes)))
        chunk_ids = rows["chunk"].to_numpy()[self.rows[self.earliest]]
        self.firsts = (
            self.doc_ids[self.earliest],
            self.positions[self.earliest],
            chunk_ids,
        )


def _apply_per_chunk(
    chunked: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup documents and ``messages`` by chunk and apply ``func``, with the documents in a deterministic order."""

    def apply_sorted(rows: pa.Table, chunk_messages: pa.Table) -> pa.Table:
        release_memory()
        return func(
            rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]),
            chunk_messages,
        )

    return (
        chunked.groupBy("chunk")
        .cogroup(messages.groupBy("chunk"))
        .applyInArrow(apply_sorted, schema)
    )


def _find_anchor_hits(
    chunked: DataFrame, window: int, chunks: int, num_partitions: int
) -> DataFrame:
    """Return ``chunk, anchors``: the hashes of each chunk's blocks that also occur elsewhere."""
    request_channel = ShuffleChannel(
        num_partitions,
        ({"probes": "int"}, {"anchors": "long", "chunks": "int", "certain": "boolean"}),
    )
    response_channel = ShuffleChannel(chunks, ({"anchors": "long"},))

    def emit_probes_and_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in compute_text_slices(batch["text"], CHUNK_BYTES)
        ):
            blocks = _Blocks(rows, window)
            probes = np.sort(
                blocks.rolling[
                    concat_ranges(
                        blocks.firsts, (blocks.counts - blocks.length + 1).clip(0)
                    )
                ]
            )
            is_first = run_starts(probes)
            anchors = blocks.rolling[blocks.starts]
            # A block duplicated within this slice is already a hit, so it can be routed through any partition.
            is_local_hit = _is_in(anchors, probes[~is_first])
            partition_ids = _hash_partition(
                np.where(is_local_hit, np.cumsum(anchors), anchors), num_partitions
            )
            anchor_payload = (
                partition_ids,
                anchors.view(np.int64),
                rows["chunk"].to_numpy()[blocks.rows],
                is_local_hit,
            )
            yield from request_channel.pack(
                (
                    _hash_partition(probes[is_first], num_partitions),
                    probes[is_first].astype(np.int32),
                ),
                anchor_payload,
            ).to_batches()

    def match_anchors(messages: pa.Table) -> pa.Table:
        probes, anchors, chunk_ids, is_local_hit = unpack_messages(
            messages, "probes", "anchors", "chunks", "certain"
        )
        probes = np.sort(probes)
        # Every block is also probed by its own sender, so a hit requires at least two matching probes.
        is_hit = is_local_hit | _is_in(
            anchors.astype(np.int32), probes[~run_starts(probes)]
        )
        return response_channel.pack((chunk_ids[is_hit], anchors[is_hit]))

    requests = request_channel.deliver(
        chunked.mapInArrow(emit_probes_and_anchors, request_channel.schema)
    ).groupBy("receiver")
    return response_channel.deliver(
        requests.applyInArrow(match_anchors, response_channel.schema)
    ).withColumnRenamed("receiver", "chunk")


def _find_earliest_sources(
    chunked: DataFrame, hits: DataFrame, window: int, chunks: int, num_partitions: int
) -> DataFrame:
    """Return each chunk's windows that occur in an earlier document of another chunk, with their source locations."""
    request_channel, response_channel = (
        ShuffleChannel(num_receivers, (WINDOWS,))
        for num_receivers in (num_partitions, chunks)
    )

    def emit_windows(rows: pa.Table, chunk_hits: pa.Table) -> pa.Table:
        candidates = _CandidateWindows(
            rows, *unpack_messages(chunk_hits, "anchors"), window
        )
        prefix_sums = np.cumsum(np.append(np.uint64(0), candidates.blocks.hashes))
        starts = candidates.starts[candidates.earliest]
        partition_ids = _hash_partition(
            prefix_sums[starts + window] - prefix_sums[starts], num_partitions
        )
        return request_channel.pack(
            (partition_ids, candidates.fingerprints, *candidates.firsts)
        )

    def resolve_sources(messages: pa.Table) -> pa.Table:
        windows, doc_ids, positions, senders = unpack_messages(messages, *WINDOWS)
        codes = pc.dictionary_encode(pa.array(windows)).indices.to_numpy()
        first_ids = _min_per_group(codes, doc_ids)
        is_duplicate = doc_ids > first_ids
        locations = positions.astype(np.int64) << 32 | senders
        first_locations = _min_per_group(
            codes, np.where(is_duplicate, np.iinfo(np.int64).max, locations)
        )[is_duplicate]
        sources = (
            first_ids[is_duplicate],
            (first_locations >> 32).astype(np.int32),
            first_locations.astype(np.int32),
        )
        return response_channel.pack(
            (senders[is_duplicate], windows[is_duplicate], *sources)
        )

    requests = request_channel.deliver(
        _apply_per_chunk(chunked, hits, emit_windows, request_channel.schema)
    ).groupBy("receiver")
    return response_channel.deliver(
        requests.applyInArrow(resolve_sources, response_channel.schema)
    ).withColumnRenamed("receiver", "chunk")


def _verify_matches(
    chunked: DataFrame, news: DataFrame, window: int, chunks: int
) -> DataFrame:
    """Return each chunk's candidate matches, plus the source ``words`` for each failed (``denied``) request."""
    channel = ShuffleChannel(chunks, (CLAIMS, QUESTIONS))
    sent = _apply_per_chunk(
        chunked,
        news,
        lambda rows, messages: channel.pack(
            *_find_candidate_matches(rows, messages, window)
        ),
        channel.schema,
    )
    received = channel.deliver(sent).withColumnRenamed("receiver", "chunk")
    schema = StructType(
        [
            *received.select("chunk", *CLAIMS).schema,
            *StructType.fromDDL("denied int, words binary"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def verify_chunk(rows: pa.Table, messages: pa.Table) -> pa.Table:
        mismatches = pa.Table.from_pylist(
            list(_find_mismatches(rows, *unpack_messages(messages, *QUESTIONS))),
            arrow_schema,
        )
        matches = messages.select(["chunk", *CLAIMS]).filter(
            list_lengths(messages["row"]) > 0
        )
        return pa.concat_tables([mismatches, matches], promote_options="default")

    return _apply_per_chunk(chunked, received, verify_chunk, schema)


def _find_candidate_matches(
    rows: pa.Table, news: pa.Table, window: int
) -> tuple[Payload, Payload]:
    """Return the chunk's maximal fingerprint matches and one verification request per distinct source passage."""
    anchors, windows, *remote_sources = unpack_messages(news, "anchors", *WINDOWS)
    candidates = _CandidateWindows(rows, anchors, window)
    source_ids, source_starts, source_chunks = candidates.firsts
    remote_idx = lookup_indices(pa.array(windows), pa.array(candidates.fingerprints))
    source_ids[remote_idx], source_starts[remote_idx], source_chunks[remote_idx] = (
        remote_sources
    )

    duplicate_idx = np.flatnonzero(source_ids[candidates.codes] < candidates.doc_ids)
    starts = candidates.starts[duplicate_idx]
    row_idx = candidates.rows[duplicate_idx]
    codes = candidates.codes[duplicate_idx]
    # Within a match, the position and the source position both increase by one, so these keys are constant.
    steps = np.arange(len(duplicate_idx))
    run_keys = (
        row_idx,
        source_ids[codes],
        source_chunks[codes],
        starts - steps,
        source_starts[codes] - steps,
    )
    run_idx = np.flatnonzero(np.any([run_starts(key) for key in run_keys], axis=0))
    lengths = (np.diff(run_idx, append=len(duplicate_idx)) + window - 1).astype(
        np.int32
    )
    codes = codes[run_idx]
    passages = [
        lengths,
        source_ids[codes],
        source_starts[codes],
        *_hash_passages(candidates.blocks.words, starts[run_idx], lengths),
    ]

    senders = rows["chunk"].to_numpy()[row_idx[run_idx]]
    receivers = source_chunks[codes]
    request_ids = _first_occurrence_indices(receivers, *passages)
    matches = (
        senders,
        row_idx[run_idx].astype(np.int32),
        candidates.positions[duplicate_idx[run_idx]],
        *passages[:3],
        request_ids,
    )
    return matches, tuple(
        column[np.unique(request_ids)]
        for column in (receivers, senders, request_ids, *passages)
    )


def _find_mismatches(
    rows: pa.Table, senders: np.ndarray, request_ids: np.ndarray, *passages: np.ndarray
) -> Iterator[dict]:
    """Yield the actual source words for each request whose digest does not match this chunk's documents."""
    words = TokenizedTexts.of(rows["text"])
    spans_by_id = defaultdict(list)
    group_ids = _first_occurrence_indices(*passages)
    for doc_id, first_word, count in zip(
        rows["doc_id"].to_pylist(), words.firsts().tolist(), words.counts.tolist()
    ):
        spans_by_id[doc_id].append((first_word, count))
    distinct_idx = np.unique(group_ids)
    for group_id, length, doc_id, start, *digest in zip(
        distinct_idx, *(column[distinct_idx].tolist() for column in passages)
    ):
        source_passages = {
            _join_words(words, first_word + start, min(length, n - start))
            for first_word, n in spans_by_id[doc_id]
            if n > start
        }
        if tuple(digest) not in map(_hash_passage, source_passages):
            for request_idx, passage in product(
                np.flatnonzero(group_ids == group_id), source_passages
            ):
                yield {
                    "chunk": senders[request_idx],
                    "denied": request_ids[request_idx],
                    "words": passage,
                }


def _remove_matched_spans(rows: pa.Table, messages: pa.Table, window: int) -> pa.Table:
    words, matches = TokenizedTexts.of(rows["text"]), pa.table(
        dict(zip(CLAIMS, unpack_messages(messages, *CLAIMS)))
    )
    if len(mismatches := messages.filter(messages["denied"].is_valid())):
        matches = pa.Table.from_pylist(
            list(_trim_to_verified_matches(matches, mismatches, words, window)),
            matches.schema,
        )
    matches = matches.sort_by([("row", "ascending"), ("start", "ascending")])
    row_idx, starts, lengths = (
        matches[name].to_numpy() for name in ("row", "start", "length")
    )
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(words.firsts()[row_idx] + starts, lengths)] = True
    field_names = ["start", "length", "source_id", "source_start"]
    repeats = pa.StructArray.from_arrays(
        [to_contiguous(matches[name]) for name in field_names], field_names
    )
    return pa.table(
        {
            "row": rows["row"],
            "text": pc.if_else(
                rows["text"].is_valid(),
                _remove_words(words, is_removed).cast(pa.string()),
                None,
            ),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owners()[is_removed], minlength=len(rows)),
            "repeats": to_lists(repeats, np.bincount(row_idx, minlength=len(rows))),
        }
    )


def _trim_to_verified_matches(
    claims: pa.Table, mismatches: pa.Table, words: TokenizedTexts, window: int
) -> Iterator[dict]:
    """Yield the candidate matches, trimming any that failed verification to the windows that agree with the source."""
    first_words = words.firsts()
    source_words_by_request = defaultdict(list)
    for mismatch in mismatches.to_pylist():
        source_words_by_request[mismatch["denied"]].append(mismatch["words"].split())
    for candidate in claims.to_pylist():
        local_words = _join_words(
            words,
            first_words[candidate["row"]] + candidate["start"],
            candidate["length"],
        ).split()
        for source_words in source_words_by_request.get(
            candidate["question"], [local_words]
        ):
            is_equal = np.array(
                [False, *map(bytes.__eq__, local_words, source_words), False]
            )
            for begin, end in np.flatnonzero(np.diff(is_equal)).reshape(-1, 2).tolist():
                if end - begin >= window:
                    shifted_starts = {
                        name: candidate[name] + begin
                        for name in ("start", "source_start")
                    }
                    yield candidate | shifted_starts | {"length": end - begin}


def _join_words(words: TokenizedTexts, first_word: int, length: int) -> bytes:
    """Join ``length`` words with single spaces, starting at index ``first_word``."""
    return b" ".join(
        words.data[words.starts[first_word] : words.ends[first_word + length - 1]]
        .tobytes()
        .split()
    )


def _hash_passage(passage: bytes) -> tuple[int, int]:
    return struct.unpack_from("<2q", hashlib.sha256(passage).digest())


def _hash_passages(
    words: TokenizedTexts, first_words: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return both 64-bit halves of each passage's digest. Most passages are boilerplate, so digests are cached."""
    data = words.data.tobytes()
    cached_hash = cache(lambda passage: _hash_passage(b" ".join(passage.split())))
    bounds = zip(
        words.starts[first_words].tolist(),
        words.ends[first_words + lengths - 1].tolist(),
    )
    return (
        np.array([cached_hash(data[start:end]) for start, end in bounds], np.int64)
        .reshape(-1, 2)
        .T
    )


def _first_occurrence_indices(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row with the same values in all columns."""
    return first_occurrence_indices(
        np.stack(columns, axis=1).ravel(), np.full(len(columns[0]), len(columns))
    )


def _remove_words(words: TokenizedTexts, is_removed: np.ndarray) -> pa.Array:
    """Return the texts with the flagged words and their trailing whitespace removed."""
    removed_idx = np.flatnonzero(is_removed)
    row_idx = words.owners()[removed_idx]
    ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        words.offsets[row_idx + 1],
    )
    boundaries = np.concatenate(
        [
            [0],
            np.stack([words.starts[removed_idx], ends], axis=1).ravel(),
            [len(words.data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_bytes = np.bincount(
        row_idx + 1, ends - words.starts[removed_idx], len(words.offsets)
    ).astype(np.int64)
    return split_buffer(words.data[keep_mask], words.offsets - np.cumsum(removed_bytes))


def _hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each hash to a partition id using its upper 32 bits."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).astype(np.int32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set=pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(group_mins, group_ids, values)
    return group_mins[group_ids]
