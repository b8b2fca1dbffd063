"""Pack tokenized documents into training sequences using bounded-space online best-fit.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
The pieces are partitioned into shards, and each shard streams through a fixed number of open bins (Csirik and Johnson,
"Bounded Space On-Line Bin Packing: Best Is Better than First", 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonebridge.llm.bpe import ID_BYTES, token_count

OPEN_BINS = 2_048
DOCUMENTS_PER_SHARD = 32_768
# Beyond this limit, shards grow instead. Shard size does not affect task memory.
MAX_SHARDS = 1 << 16
BIN_NUMBER_BITS = 40
PLACEMENT_SCHEMA = StructType().add("sequence_id", "long").add("offset", "long")


class OpenBins:
    """At most ``limit`` open bins, indexed by free space. Bit ``f`` of ``spaces`` is set if a bin has ``f`` free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.by_space: dict[int, list[int]] = {}
        self.spaces = self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit open bin, or a new bin if none fits, and return the bin id and offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must hold 1 to {self.capacity} tokens, not {length}"
            )
        if self.spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            bin_id, free_space, self.made = self.made, self.capacity, self.made + 1
        if remaining := free_space - length:
            self.by_space.setdefault(remaining, []).append(bin_id)
            self.spaces |= 1 << remaining
            self.open += 1
        if self.open > self.limit:
            self._take_tightest(0)
        return bin_id, self.capacity - free_space

    def _take_tightest(self, min_space: int) -> tuple[int, int]:
        """Remove the fullest bin with at least ``min_space`` free, and return its id and free space."""
        fit_mask = self.spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.by_space[free_space].pop()
        if not self.by_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space


def split_into_pieces(encoded: DataFrame, capacity: int, end_id: int) -> DataFrame:
    """Split the documents in ``encoded`` (``doc_id, ids``) into ``doc_id, piece, start, length, ids`` rows.

    ``end_id`` is appended to each row's ids, treating null as empty. Rows longer than ``capacity`` are split into
    pieces of that length, of which the first may be shorter. ``start`` is the piece's token offset in the document.
    """
    terminated_ids = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(end_id.to_bytes(ID_BYTES, "little"))
    )
    terminated = encoded.select("doc_id", terminated_ids.alias("ids")).withColumn(
        "total", token_count("ids")
    )
    end_offsets = F.sequence(
        (F.col("total") - 1) % capacity + 1,
        F.col("total"),
        F.lit(capacity).cast("long"),
    )
    length = F.least("end", F.lit(capacity))
    start = F.col("end") - length
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    exploded = terminated.select(
        "doc_id", "ids", F.posexplode_outer(end_offsets).alias("piece", "end")
    )
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, documents: int, open_bins: int = OPEN_BINS
) -> DataFrame:
    """Assign every row of ``pieces`` (``doc_id, piece, length``) a ``sequence_id`` and an ``offset`` within it.

    Offsets are contiguous from 0, and no sequence exceeds ``capacity``. Existing columns with these two names are
    replaced; all others are preserved. Duplicate rows and rows with a null id are packed like any other.

    ``documents`` is an approximate document count, used to set the number of shards without encoding the corpus
    twice. Each shard is processed in rounds of about ``open_bins`` documents, longest piece first, so bins partly
    filled by long pieces are still open when the short ones arrive. The order is deterministic, so a retried task
    produces the same packing.
    """
    pieces = pieces.drop(*PLACEMENT_SCHEMA.names)
    num_shards = min(max(math.ceil(documents / DOCUMENTS_PER_SHARD), 1), MAX_SHARDS)
    num_rounds = max(round(documents / num_shards / open_bins), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        first_id = TaskContext.get().partitionId() << BIN_NUMBER_BITS
        for batch in batches:
            placements = np.array(
                [bins.place(length) for length in batch["length"].to_pylist()], np.int64
            ).reshape(-1, 2)
            placed = batch.append_column(
                "sequence_id", pa.array(first_id + placements[:, 0])
            )
            yield placed.append_column("offset", pa.array(placements[:, 1]))

    round_id = F.pmod(F.xxhash64("doc_id"), num_rounds)
    row_hash = F.xxhash64(
        *(pieces[index].cast("string") for index in range(len(pieces.columns)))
    )
    return (
        pieces.repartition(num_shards, "doc_id", "piece")
        .sortWithinPartitions(round_id, F.desc("length"), "doc_id", "piece", row_hash)
        .mapInArrow(pack_partition, StructType([*pieces.schema, *PLACEMENT_SCHEMA]))
    )


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, doc_ids, offsets``: each sequence's tokens, plus each piece's document and offset."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
