"""Near-duplicate document clustering with MinHash LSH, sequential Bayesian pruning, and exact verification.

Documents that match on a band share a *bucket*. A bucket may hold a third of the corpus, so its pairs are never
materialized. Instead:

1. Deduplicate identical texts.
2. Assign every text with a candidate to a *primary bucket* (``home``): a size-bounded split of its largest bucket. A
   task compares the texts of a primary bucket with each other and with any *probes* (texts from other primary
   buckets), and emits only edges that merge two groups.
3. Probe the primary buckets of each bucket's members with one representative text. This connects most of any true
   group in linear time.
4. Compare the *minority members*, which are outside their bucket's largest group, with the rest of the bucket, in
   tiles and by signature only. Each then probes the primary buckets where a candidate passes the Bayesian test.
5. Pages generated from one template are nearly all minority members. Where there are many, count their shingles first
   and keep only texts that overlap enough with other groups to have a match (see ``overlap_bounds``).

Every candidate pair is therefore either checked, already connected, or known to be below the threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonebridge.llm.components import connected_components
from tonebridge.llm.minhash import Similarity
from tonebridge.llm.overlap_bounds import filter_candidate_members
from tonebridge.llm.words import release_memory, compute_text_slices
from tonebridge.plans.arrays import from_matrix, pieces, concat_ranges, to_matrix
from tonebridge.plans.sizing import (
    broadcast_if_small,
    disable_broadcast,
    shuffle_partition_count,
)
from tonebridge.plans.workspace import materialize, prepare_for_skew_join

# Target size of a primary bucket in texts or shingles, whichever limit is reached first.
HOME_TEXTS, HOME_SHINGLES = 256, 500_000
TILE_SIDE = 512
# A bucket is hot if its minority member count exceeds this fraction of TILE_SIDE and its size exceeds HOME_TEXTS.
CROWD_SHARE = 1 / 8
PAIRS_AT_ONCE = 1 << 16


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Documents are connected if their full shingle sets are similar. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Null texts and texts without words match nothing. Neither do rows
    with a null id, which are kept with a null ``component_id``. Duplicate rows all get the same result. An id
    identifies one document, so different texts that have the same minimum id end up in one group. Each text is
    loaded in full regardless of length, using tens of times its size in memory. Empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signatures = materialize(_compute_signatures(texts, similarity))
    is_matchable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    agg_exprs = (
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
    )
    distinct_texts = materialize(
        signatures.filter(is_matchable).groupBy("digest").agg(*agg_exprs),
        free_shuffles=True,
    )

    groups = _find_components(texts, distinct_texts, similarity)
    digest_groups = _with_group(
        distinct_texts.select("digest", "doc_id"), groups
    ).select("digest", "group")
    component = F.when(is_matchable, F.col("group")).otherwise(F.col("doc_id"))
    return signatures.join(disable_broadcast(digest_groups), "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``near_duplicate_groups``, plus all rows with a null id.

    If several rows share a kept id, keep the one whose text sorts last (nulls first); the other columns break ties.
    """
    doc_status = (
        near_duplicate_groups(documents, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    doc_status = doc_status.agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
    affected_ids = materialize(
        doc_status.filter(~F.col("kept") | (F.col("rows") > 1)), free_shuffles=True
    )

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return documents.alias("row").join(
            ids.alias("id"), F.col("row.doc_id") == F.col("id.doc_id"), how
        )

    unaffected_rows = join_on_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_rows
    duplicate_rows = join_on_ids(duplicate_ids, "left_semi").select(
        "doc_id", "text", F.struct("*").alias("whole")
    )
    last_row = F.max_by("whole", F.struct("text", F.col("whole").cast("string"))).alias(
        "whole"
    )
    return unaffected_rows.union(
        duplicate_rows.groupBy("doc_id").agg(last_row).select("whole.*")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[rows]
            for batch in batches
            for rows in compute_text_slices(batch["text"])
        ):
            shingle_counts, signatures = similarity.sign(batch["text"])
            with_counts = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(shingle_counts)
            )
            yield with_counts.append_column("signature", from_matrix(signatures))
        release_memory()

    schema = "doc_id long, digest binary, n_shingles long, signature array<long>"
    return texts.select("doc_id", _text_digest(), "text").mapInArrow(
        minhash_batches, schema
    )


def _find_components(
    texts: DataFrame, distinct_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node, component`` for the distinct texts that have at least one near-duplicate."""
    members = materialize(_bucket_members(distinct_texts), free_shuffles=True)
    primary_buckets = broadcast_if_small(materialize(_assign_primary_buckets(members)))
    members = members.join(primary_buckets, "doc_id")

    assigned = (
        texts.join(primary_buckets, "doc_id")
        .select("*", _text_digest())
        .dropDuplicates(["doc_id", "digest"])
    )
    signatures = distinct_texts.join(primary_buckets, "doc_id", "left_semi").drop(
        "n_shingles"
    )
    candidates = materialize(
        assigned.join(disable_broadcast(signatures), ["doc_id", "digest"]),
        free_shuffles=True,
    )

    probes = materialize(
        members.select(F.col("envoy").alias("doc_id"), "home").distinct()
    )
    singletons = candidates.withColumn("group", F.col("doc_id"))
    groups = connected_components(
        _verify_candidates(singletons, probes, similarity, among_hosts=True)
    )

    probes = materialize(
        _find_cross_bucket_probes(_with_group(members, groups), candidates, similarity),
        free_shuffles=True,
    )
    edges = _verify_candidates(
        _with_group(candidates, groups), probes, similarity, among_hosts=False
    )
    return connected_components(edges.union(groups))


def _bucket_members(distinct_texts: DataFrame) -> DataFrame:
    """Return ``bucket, band, doc_id, n_shingles, size, envoy`` for buckets with more than one text.

    Each bucket picks its own representative (``envoy``), so a text is compared with many members of its group.
    """
    bands = distinct_texts.select(
        "doc_id", "n_shingles", F.posexplode("signature").alias("band", "minima")
    )
    members = bands.select(
        F.xxhash64("band", "minima").alias("bucket"), "band", "doc_id", "n_shingles"
    )
    representative = F.min_by("doc_id", F.hash("band", "doc_id"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), representative.alias("envoy")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1), free_shuffles=True)
    return members.join(disable_broadcast(shared_buckets), "bucket")


def _assign_primary_buckets(members: DataFrame) -> DataFrame:
    """Return ``doc_id, home``, assigning each text to its largest bucket, salted into splits of bounded size."""
    largest = F.max(F.struct("size", "bucket", "n_shingles")).alias("largest")
    assigned = (
        members.groupBy("doc_id")
        .agg(largest)
        .select("doc_id", "largest.bucket", "largest.n_shingles")
    )
    num_splits = F.ceil(
        F.greatest(F.count("*") / HOME_TEXTS, F.sum("n_shingles") / HOME_SHINGLES)
    )
    split_counts = prepare_for_skew_join(
        assigned.groupBy("bucket").agg(num_splits.alias("rooms"))
    )
    primary_bucket = F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id"), F.col("rooms")))
    return assigned.join(split_counts, "bucket").select(
        "doc_id", primary_bucket.alias("home")
    )


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    joined = rows.join(
        disable_broadcast(groups.toDF("doc_id", "group")), "doc_id", "left"
    )
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _build_comparison_batches(residents: DataFrame, probes: DataFrame) -> DataFrame:
    """Return build and probe rows for each primary bucket in ``probes`` (``doc_id, home``), salted to limit skew."""
    batch_counts = prepare_for_skew_join(
        probes.groupBy("home").agg(F.ceil(F.count("*") / HOME_TEXTS).alias("sittings"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("sittings") - 1))
    salt = F.pmod(F.hash("doc_id"), F.col("sittings"))
    build_rows = residents.join(batch_counts, "home").select(
        "*", all_salts.alias("sitting"), F.lit(False).alias("visiting")
    )
    routed = disable_broadcast(residents.withColumnRenamed("home", "own")).join(
        probes.join(batch_counts, "home"), "doc_id"
    )
    probe_rows = routed.filter(F.col("home") != F.col("own")).drop("own")
    return build_rows.unionByName(
        probe_rows.withColumns({"sitting": salt, "visiting": F.lit(True)})
    )


def _verify_candidates(
    residents: DataFrame, probes: DataFrame, similarity: Similarity, among_hosts: bool
) -> DataFrame:
    """Return verified edges ``a, b`` between groups. A task buffers one primary bucket and streams its probes."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = bucket = None
        for batch in batches:
            edges = []
            signatures = to_matrix(batch["signature"], similarity.bands)
            columns = (
                batch[name].to_pylist()
                for name in ("home", "visiting", "guest", "group")
            )
            for key, is_external, is_probe, group, text, signature in zip(
                *columns, map(str, batch["text"]), signatures
            ):
                if key != current_key:
                    current_key, bucket = key, _PrimaryBucket(similarity)
                if is_probe:
                    edges += [
                        (group, other)
                        for other in bucket.introduce(text, signature, group)
                    ]
                if not is_external:
                    bucket.admit(text, signature, group)
            endpoints = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    should_probe = F.col("visiting") | (F.lit(among_hosts) & (F.col("sitting") == 0))
    # Range partitioning balances row counts; hashing would occasionally give one task several full primary buckets.
    return (
        _build_comparison_batches(residents, probes)
        .withColumns({"home": F.xxhash64("home", "sitting"), "guest": should_probe})
        .select("home", "visiting", "guest", "group", "text", "signature")
        .repartitionByRange(shuffle_partition_count(residents.sparkSession), "home")
        .sortWithinPartitions("home", "visiting", "group")
        .mapInArrow(find_edges, "a long, b long")
    )


class _PrimaryBucket:
    """In-memory index of one primary bucket's texts, each labelled with a group it is known to be connected to."""

    def __init__(self, similarity: Similarity) -> None:
        self.similarity, self.texts = similarity, []
        self.groups = np.empty(0, np.int64)
        # The last row is reserved for the probe's signature.
        self.signatures = np.empty((1, similarity.bands), np.int64)
        # An indexed text's shingles get ids lazily, on its first exact check. Id 0 means an unknown shingle.
        self.numbers = {}
        self.unused = itertools.count(1)
        self.sets = {}

    def admit(self, text: str, signature: np.ndarray, group: int) -> None:
        self.texts.append(text)
        self.groups = np.append(self.groups, group)
        self.signatures = np.vstack([self.signatures[:-1], signature, signature])

    def introduce(self, text: str, signature: np.ndarray, group: int) -> list[int]:
        """Merge every other group with a text matching this probe into ``group``, and return the merged group ids."""
        self.signatures[-1] = signature
        band_matches = np.flatnonzero(
            (self.signatures[:-1] == signature).any(axis=1) & (self.groups != group)
        )
        candidates = band_matches[
            self.similarity.plausible(
                self.signatures, band_matches, np.full(len(band_matches), -1)
            )
        ]
        if not len(candidates):
            return []
        shingles = self.similarity.shingle_set(text)
        merged_groups = []
        # Check the best candidate first, since a match usually makes the remaining checks unnecessary.
        for indices in (candidates[:1], candidates[1:]):
            if len(indices := indices[self.groups[indices] != group]):
                for other in sorted(
                    set(
                        self.groups[
                            indices[self._alike(shingles, indices.tolist())]
                        ].tolist()
                    )
                ):
                    self.groups[self.groups == other] = group
                    merged_groups.append(other)
        return merged_groups

    def _alike(self, shingles: set[bytes], indices: list[int]) -> np.ndarray:
        for index in set(indices) - self.sets.keys():
            candidate_shingles = self.similarity.shingle_set(self.texts[index])
            self.sets[index] = np.fromiter(
                map(self.numbers.setdefault, candidate_shingles, self.unused), np.intp
            )
        in_probe = np.zeros(next(self.unused), bool)
        in_probe[
            np.fromiter(map(self.numbers.get, shingles, itertools.repeat(0)), np.intp)
        ] = True
        sets = [self.sets[index] for index in indices]
        sizes = np.fromiter(map(len, sets), np.int64)
        overlaps = np.add.reduceat(
            in_probe[np.concatenate(sets)], np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return self.similarity.alike(overlaps, len(shingles), sizes)


def _find_cross_bucket_probes(
    members: DataFrame, residents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``doc_id, home`` for each primary bucket where a text has a plausible candidate from another group."""
    members = materialize(
        members.select("bucket", "band", "doc_id", "n_shingles", "home", "group")
    )
    members = _with_seekers(members, residents, similarity)

    # A bucket's tiles form a grid. Replicate each probe across one row and every member down one column.
    num_rows, num_columns = (
        F.ceil(F.col(name) / TILE_SIDE) for name in ("n_seekers", "n_members")
    )
    is_probe = F.col("seeker")
    row = F.pmod(F.xxhash64("doc_id"), num_rows)
    column = F.pmod(F.xxhash64("doc_id"), num_columns)
    column_cells = F.sequence(
        column, column + (num_rows - 1) * num_columns, num_columns
    )
    row_cells = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiled = (
        members.join(
            disable_broadcast(residents.select("doc_id", "signature")), "doc_id"
        )
        .withColumn(
            "cell",
            F.explode(
                F.when(is_probe, F.array_union(column_cells, row_cells)).otherwise(
                    column_cells
                )
            ),
        )
        .select(
            F.xxhash64("bucket", "cell").alias("tile"),
            is_probe,
            (is_probe & (F.floor(F.col("cell") / num_columns) == row)).alias("seeking"),
            (F.col("cell") % num_columns == column).alias("waiting"),
            *("band", "doc_id", "home", "group", "signature"),
        )
    )

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from _screen_tiles(tiles, similarity)

    partitioned = tiled.repartition(
        shuffle_partition_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(screen_batches, "doc_id long, home long").distinct()


def _with_seekers(
    members: DataFrame, residents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return members of buckets that may have more edges, adding ``seeker``, ``n_seekers`` and ``n_members``.

    Each such edge has a minority member at one end and a ``tight`` smaller text, so either set can serve as the probes.
    """
    group_sizes = members.groupBy("bucket", "group").count().groupBy("bucket")
    counts = (F.sum("count") - F.max("count")).alias("n_seekers"), F.sum("count").alias(
        "n_members"
    )
    mixed_buckets = materialize(
        group_sizes.agg(F.max_by("group", "count").alias("main"), *counts).filter(
            F.col("n_seekers") > 0
        )
    )
    flagged = members.join(disable_broadcast(mixed_buckets), "bucket").withColumn(
        "seeker", F.col("group") != F.col("main")
    )
    is_hot = (F.col("n_seekers") > CROWD_SHARE * TILE_SIDE) & (
        F.col("n_members") > HOME_TEXTS
    )
    if mixed_buckets.filter(is_hot).isEmpty():
        return flagged

    candidates = filter_candidate_members(
        flagged.filter(is_hot).drop("n_seekers", "n_members"), residents, similarity
    )
    num_minority = F.count_if("seeker")
    num_tight = F.count_if("tight")
    counts = F.least(num_minority, num_tight).alias("n_seekers"), F.count("*").alias(
        "n_members"
    )
    stats = (
        candidates.groupBy("bucket")
        .agg((num_tight < num_minority).alias("by_tight"), *counts)
        .filter(F.col("n_seekers") > 0)
    )
    is_probe = F.when(F.col("by_tight"), F.col("tight")).otherwise(F.col("seeker"))
    pruned = candidates.join(prepare_for_skew_join(stats), "bucket").withColumn(
        "seeker", is_probe
    )
    return flagged.filter(~is_hot).unionByName(pruned.select(flagged.columns))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile, so that no tile is split."""
    pending = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        if last_tile_start := np.searchsorted(tiles, tiles[-1]):
            yield pa.Table.from_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _screen_tiles(rows: pa.Table, similarity: Similarity) -> Iterator[pa.RecordBatch]:
    tile, is_probe, probe_mask, build_mask, band, doc_id, primary_bucket, group = (
        column.to_numpy() for column in rows.columns[:-1]
    )
    signatures = to_matrix(rows["signature"], similarity.bands)
    probe_rows = np.flatnonzero(probe_mask)
    build_rows = np.flatnonzero(build_mask)
    starts, ends = (
        np.searchsorted(tile[build_rows], tile[probe_rows], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    by_band = np.ascontiguousarray(signatures.T)
    for chunk in pieces(counts, PAIRS_AT_ONCE):
        left = np.repeat(probe_rows[chunk], counts[chunk])
        right = build_rows[concat_ranges(starts[chunk], counts[chunk])]
        # Deduplicate probe-probe pairs, which appear twice, and skip pairs already compared in their primary bucket.
        mask = np.where(
            is_probe[right], group[right] < group[left], group[right] != group[left]
        )
        mask &= primary_bucket[right] != primary_bucket[left]
        left, right = left[mask], right[mask]
        # Keep each pair only in its first matching band.
        for earlier_band, band_hashes in enumerate(
            by_band[: band[probe_rows[chunk]].max()]
        ):
            mask = (band_hashes[left] != band_hashes[right]) | (
                band[left] <= earlier_band
            )
            left, right = left[mask], right[mask]
        mask = similarity.plausible(signatures, left, right)
        probes = pa.table(
            {"doc_id": doc_id[left[mask]], "home": primary_bucket[right[mask]]}
        )
        yield from probes.group_by(probes.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
