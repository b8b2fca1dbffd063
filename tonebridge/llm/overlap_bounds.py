"""Prune near-duplicate candidates using shingle counts, without pairwise comparisons.

A text's overlap with another group is limited to its shingles that appear in any other group. If ``s`` of its ``n``
shingles do, then at threshold ``t`` it can only match a text with at most ``s * (1 + t) / t - n`` shingles. This is its
*size bound* (``room``). Each text in a match is within the other's bound, so the smaller one is also within its own and
is flagged ``tight``. Pages that share a template but have enough unique words are not ``tight``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonebridge.llm.minhash import Similarity
from tonebridge.llm.words import map_text_slices
from tonebridge.plans.arrays import to_lists
from tonebridge.plans.sizing import (
    broadcast_if_small,
    disable_broadcast,
    shuffle_partition_count,
)
from tonebridge.plans.workspace import materialize, prepare_for_skew_join


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``members`` (``bucket, doc_id, n_shingles, group``) that could match another group in their bucket.

    Adds a ``tight`` column. The bound is exact, so there are no false negatives.
    """
    members = materialize(members)
    groups = broadcast_if_small(
        materialize(members.select("doc_id", "group").distinct())
    )
    shared_counts = _count_shared_shingles(
        texts.select("doc_id", "text").join(groups, "doc_id"), similarity
    )
    size = F.col("n_shingles")
    size_bound = F.col("room")
    max_combined_size = F.expr(
        f"shareable * {100 + similarity.percent} div {similarity.percent}"
    )
    with_bounds = members.join(disable_broadcast(shared_counts), "doc_id").withColumn(
        "room", max_combined_size - size
    )
    stats = prepare_for_skew_join(
        with_bounds.groupBy("bucket").agg(
            F.min(size).alias("smallest"), F.max(size_bound).alias("roomiest")
        )
    )
    candidates = with_bounds.join(stats, "bucket").filter(
        (size_bound >= F.col("smallest")) & (size <= F.col("roomiest"))
    )
    return materialize(
        candidates.select(*members.columns, (size <= size_bound).alias("tight"))
    )


def _count_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id, shareable``: each text's count of shingles also found in another ``group``, if nonzero."""

    def hash_shingles(chunk: pa.Array) -> pa.Array:
        hashes, counts = similarity.shingle_hashes(chunk)
        return to_lists(hashes.view(np.int64), counts)

    shingles = F.array_distinct(map_text_slices("text", hash_shingles, "array<long>"))
    doc_shingles = texts.repartition(
        shuffle_partition_count(texts.sparkSession), "doc_id"
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "group", F.explode_outer(shingles).alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    cross_group_shingles = materialize(
        shingle_flags.filter("several").select("shingle"), free_shuffles=True
    )
    shared = doc_shingles.join(broadcast_if_small(cross_group_shingles), "shingle")
    return materialize(
        shared.groupBy("doc_id").agg(F.count("*").alias("shareable")),
        free_shuffles=True,
    )
