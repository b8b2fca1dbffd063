"""Mix sources to target weights with a per-source epoch cap, using only built-in Spark expressions.

The budget is allocated to sources by weight using water-filling: a source that exceeds its cap is clamped, and the
excess is redistributed until all sources are within their caps. Each document is repeated for its source's whole
number of epochs, plus once more if its sample key (``lot``, a seeded hash) is at most the source's cutoff (``cut``).
The cutoff comes from cumulative word counts rather than a sampling probability, so each source meets its target to
within half a document.

Only aggregates and the sample keys near each cutoff are shuffled, so a dominant source does not become a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.plans.sizing import broadcast_if_small
from tonebridge.plans.workspace import materialize

SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``budget`` times the corpus word count, with each source capped at ``max_epochs`` epochs.

    To measure size in another unit, such as tokens, set ``size_column`` to the integer column that holds it.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    size_column: str | None = None

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs >= 0):
            raise ValueError("the budget and the epochs must not be negative")


def document_sizes(
    documents: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Materialize ``doc_id, source, size``. Size is the word count, split on ASCII whitespace, or 0 for null text.

    If ``settings.size_column`` is set, the text is not read, and null or negative sizes are treated as 0.
    """
    return materialize(
        documents.select("doc_id", "source", _size(settings).alias("size"))
    )


def weights_by_size(doc_sizes: DataFrame, exponent: float) -> DataFrame:
    """Return ``source, weight``, where the weight is the source's size raised to ``exponent``.

    An exponent of 1 keeps the original proportions, 0 weights all sources equally, and values in between upweight
    small languages or domains. Sources with no words are omitted.
    """
    source_sizes = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > 0)
    )
    return source_sizes.select("source", F.pow("size", float(exponent)).alias("weight"))


def round_robin_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources = (
        doc_sizes.select("source")
        .distinct()
        .repartitionByRange(order)
        .sortWithinPartitions(order)
    )
    sources = materialize(
        sources.withColumns(
            {"range": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
        )
    )
    # Only one row per partition is collected to the driver.
    offsets, n_rows = {}, 0
    for part_id, count, first_row in sorted(
        sources.groupBy("range").agg(F.count("*"), F.min("row")).collect()
    ):
        offsets[part_id], n_rows = n_rows - first_row, n_rows + count
    offset_array = F.lit(
        [
            offsets.get(part_id, 0) % len(weights)
            for part_id in range(max(offsets, default=0) + 1)
        ]
    )
    weight_idx = (F.col("row") + F.get(offset_array, "range")) % len(weights)
    return sources.select(
        "source",
        F.get(F.lit(list(map(float, weights))), weight_idx.cast("int")).alias("weight"),
    )


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return each source's target word count as ``source, n_documents, source_size, weight, target``.

    Sources with a missing, null or non-positive weight get a target of 0. Multiple weights for a source are summed.
    If all remaining sources reach their caps, the mix stays under budget.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
    )
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(_join_on_source(totals, source_weights).fillna(0.0, "weight"))
    weight = F.col("weight")
    cap = F.col("source_size") * float(settings.max_epochs)

    # The water-filling level is in words per unit of weight. It only increases, so a capped source stays capped.
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = settings.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped & (weight > 0), weight))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def mixing_plan(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the sampling plan as ``source, source_size, target, epochs, cut``.

    Each document is sampled ``epochs`` times, plus once more if its sample key is at most ``cut``.

    The ``n`` sample keys of a source are split into about ``sqrt(n)`` range buckets. A cumulative sum over the buckets
    finds the one where the target is reached, and a cumulative sum within that bucket finds the cutoff.
    """
    targets = source_targets(doc_sizes, weights, settings)
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    remainder = (F.col("target") - F.col("epochs") * F.col("source_size")).alias(
        "wanted"
    )
    bucket_width = F.ceil(2.0**SAMPLE_KEY_BITS / F.sqrt("n_documents")).alias("width")
    keyed = _join_on_source(
        doc_sizes, broadcast_if_small(targets.select("source", remainder, bucket_width))
    )
    keyed = keyed.withColumn("lot", _lot(settings)).withColumn(
        "start", F.col("lot") - F.col("lot") % F.col("width")
    )

    buckets = broadcast_if_small(
        materialize(
            _find_cumulative_cutoff(keyed, "start").toDF(
                "source", "chosen", "size", "rest"
            )
        )
    )
    candidates = _join_on_source(keyed, buckets.drop("size")).filter(
        F.col("start") == F.col("chosen")
    )
    boundary = _find_cumulative_cutoff(
        candidates.withColumn("wanted", F.col("rest")), "lot"
    )
    # Include the boundary document unless excluding it gets closer to the target.
    cutoffs = boundary.select(
        "source",
        (F.col("lot") - (2 * F.col("wanted") < F.col("size")).cast("int")).alias("cut"),
    )
    plan = _join_on_source(
        targets.select("source", "source_size", "target", "epochs"), cutoffs
    )
    return materialize(plan.withColumn("cut", F.coalesce("cut", F.lit(-1))))


def compute_mix_amounts(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the copy count and sampled size for each row of ``document_sizes``.

    The output columns are ``doc_id, size, source_size, target, taken, source, copies``.

    ``weights`` has columns ``source`` and ``weight``. Null is treated as a regular source. The result is deterministic
    for the given rows and settings. Rows with the same id (including null) and size are counted separately but share
    a sample key, so they get the same number of copies. Empty input returns no rows.
    """
    joined = _join_on_source(
        doc_sizes, broadcast_if_small(mixing_plan(doc_sizes, weights, settings))
    )
    sampled_size = (_copy_count(settings) * F.col("size")).alias("taken")
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        _copy_count(settings).alias("copies"),
    )


def mix_report(amounts: DataFrame) -> DataFrame:
    """Summarize ``compute_mix_amounts`` by source: size, target, sampled words, effective epochs and document counts.

    ``n_left_out`` counts the documents that are never sampled. ``epochs`` is null for a source with no words.
    """
    return amounts.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken"),
        F.try_divide(F.sum("taken"), "source_size").alias("epochs"),
        F.count("*").alias("n_documents"),
        F.count_if(F.col("copies") == 0).alias("n_left_out"),
    )


def mix(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Repeat each row of ``documents`` by its copy count from ``compute_mix_amounts``. Texts are never truncated.

    All columns are kept. Adds ``epoch``, the zero-based copy index, replacing any existing column of that name.
    """
    return _explode_epochs(documents.drop("epoch"), weights, settings).select(
        "row.*", "epoch"
    )


def interleave(
    documents: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the output of ``mix`` with ``progress``, each copy's position in the training run, in [0, 1).

    Each source's epochs run consecutively, each in a new seeded order, and are spread evenly over the run. Every part
    of the run therefore has roughly the proportions of the mix, and no document repeats until its source's current
    epoch is complete. Any existing ``progress`` column is replaced. The output is not sorted: use
    ``floor(progress * n)`` to split the run into ``n`` shards.
    """
    epoch, epochs = F.col("epoch"), F.col("epochs")
    # The final partial epoch contains only the sample keys up to the cutoff, so it is ordered by those unsalted keys.
    sort_key = F.when(epoch < epochs, _lot(settings, "epoch")).otherwise(_lot(settings))
    progress = (epoch + sort_key / 2.0**SAMPLE_KEY_BITS) / (
        epochs + (F.col("cut") + 1) / 2.0**SAMPLE_KEY_BITS
    )
    clamped = F.least(progress, F.lit(math.nextafter(1.0, 0.0))).alias("progress")
    return _explode_epochs(
        documents.drop("epoch", "progress"), weights, settings
    ).select("row.*", "epoch", clamped)


def _explode_epochs(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    plan = broadcast_if_small(
        mixing_plan(document_sizes(documents, settings), weights, settings)
    )
    rows = documents.select(
        "doc_id", "source", _size(settings).alias("size"), F.struct("*").alias("row")
    )
    epochs = F.posexplode(
        F.array_repeat(F.lit(0), _copy_count(settings).cast("int"))
    ).alias("epoch", "unused")
    return _join_on_source(rows, plan).select("*", epochs)


def _size(settings: MixSettings) -> Column:
    size = (
        F.col(settings.size_column)
        if settings.size_column
        else F.regexp_count("text", F.lit(r"\S+"))
    )
    return F.greatest(size.cast("long"), F.lit(0))


def _lot(settings: MixSettings, *salt_cols: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", "size", *salt_cols),
        64 - SAMPLE_KEY_BITS,
    )


def _copy_count(settings: MixSettings) -> Column:
    return F.col("epochs") + (_lot(settings) <= F.col("cut")).cast("int")


def _join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    joined = df.join(
        lookup_df.withColumnRenamed("source", "_source"),
        F.expr("source <=> _source"),
        "left",
    )
    return joined.drop("_source")


def _find_cumulative_cutoff(df: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` at which each source's cumulative size reaches ``wanted``.

    The result also has that key's total ``size`` and, as ``wanted``, the amount still needed from it.
    """
    key_sizes = df.groupBy("source", "wanted", key).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(key)
    ) - F.col("size")
    remaining = key_sizes.select(
        "source", key, "size", (F.col("wanted") - preceding_size).alias("wanted")
    )
    return remaining.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("size")))
