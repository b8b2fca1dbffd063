"""Deterministic random samples and splits of exact size.

Rows are ordered by a seeded hash of their key, and a sample is the first rows in that order. It
therefore depends only on the keys and the seed, never on partitioning or retries. No global sort is
needed: a histogram of the hashes locates the cutoff row, and sampling becomes a plain filter. The key
columns must be non-null and together identify each row uniquely.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonebridge.plans.ordering import with_position

HASH_BITS = 60
HISTOGRAM_BITS = 10
MAX_RANKED_ROWS = 100_000
MAX_CLASSES = 64

QuotaFn = Callable[[dict[Any, int]], dict[Any, int]]


def random_sort_key(keys: Sequence[str], seed: int) -> Column:
    """Return a deterministic hash of the keys and seed, uniformly distributed in ``[0, 2 ** HASH_BITS)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - HASH_BITS)


def sample_n(rows: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    if n <= MAX_RANKED_ROWS // 100:
        return rows.orderBy(random_sort_key(keys, seed), *keys).limit(n)
    return rows.filter(
        _build_sample_predicate(
            rows, keys, seed, None, lambda sizes: dict.fromkeys(sizes, n)
        )
    )


def balance_classes(
    rows: DataFrame,
    keys: Sequence[str],
    max_per_class: int | None,
    seed: int,
    label: str = "label",
    classes: Sequence = (0, 1),
) -> DataFrame:
    """Downsample each of ``classes`` to the size of the smallest, capped at ``max_per_class`` if given."""

    def compute_quotas(sizes: dict[Any, int]) -> dict[Any, int]:
        min_size = min(sizes.get(name, 0) for name in classes)
        return dict.fromkeys(
            classes, min_size if max_per_class is None else min(min_size, max_per_class)
        )

    return rows.filter(_build_sample_predicate(rows, keys, seed, label, compute_quotas))


def split_random(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float,
    seed: int,
    stratify: str | None = None,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``ceil(test_share * n)`` rows and ``train`` for the rest.

    With ``stratify``, test rows are allocated across that column's classes by the largest remainder method.
    """

    def compute_quotas(sizes: dict[Any, int]) -> dict[Any, int]:
        total = sum(sizes.values())
        n_test = math.ceil(_to_fraction(test_share) * total)
        allocations = {
            name: divmod(n_test * size, total) for name, size in sizes.items()
        }
        n_unallocated = n_test - sum(base for base, _ in allocations.values())
        rounded_up = sorted(
            allocations, key=lambda name: (-allocations[name][1], name is None, name)
        )[:n_unallocated]
        return {
            name: base + (name in rounded_up) for name, (base, _) in allocations.items()
        }

    return rows.withColumn(
        "split",
        F.when(
            _build_sample_predicate(rows, keys, seed, stratify, compute_quotas), "test"
        ).otherwise("train"),
    )


def split_tail(
    rows: DataFrame, order_by: Sequence[str], valid_share: float
) -> DataFrame:
    """Add ``position`` in the given order, and ``split``: ``valid`` for the last rows, else ``train``."""
    numbered = with_position(rows, order_by)
    n_train = math.floor((1 - _to_fraction(valid_share)) * numbered.count())
    return numbered.withColumn(
        "split", F.when(F.col("position") < n_train, "train").otherwise("valid")
    )


def split_three_ways(
    rows: DataFrame,
    keys: Sequence[str],
    test_share: float,
    valid_share: float,
    seed: int,
) -> DataFrame:
    """Apply ``split_random``, then reassign ``valid_share`` of the train rows, rounded up, to ``valid``."""

    def compute_holdout_quotas(sizes: dict[Any, int]) -> dict[Any, int]:
        total = sum(sizes.values())
        n_train_valid = total - math.ceil(_to_fraction(test_share) * total)
        return dict.fromkeys(
            sizes, total - math.floor((1 - _to_fraction(valid_share)) * n_train_valid)
        )

    is_validation = (F.col("split") == "train") & _build_sample_predicate(
        rows, keys, seed, None, compute_holdout_quotas
    )
    train_test = split_random(rows, keys, test_share, seed)
    return train_test.withColumn(
        "split", F.when(is_validation, "valid").otherwise(F.col("split"))
    )


def _to_fraction(share: float) -> Fraction:
    """Convert ``share`` to its exact decimal value, so floating-point error cannot shift a rounded row count."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


@dataclass
class _CutoffSearch:
    """Tracks a class's cutoff row by its 1-based ``rank`` among the ``size`` rows whose hash starts with ``prefix``."""

    prefix: int
    rank: int
    size: int

    def narrow(self, histogram: dict[int, int]) -> None:
        for self.prefix, self.size in sorted(histogram.items()):
            if self.rank <= self.size:
                return
            self.rank -= self.size


def _build_sample_predicate(
    rows: DataFrame,
    keys: Sequence[str],
    seed: int,
    stratify: str | None,
    quota_fn: QuotaFn,
) -> Column:
    """Build a predicate that selects the sampled rows. ``quota_fn`` maps class sizes to per-class sample sizes."""
    sort_key = random_sort_key(keys, seed)
    group = F.lit("all") if stratify is None else F.col(stratify)
    hashed = rows.select(group.alias("_class"), sort_key.alias("_order"), *keys)

    shift = HASH_BITS - HISTOGRAM_BITS
    histograms = _histograms(hashed, shift)
    sizes = {name: sum(histogram.values()) for name, histogram in histograms.items()}
    quotas = quota_fn(sizes) if sizes else {}
    searches = {
        name: _CutoffSearch(0, min(n, sizes[name]), sizes[name])
        for name, n in quotas.items()
        if n > 0
    }
    if not searches:
        return F.lit(False)
    while True:
        for name, search in searches.items():
            search.narrow(histograms[name])
        prefixes = _value_for_class(
            F.col("_class"),
            {name: F.lit(search.prefix) for name, search in searches.items()},
        )
        candidates = hashed.filter(F.shiftright("_order", shift) == prefixes)
        if shift == 0 or all(
            search.size <= MAX_RANKED_ROWS for search in searches.values()
        ):
            break
        shift -= HISTOGRAM_BITS
        histograms = _histograms(candidates, shift)

    ranks = _value_for_class(
        F.col("_class"), {name: F.lit(search.rank) for name, search in searches.items()}
    )
    ranked = candidates.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy("_class").orderBy("_order", *keys)),
    )
    cutoff_rows = ranked.filter(F.col("_rank") == ranks).collect()
    row_key = F.struct(sort_key.alias("_order"), *keys)
    columns = ["_order", *keys]
    return _value_for_class(
        group,
        {
            row["_class"]: row_key
            <= F.struct(*(F.lit(row[c]).alias(c) for c in columns))
            for row in cutoff_rows
        },
    )


def _histograms(hashed: DataFrame, shift: int) -> dict[Any, dict[int, int]]:
    max_buckets = MAX_CLASSES << HISTOGRAM_BITS
    buckets = (
        hashed.groupBy("_class", F.shiftright("_order", shift))
        .count()
        .take(max_buckets + 1)
    )
    histograms = defaultdict(dict)
    for name, prefix, size in buckets:
        histograms[name][prefix] = size
    if len(histograms) > MAX_CLASSES:
        raise ValueError(f"cannot draw by class from more than {MAX_CLASSES} classes")
    return histograms


def _value_for_class(group: Column, values: dict[Any, Column]) -> Column:
    return F.coalesce(
        *(F.when(group.eqNullSafe(name), value) for name, value in values.items())
    )
