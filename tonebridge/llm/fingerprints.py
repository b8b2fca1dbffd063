"""Document fingerprints that ignore paragraph order and can be updated incrementally without the document.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of those vectors modulo
2**32 (Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). The fingerprint of two combined
texts is therefore the sum of their fingerprints. A paragraph's values are signed and much smaller than the modulus,
so the sum is also a linear sketch: inner products of fingerprints estimate how many paragraphs two texts share.
The hash protects against accidental collisions, not adversarial ones.

Only built-in column expressions are used, so no Python runs on the executors and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 64
LANE_BITS = 32
VALUE_BITS = 16
LANE_DIGITS = LANE_BITS // 4


def split_paragraphs(text: Column | str) -> Column:
    """Split text on line breaks into non-empty, untrimmed paragraphs. Null yields an empty array."""
    return F.array_remove(
        F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\r"), F.lit("\n")), "\n"),
        "",
    )


def fingerprint(text: Column | str) -> Column:
    """Hash the full text to ``LANES`` integers that depend on its paragraphs and their counts, but not their order.

    Null or empty text yields zeros.
    """

    def sum_lane(digests: Column, lane: Column) -> Column:
        def add_digest(acc: Column, digest: Column) -> Column:
            # Odd values are symmetric around zero, and no repeat count below the modulus wraps one to zero.
            return acc + F.shiftright(
                F.xxhash64(lane, digest), 64 - VALUE_BITS
            ).bitwiseOR(1)

        return _wrap_to_int32(F.aggregate(digests, F.lit(0).cast("long"), add_digest))

    paragraph_digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )
    lanes = F.sequence(F.lit(0), F.lit(LANES - 1))
    return _evaluate_once(
        paragraph_digests,
        lambda digests: F.transform(lanes, lambda lane: sum_lane(digests, lane)),
    )


def combine_fingerprints(
    first: Column | str, second: Column | str, times: int = 1
) -> Column:
    """Return the lane-wise sum ``first + times * second`` modulo 2**32, or null if either fingerprint is null."""
    return F.zip_with(
        first, second, lambda a, b: _wrap_to_int32(a + times * b.cast("long"))
    )


def add_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` at any position."""
    return combine_fingerprints(base_fingerprint, fingerprint(text))


def remove_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after removing the paragraphs of ``text``, once per occurrence in ``text``."""
    return combine_fingerprints(base_fingerprint, fingerprint(text), times=-1)


def aggregate_fingerprints(fingerprint_col: str) -> Column:
    """Aggregate a group's fingerprints into one, regardless of how paragraphs are distributed across its texts.

    Partial aggregation means a group of any size shuffles one row per task. Empty input yields zeros.
    """
    lane_sums = (
        F.sum(F.col(fingerprint_col)[lane].cast("decimal(20)")) for lane in range(LANES)
    )
    return F.array(
        *(_wrap_to_int32(F.coalesce(total, F.lit(0))) for total in lane_sums)
    )


def estimate_jaccard(first: Column | str, second: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints alone.

    Returns 1 for equal fingerprints, including two empty texts, and null if either is null. Unrelated texts score 0,
    with an error of about ``0.5 / sqrt(LANES)``.
    """

    def sum_lanes(term_fn: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            first, second, lambda a, b: term_fn(a.cast("double"), b.cast("double"))
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    dot = F.greatest(sum_lanes(lambda a, b: a * b), F.lit(0.0))
    sq_distance = sum_lanes(lambda a, b: (a - b) * (a - b))
    totals = F.array(dot, sq_distance)
    return _evaluate_once(
        totals,
        lambda sums: F.when(sums[1] == 0, 1.0).otherwise(sums[0] / (sums[0] + sums[1])),
    )


def to_hex(lanes: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.substring(F.hex(lane + F.lit(2 << LANE_BITS)), 2, LANE_DIGITS),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Parse a fingerprint from a hex string. Inverse of ``to_hex``."""
    hex_lanes = F.regexp_extract_all(hex_string, F.lit(f".{{{LANE_DIGITS}}}"), 0)
    return F.transform(
        hex_lanes, lambda lane: _wrap_to_int32(F.conv(lane, 16, 10).cast("long"))
    )


def _wrap_to_int32(total: Column) -> Column:
    """Return ``total`` modulo 2**32 as a signed integer."""
    half_range = 1 << (LANE_BITS - 1)
    return (F.pmod(total + half_range, F.lit(2 * half_range)) - half_range).cast("int")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), func)[0]
