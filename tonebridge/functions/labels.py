"""Rules for deriving a binary sentiment label from a star rating or source file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEUTRAL_RATING = 3


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would otherwise count as a top rating."""
    return F.nanvl(value, F.lit(None).cast("double"))


def label_polarity(rating: Column | str) -> Column:
    """Return 1 above the neutral rating, 0 below it, and null for a neutral or missing rating."""
    stars = nan_to_null(rating)
    return F.when(stars > NEUTRAL_RATING, 1).when(stars < NEUTRAL_RATING, 0)


def label_threshold(rating: Column | str) -> Column:
    """Return 0 below the neutral rating and 1 otherwise, including for a missing rating."""
    return F.when(nan_to_null(rating) < NEUTRAL_RATING, 0).otherwise(1)


def label_source(source_file: str) -> Column:
    """Return 1 for a review from the ``pos`` file and 0 otherwise."""
    return F.when(F.col(source_file) == "pos", 1).otherwise(0)


def polarity_name(label: Column) -> Column:
    """Map a label to ``positive`` or ``negative``, or to ``none`` if it is null."""
    return F.when(label == 1, "positive").when(label == 0, "negative").otherwise("none")
