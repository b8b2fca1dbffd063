"""Array truncation and padding. All functions return null for a null array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_head(items: Column | str, length: int) -> Column:
    """Return the first ``length`` items."""
    return F.slice(items, 1, length)


def add_boundary_markers(
    items: Column | str, start_marker: object, end_marker: object
) -> Column:
    """Prepend ``start_marker`` and append ``end_marker`` to the array."""
    return F.concat(F.array(F.lit(start_marker)), items, F.array(F.lit(end_marker)))


def pad_fixed(items: Column | str, length: int, padding: object = 0) -> Column:
    """Left-pad or truncate the array to exactly ``length`` items. Truncation keeps the last items."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(padding), length), items), -max(length, 1), length
    )


def pad_right(items: Column | str, length: Column, padding: object) -> Column:
    """Right-pad the array to ``length`` items."""
    return F.concat(items, F.array_repeat(F.lit(padding), length - F.array_size(items)))
