"""Convert logits to probabilities, predictions and losses. A null or NaN logit yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonebridge.functions.labels import nan_to_null


def probability(logit: Column | str) -> Column:
    """Return the sigmoid of the logit."""
    return 1 / (1 + F.exp(-nan_to_null(logit)))


def predict_label(logit: Column | str, inclusive: bool = False) -> Column:
    """Return 1 for a probability above 0.5 and 0 otherwise. With ``inclusive``, exactly 0.5 also returns 1."""
    value = nan_to_null(logit)
    return (value >= 0 if inclusive else value > 0).cast("int")


def cross_entropy(logit: Column | str, label: Column) -> Column:
    """Compute binary cross-entropy directly from the logit, so the loss stays finite for extreme mispredictions."""
    negative_margin = nan_to_null(logit) * (1 - 2 * label)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
