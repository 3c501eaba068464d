"""Popularity, speechiness and title length buckets used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket boundaries and labels. Each boundary is the inclusive lower bound of the next bucket.
POPULARITY_BOUNDS = (20, 40, 60, 80)
POPULARITY_LABELS = ("00-19", "20-39", "40-59", "60-79", "80-100")
SPEECH_BOUNDS = (0.0005, 0.001)
SPEECH_LABELS = ("LO", "MID", "HI")
LENGTH_BOUNDS = (21, 51)
LENGTH_LABELS = ("Short", "Medium", "Long")


def bucketize(
    value: Column,
    bounds: Sequence[float],
    labels: Sequence[str],
    null_label: str | None,
) -> Column:
    """Return the value's bucket label. ``bounds`` are exclusive upper bounds; the last bucket is unbounded."""
    if len(labels) != len(bounds) + 1 or list(bounds) != sorted(bounds):
        raise ValueError("bands need ascending bounds and one label more than bounds")
    bucket_expr = F.when(value.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        bucket_expr = bucket_expr.when(value < bound, label)
    return bucket_expr.otherwise(labels[-1])


def popularity_bucket(
    popularity: Column, null_label: str | None = POPULARITY_LABELS[-1]
) -> Column:
    """Bucket popularity into ranges of 20. Nulls map to ``null_label``, which defaults to the top bucket."""
    return bucketize(popularity, POPULARITY_BOUNDS, POPULARITY_LABELS, null_label)


def speech_ratio(speechiness: Column, popularity: Column) -> Column:
    """Return ``speechiness / (popularity + 1)``, or null if popularity is -1."""
    return F.try_divide(speechiness, popularity.cast("double") + 1)


def speech_bucket(ratio: Column) -> Column:
    """Bucket the speech ratio as 'HI' (>= 0.001), 'MID' (>= 0.0005) or 'LO' (lower or null)."""
    return bucketize(ratio, SPEECH_BOUNDS, SPEECH_LABELS, SPEECH_LABELS[0])


def length_bucket(text: Column) -> Column:
    """Bucket text length in code points as 'Short' (<= 20 or null), 'Medium' (<= 50) or 'Long'."""
    return bucketize(F.length(text), LENGTH_BOUNDS, LENGTH_LABELS, LENGTH_LABELS[0])
