"""Change data capture (CDC) transformations for listings.

Events may be late, out of order or duplicated. This does not affect the results, because the event with the
latest ``fetched_at`` always takes precedence, with ties broken by the highest ``event_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackmill.functions.text import is_non_empty
from trackmill.operators.cleaning import dedupe_by_key
from trackmill.schema import LISTING_KEY

HISTORY_SLICE_SECONDS = 3600


def has_listing_key() -> Column:
    """Return a predicate for rows with a non-empty ``track_id`` and ``track_genre``."""
    return is_non_empty(F.col("track_id")) & is_non_empty(F.col("track_genre"))


def is_removal() -> Column:
    """Return a predicate for delete events. A null ``removed`` flag is treated as false."""
    return F.col("removed").eqNullSafe(True)


def filter_valid_events(feed: DataFrame) -> DataFrame:
    """Return the events that have a listing key and a non-null ``fetched_at``."""
    return feed.filter(has_listing_key() & F.col("fetched_at").isNotNull())


def filter_invalid_events(feed: DataFrame) -> DataFrame:
    """Return the events missing a listing key or ``fetched_at``, with a rejection ``reason``."""
    reason = F.when(~has_listing_key(), "no_listing").when(
        F.col("fetched_at").isNull(), "no_fetched_at"
    )
    return feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def get_latest_events(events: DataFrame, key: Sequence[str] = LISTING_KEY) -> DataFrame:
    """Return the latest event for each key. Supports streaming DataFrames."""
    return dedupe_by_key(events, key, F.struct("fetched_at", "event_id"), last=True)


def build_initial_listings(tracks: DataFrame) -> DataFrame:
    """Convert each listing's first catalogue row to a baseline event that any change event supersedes."""
    listings = dedupe_by_key(tracks.filter(has_listing_key()), LISTING_KEY).drop(
        "row_idx"
    )
    return listings.withColumns(
        {
            "event_id": F.lit(None).cast("bigint"),
            "fetched_at": F.lit(None).cast("timestamp"),
            "removed": F.lit(False),
        }
    )


def filter_newer_records(
    updates: DataFrame, current: DataFrame, key: Sequence[str] = LISTING_KEY
) -> DataFrame:
    """Return the updates newer than their key's current row, with that row as the ``previous`` struct.

    Both inputs must have one row per key. ``previous`` is null for new keys.
    """
    previous = current.select(*key, F.struct(*current.columns).alias("previous"))
    is_newer = "previous.fetched_at IS NULL OR (fetched_at, event_id) > (previous.fetched_at, previous.event_id)"
    return updates.join(previous, list(key), "left").filter(is_newer)


def popularity_history(
    feed: DataFrame, slice_seconds: int = HISTORY_SLICE_SECONDS
) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval in which a listing was active with the same popularity.

    ``valid_to`` is the fetch time of the listing's next state change, or null for a current interval.
    Intervals are first merged within time slices, which spreads a hot key's events across tasks.
    Only the first and last interval of each slice then need to be merged across slice boundaries.
    """
    events = filter_valid_events(feed).select(
        *LISTING_KEY,
        "event_id",
        F.col("fetched_at").alias("valid_from"),
        is_removal().cast("int").alias("gone"),
        F.when(~is_removal(), F.col("popularity")).alias("popularity"),
    )
    fetches = dedupe_by_key(
        events, [*LISTING_KEY, "valid_from"], "event_id", last=True
    ).withColumns(
        {
            "slice": F.floor(F.unix_seconds("valid_from") / slice_seconds),
            "valid_to": F.lit(None).cast("timestamp"),
            "n_fetches": F.lit(1).cast("bigint"),
        }
    )
    intervals = _merge_intervals(fetches, [*LISTING_KEY, "slice"])
    is_boundary = (F.col("run") == 1) | F.col("valid_to").isNull()
    # Move boundary intervals to a shared null slice for merging. Interior intervals are final and keep their slice.
    merged = _merge_intervals(
        intervals.withColumn("slice", F.when(~is_boundary, F.col("slice"))),
        [*LISTING_KEY, "slice"],
    )
    return merged.filter(F.col("gone") == 0).select(
        *LISTING_KEY, "valid_from", "valid_to", "popularity", "n_fetches"
    )


def _merge_intervals(intervals: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Merge each open interval with the next in its group if their states match, else close it when the next starts."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    state = F.struct("gone", "popularity")
    extends_previous = (
        F.lag(state).over(window).eqNullSafe(state)
        & F.lag("valid_to").over(window).isNull()
    )
    valid_to = F.coalesce("valid_to", F.lead("valid_from").over(window))
    return (
        intervals.withColumns({"starts": ~extends_previous, "valid_to": valid_to})
        .withColumn(
            "run",
            F.count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "run", "gone", "popularity")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_fetches").alias("n_fetches"),
        )
    )
