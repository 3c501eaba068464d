"""The latest state of each listing in the change feed, and the genre ranking derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackmill.operators.changes import (
    get_latest_events,
    is_removal,
    filter_newer_records,
    filter_invalid_events,
    filter_valid_events,
)
from trackmill.operators.profiling import TOP_VALUES
from trackmill.operators.ranking import count_desc_order, top_k
from trackmill.schema import FEED_SCHEMA, LISTING_KEY, TRACK_COLUMNS
from trackmill.sources.storage import cached
from trackmill.sources.versioned import BUCKETS, VersionedTable
from trackmill.streaming.base import StreamJob


def build_event_schema(*columns: str) -> StructType:
    """Build a schema of the given feed columns, followed by the event ordering columns and the removal flag."""
    return StructType(
        [FEED_SCHEMA[name] for name in (*columns, "event_id", "fetched_at", "removed")]
    )


class LatestListings(StreamJob):
    """Maintains the latest event per listing and quarantines events missing a listing key or fetch time.

    A removal replaces its listing with a tombstone that is filtered out on read. Without it, an older event
    arriving out of order would reinsert the listing.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = BUCKETS):
        super().__init__(spark, output)
        self.listings = VersionedTable(
            spark,
            f"{output}/listings",
            build_event_schema(*TRACK_COLUMNS),
            LISTING_KEY,
            buckets,
        )

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self.append_batch(filter_invalid_events(batch), "quarantine", batch_no)
        with cached(get_latest_events(filter_valid_events(batch))) as latest_events:
            current = self.listings.read(before=batch_no, matching=latest_events)
            self.listings.merge(batch_no, filter_newer_records(latest_events, current))

    def result(self) -> DataFrame:
        return self.listings.read().filter(~is_removal()).drop("removed")


class TopGenres(StreamJob):
    """Publishes the top genres by active listing count after every batch.

    A genre's count changes only when one of its listings becomes active or is removed, so each batch applies
    those deltas to the stored counts instead of recounting all listings.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        k: int = TOP_VALUES,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, output)
        self.k = k
        self.listings = VersionedTable(
            spark,
            f"{output}/listings",
            build_event_schema(*LISTING_KEY),
            LISTING_KEY,
            buckets,
        )
        self.counts = VersionedTable(
            spark, f"{output}/genre_counts", "genre string, freq bigint"
        )
        self.ranking = VersionedTable(
            spark, f"{output}/top_genres", "rank bigint, genre string, freq bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_events(stream).select(*self.listings.schema.names)

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        with cached(get_latest_events(batch)) as latest_events:
            current = self.listings.read(before=batch_no, matching=latest_events)
            with cached(filter_newer_records(latest_events, current)) as upserts:
                self.listings.merge(batch_no, upserts)
                self.counts.replace(
                    batch_no,
                    _update_genre_counts(self.counts.read(before=batch_no), upserts),
                )
        self.ranking.replace(
            batch_no,
            top_k(self.counts.read(), count_desc_order("freq", "genre"), self.k),
        )

    def result(self) -> DataFrame:
        return self.ranking.read()


def _update_genre_counts(counts: DataFrame, upserts: DataFrame) -> DataFrame:
    is_active = ~is_removal()
    was_active = F.expr("previous IS NOT NULL AND previous.removed IS NOT TRUE")
    count_delta = is_active.cast("bigint") - was_active.cast("bigint")
    deltas = upserts.select(
        F.lower("track_genre").alias("genre"), count_delta.alias("freq")
    )
    return (
        deltas.unionByName(counts)
        .groupBy("genre")
        .agg(F.sum("freq").alias("freq"))
        .filter(F.col("freq") > 0)
    )
