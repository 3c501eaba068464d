"""Running aggregates over all fetches in the change feed.

Duplicates can arrive arbitrarily late, so there is no watermark and every event ID stays in the on-disk
state store. The aggregations reuse the batch operators on the stream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.artists import SUMMARY_MEASURES, per_artist_summary
from trackmill.operators.changes import is_removal
from trackmill.operators.cleaning import clean_tracks
from trackmill.operators.quality import quality_filter
from trackmill.operators.statistics import feature_pairs, fit_lines
from trackmill.schema import FEATURES
from trackmill.sources.tables import create_small_table
from trackmill.sources.versioned import BUCKETS, VersionedTable
from trackmill.streaming.base import StreamJob

LANES = 256

SUMMARY_SCHEMA = (
    "artist string, track_count bigint, avg_popularity double, avg_speechiness double, "
    "avg_instrumentalness double, avg_speech_ratio double, bucket_hi bigint, bucket_mid bigint, bucket_lo bigint"
)
FITS_SCHEMA = "feature string, n bigint, pearson_corr double, slope double, intercept double, r2 double"


def deduplicate_events(stream: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the first delivery.

    On a stream, ``dropDuplicates`` shuffles all duplicates of an event to one task, and Spark allows no partial
    aggregation before it. Deduplicating on a salted key first leaves at most one copy per salt value, which
    prevents skew when a producer resends the same event many times.
    """
    salted = stream.withColumn("_lane", F.spark_partition_id() % LANES)
    return (
        salted.dropDuplicates(["event_id", "_lane"])
        .drop("_lane")
        .dropDuplicates(["event_id"])
    )


class ArtistSummary(StreamJob):
    """Maintains a per-artist summary of events that pass quality checks, upserting only the artists in each batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str, buckets: int = BUCKETS):
        super().__init__(spark, output)
        self.summary = VersionedTable(
            spark, f"{output}/artist_summary", SUMMARY_SCHEMA, ["artist"], buckets
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_events = quality_filter(stream.filter(~is_removal())).select(
            "event_id", "artists", *SUMMARY_MEASURES
        )
        return per_artist_summary(deduplicate_events(valid_events))

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self.summary.merge(batch_no, batch)

    def result(self) -> DataFrame:
        return self.summary.read()


class FeatureRegressions(StreamJob):
    """Publishes each feature's correlation and regression line against popularity after every batch."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.fits = VersionedTable(spark, f"{output}/feature_fits", FITS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        fetches = clean_tracks(stream.filter(~is_removal())).select(
            "event_id", "popularity", *FEATURES
        )
        return fit_lines(feature_pairs(deduplicate_events(fetches)), ["feature"])

    def write_batch(self, batch: DataFrame, batch_no: int) -> None:
        self.fits.replace(batch_no, batch.coalesce(1))

    def result(self) -> DataFrame:
        """Return one row per feature, even if no valid events have arrived yet."""
        features = create_small_table(
            self.spark, [(name,) for name in FEATURES], "feature string"
        )
        return features.join(self.fits.read(), "feature", "left").fillna(0, "n")
