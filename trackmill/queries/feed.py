"""Batch and streaming queries on the change feed.

A streaming query processes all new files and then stops. Call it again with the same
``output`` to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import changes
from trackmill.plans.catalogue_upkeep import (
    FEED_BATCHES,
    ArtistStats,
    Catalogue,
    split_by_arrival_time,
)
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import (
    parquet_sink,
    read_feed,
    read_tracks,
    get_table_path,
)
from trackmill.streaming.daily_kpis import DailyBucketKpis
from trackmill.streaming.hub_arrivals import HubArrivals
from trackmill.streaming.listings import LatestListings, TopGenres
from trackmill.streaming.quality_gate import QualityGate
from trackmill.streaming.summaries import ArtistSummary, FeatureRegressions


def catalogue_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the catalogue table and merge the change feed into it, upserting and deleting listings."""
    catalogue = Catalogue(spark, resolve_output_folder(spark, output))
    catalogue.create(read_tracks(spark, data_dir))
    catalogue.merge(read_feed(spark, data_dir))
    return catalogue.listings()


def artist_stats_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = FEED_BATCHES,
) -> DataFrame:
    """Write per-artist statistics and refresh them incrementally, recomputing only the artists each batch affects."""
    stats = ArtistStats(spark, resolve_output_folder(spark, output))
    stats.create(read_tracks(spark, data_dir))
    for events in split_by_arrival_time(read_feed(spark, data_dir), batches):
        stats.apply(events)
    return stats.read()


def popularity_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listing's popularity history as validity intervals (SCD Type 2)."""
    history = changes.popularity_history(read_feed(spark, data_dir))
    return parquet_sink(
        history, f"{resolve_output_folder(spark, output)}/popularity_history"
    )


def stream_quality_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and validate export lines as they arrive, and count each file's lines by outcome."""
    return QualityGate(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_lines")
    )


def stream_latest_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each listing's latest state."""
    return LatestListings(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_feed")
    )


def stream_top_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the top 50 genres by active listing count, handling deletes and late events."""
    return TopGenres(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_feed")
    )


def stream_daily_bucket_kpis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain KPIs per fetch date and popularity bucket, excluding events past the lateness threshold."""
    return DailyBucketKpis(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_feed")
    )


def stream_artist_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the per-artist summary over all fetch events that pass the quality gate."""
    return ArtistSummary(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_feed")
    )


def stream_feature_regressions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the correlation and linear regression of popularity against each feature."""
    return FeatureRegressions(spark, resolve_output_folder(spark, output)).catch_up(
        get_table_path(data_dir, "track_feed")
    )


def stream_hub_arrivals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect when an artist reaches 50 distinct tracks, initializing state from the stored catalogue."""
    job = HubArrivals(spark, resolve_output_folder(spark, output))
    job.seed(read_tracks(spark, data_dir))
    return job.catch_up(get_table_path(data_dir, "track_feed"))
