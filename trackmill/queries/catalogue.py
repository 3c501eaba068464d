"""Queries that clean, profile and export the stored catalogue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.functions.buckets import length_bucket
from trackmill.operators import artists, cleaning, profiling, segments
from trackmill.operators.quality import quality_filter
from trackmill.sources.delimited import read_csv, delimited_sink, tsv_sink
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import (
    partitioned_parquet_sink,
    read_tracks,
    read_tracks_as_stored,
)


def track_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select whichever of the twenty track columns exist in the stored catalogue, excluding metadata columns."""
    return cleaning.project_columns(read_tracks_as_stored(spark, data_dir))


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows without an id, name or artists, trim the names and add the duration in minutes."""
    return cleaning.clean_tracks(read_tracks(spark, data_dir))


def one_row_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by track, keeping the first row, so that a track listed under several genres counts once."""
    return cleaning.dedupe_by_key(read_tracks(spark, data_dir))


def duplicate_track_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate tracks and the columns with conflicting values."""
    return cleaning.find_duplicate_conflicts(read_tracks(spark, data_dir))


def artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each cleaned track's artist list into one row per credit."""
    return artists.explode_artists(clean_tracks(spark, data_dir)).select(
        "row_idx", "position", "track_id", "artist"
    )


def speech_ratio_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the rows that pass the quality checks by their speechiness-to-popularity ratio."""
    bucketed = segments.speech_ratio_bucket(
        quality_filter(read_tracks(spark, data_dir))
    )
    return bucketed.select("row_idx", "track_id", "speech_ratio", "speech_bucket")


def gated_artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise popularity and speechiness per artist, over the rows that pass the quality checks."""
    return artists.per_artist_summary(quality_filter(read_tracks(spark, data_dir)))


def track_name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row's track name as short, medium or long."""
    names = read_tracks(spark, data_dir).select("row_idx", "track_name")
    return names.withColumn("bucket", length_bucket(F.col("track_name")))


def describe_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics (count, mean, standard deviation, min and max) for the numeric and text columns."""
    return profiling.describe_table(
        cleaning.project_columns(read_tracks(spark, data_dir))
    )


def energy_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the catalogue's energy values by frequency."""
    return profiling.rank_frequencies(
        profiling.frequency_table(read_tracks(spark, data_dir), "energy")
    )


def top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 50 most frequent album names."""
    return profiling.top_k_values(read_tracks(spark, data_dir), "album_name")


def popularity_energy_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of popularity, energy and tempo in the catalogue."""
    return profiling.distinct_projection(read_tracks(spark, data_dir))


def bucket_partitioned_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue partitioned by popularity bucket to allow partition pruning."""
    bucketed = segments.with_popularity_bucket(read_tracks(spark, data_dir))
    stored = partitioned_parquet_sink(
        bucketed,
        f"{resolve_output_folder(spark, output)}/tracks_by_bucket",
        "popularity_bucket",
    )
    return stored.select("row_idx", "track_id", "popularity", "popularity_bucket")


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV with headers and as TSV without, then read both back and union them."""
    tracks = read_tracks(spark, data_dir)
    out_dir = resolve_output_folder(spark, output)
    exports = run_concurrently(
        spark,
        csv=partial(delimited_sink, tracks, f"{out_dir}/csv"),
        tsv=partial(tsv_sink, tracks, f"{out_dir}/tsv"),
    )
    csv, tsv = (
        df.select(F.lit(name).alias("format"), "*") for name, df in exports.items()
    )
    return csv.unionByName(tsv)


def csv_inferred_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as CSV and read it back with schema inference, as a consumer without the schema would."""
    path = f"{resolve_output_folder(spark, output)}/csv"
    delimited_sink(read_tracks(spark, data_dir), path)
    return read_csv(spark, path, multi_line=True)
