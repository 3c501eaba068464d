"""Approximate queries with stated error bounds, for catalogues too large for exact on-demand aggregation."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import sketches
from trackmill.operators.hubs import hub_track_measures
from trackmill.schema import FEATURES
from trackmill.sources.storage import resolve_output_folder
from trackmill.sources.tables import parquet_sink, read_tracks


def approx_hub_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hub artist's median energy with a rank error of at most 0.1%."""
    track_energy = hub_track_measures(read_tracks(spark, data_dir), ["energy"])
    return sketches.approx_medians(
        track_energy, ["artist"], "energy"
    ).withColumnRenamed("median", "median_energy")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of popularity, duration and every audio feature."""
    return sketches.approx_quantiles(
        read_tracks(spark, data_dir), ["popularity", "duration_ms", *FEATURES]
    )


def approx_frequent_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the album names that appear in at least 0.1% of rows, without counting every name."""
    return sketches.approx_frequent_values(read_tracks(spark, data_dir), "album_name")


def approx_distinct_by_genre(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-genre sketches and use them to estimate distinct track, album and artist counts.

    The row with an empty genre is the total across all genres. The stored sketches can be merged for any other subset.
    """
    genre_sketches = sketches.genre_sketches(read_tracks(spark, data_dir))
    stored_sketches = parquet_sink(
        genre_sketches, f"{resolve_output_folder(spark, output)}/genre_sketches"
    )
    return sketches.estimate_distinct(
        stored_sketches.unionByName(sketches.combine_sketches(stored_sketches))
    )
