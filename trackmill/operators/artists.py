"""Artist credits and per-artist aggregates. Credits are not deduplicated, so repeated rows and names add weight."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.buckets import SPEECH_LABELS
from trackmill.functions.text import trim_blanks
from trackmill.operators.cleaning import cast_numeric
from trackmill.operators.segments import count_and_means, speech_ratio_bucket

ARTIST_SEPARATOR = ";"

# Measures averaged by per_artist_stats and per_artist_summary, respectively.
STATS_MEASURES = ("popularity", "danceability", "energy", "duration_min")
SUMMARY_MEASURES = ("popularity", "speechiness", "instrumentalness")


def explode_artists(df: DataFrame, sep: str = ARTIST_SEPARATOR) -> DataFrame:
    """Explode ``artists`` into one row per item, with a 1-based ``position`` and a space-trimmed ``artist``.

    Empty items and duplicate names are preserved.
    """
    exploded = df.select(
        "*",
        F.posexplode(F.split("artists", re.escape(sep))).alias("position", "artist"),
    )
    return exploded.withColumns(
        {"position": F.col("position") + 1, "artist": F.trim("artist")}
    )


def explode_clean_artists(df: DataFrame, sep: str = ARTIST_SEPARATOR) -> DataFrame:
    """Explode ``artists`` into one row per name, trimming spaces and tabs and dropping empty items."""
    exploded = df.withColumn("artist", F.explode(F.split("artists", re.escape(sep))))
    return exploded.withColumn("artist", trim_blanks(F.col("artist"))).filter(
        F.col("artist") != ""
    )


def per_artist_stats(
    credits: DataFrame, measures: Sequence[str] = STATS_MEASURES
) -> DataFrame:
    """Return the credit count and the mean of each measure per artist."""
    return credits.groupBy("artist").agg(*count_and_means(credits, measures))


def per_artist_summary(valid_tracks: DataFrame) -> DataFrame:
    """Aggregate the rows that passed the quality checks by artist. Supports streaming DataFrames.

    Missing or non-numeric values are treated as 0. The speech ratio is the mean of the per-row ratios, and the
    three bucket counts sum to ``track_count``.
    """
    bucketed = speech_ratio_bucket(
        cast_numeric(valid_tracks, SUMMARY_MEASURES, default=0)
    )
    return (
        explode_clean_artists(bucketed)
        .groupBy("artist")
        .agg(
            F.count("*").alias("track_count"),
            *(
                F.avg(name).alias(f"avg_{name}")
                for name in (*SUMMARY_MEASURES, "speech_ratio")
            ),
            *(
                F.count_if(F.col("speech_bucket") == label).alias(
                    f"bucket_{label.lower()}"
                )
                for label in reversed(SPEECH_LABELS)
            ),
        )
    )
