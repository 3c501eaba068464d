"""Counts and feature means by popularity, speechiness or title length bucket, and popularity variance by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.buckets import (
    length_bucket,
    popularity_bucket,
    speech_bucket,
    speech_ratio,
)
from trackmill.functions.text import is_non_empty, trim_blanks
from trackmill.operators.cleaning import (
    to_finite_double,
    clean_tracks,
    distinct_tracks,
    present_columns,
)
from trackmill.schema import FEATURES
from trackmill.sources.tables import create_small_table

CODED_COLUMNS = ("explicit", "key", "mode", "time_signature")


def with_popularity_bucket(df: DataFrame) -> DataFrame:
    """Add each row's ``popularity_bucket``."""
    return df.withColumn(
        "popularity_bucket", popularity_bucket(to_finite_double(df, "popularity"))
    )


def speech_ratio_bucket(df: DataFrame) -> DataFrame:
    """Add ``speech_ratio`` and its ``speech_bucket``. Inputs that are not finite numbers are treated as 0."""
    ratio = speech_ratio(
        to_finite_double(df, "speechiness", 0), to_finite_double(df, "popularity", 0)
    )
    return df.withColumn("speech_ratio", ratio).withColumn(
        "speech_bucket", speech_bucket(F.col("speech_ratio"))
    )


def length_histogram(df: DataFrame, column: str = "track_name") -> DataFrame:
    """Rows per length band of a text column, as (bucket, frequency). Empty bands are left out."""
    return df.groupBy(length_bucket(F.col(column)).alias("bucket")).agg(
        F.count("*").alias("frequency")
    )


def count_and_means(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Build the ``num_tracks`` aggregate and an ``avg_<measure>`` over finite values for each measure in ``df``."""
    means = [
        F.avg(to_finite_double(df, name)).alias(f"avg_{name}")
        for name in present_columns(df, measures)
    ]
    return [F.count("*").alias("num_tracks"), *means]


def segmented_kpis(
    tracks: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and feature means per popularity bucket. Pass one row per track to count tracks."""
    return (
        with_popularity_bucket(tracks)
        .groupBy(*by, "popularity_bucket")
        .agg(*count_and_means(tracks, features))
    )


def genre_bucket_kpis(
    catalogue: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute KPIs by genre and popularity bucket, with subtotals for each and a grand total.

    A track takes its values from its first row and belongs to every genre it is listed under. To avoid double
    counting in cross-genre totals, it is also assigned once to the empty-string genre, which means all genres.
    """
    track_genre = F.coalesce(F.lower("track_genre"), F.lit(""))
    genres = F.explode(F.array(track_genre, F.lit(""))).alias("genre")
    memberships = clean_tracks(catalogue).select("track_id", genres).distinct()
    tracks = with_popularity_bucket(
        distinct_tracks(catalogue, ["popularity", *features])
    )
    kpis = (
        memberships.join(tracks, "track_id")
        .groupingSets(
            [["genre", "popularity_bucket"], ["genre"]], "genre", "popularity_bucket"
        )
        .agg(*count_and_means(tracks, features))
        .fillna("", "popularity_bucket")
    )
    has_genre = F.col("genre") != ""
    has_bucket = F.col("popularity_bucket") != ""
    level = (
        F.when(has_genre & has_bucket, "genre_bucket")
        .when(has_genre, "genre")
        .when(has_bucket, "bucket")
    )
    return kpis.select(level.otherwise("all").alias("level"), "*")


def variance_by_category(catalogue: DataFrame) -> DataFrame:
    """Compute ``eta_squared``, the proportion of popularity variance explained by each ``factor``.

    Each track is counted once, under its first artist. ``adjusted`` corrects for the upward bias of factors with
    many small levels. Sums use exact decimal arithmetic so that zero variance is detected reliably.
    """
    tracks = distinct_tracks(
        catalogue,
        ["popularity", "artists", "album_name", "track_genre", *CODED_COLUMNS],
    )
    artist = trim_blanks(F.substring_index("artists", ";", 1))
    album = F.col("album_name")
    factors = {name: F.col(name).cast("string") for name in CODED_COLUMNS} | {
        "genre": F.lower("track_genre"),
        "artist": artist,
        "album": F.when(
            is_non_empty(artist) & is_non_empty(album), F.concat_ws(";", artist, album)
        ),
    }
    observations = tracks.withColumns(
        {"y": F.col("popularity").cast("decimal(10, 0)"), **factors}
    )
    level_stats = (
        observations.unpivot("y", list(factors), "factor", "level")
        .filter("y IS NOT NULL AND level != ''")
        .groupBy("factor", "level")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(y) AS total"),
            F.expr("sum(y * y) AS squares"),
        )
    )
    factor_stats = level_stats.groupBy("factor").agg(
        F.expr("sum(n) AS n"),
        F.expr("count(*) AS n_levels"),
        F.expr("sum(double(n * squares - total * total) / n) AS within"),
        F.expr(
            "double(sum(n) * sum(squares) - sum(total) * sum(total)) / sum(n) AS overall"
        ),
    )
    factor_names = create_small_table(
        catalogue.sparkSession, [(name,) for name in factors], "factor string"
    )
    return (
        factor_names.join(factor_stats, "factor", "left")
        .fillna(0, ["n", "n_levels"])
        .selectExpr(
            "factor",
            "n",
            "n_levels",
            "1 - try_divide(within, overall) AS eta_squared",
            "1 - try_divide(within * (n - 1), overall * (n - n_levels)) AS adjusted",
        )
    )
