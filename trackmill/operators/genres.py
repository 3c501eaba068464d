"""Genre rankings, overall and among the tracks of hub artists. Genres are compared case-insensitively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import is_non_empty
from trackmill.operators.cleaning import with_genre
from trackmill.operators.hubs import extract_credit_edges
from trackmill.operators.ranking import (
    count_desc_order,
    top_k,
    top_k_per_group,
    with_position,
)
from trackmill.sources.storage import materialize_with_metrics

# Default number of genres in the overall and cluster rankings.
TOP_GENRES = 30


def genre_tracks(df: DataFrame) -> DataFrame:
    """Return the distinct (genre, track_id) pairs where both values are non-empty."""
    return (
        with_genre(df)
        .filter(is_non_empty(F.col("track_id")))
        .select("genre", "track_id")
        .distinct()
    )


def genre_counts(df: DataFrame) -> DataFrame:
    """Count rows per genre, returning (genre, overall_freq)."""
    return with_genre(df).groupBy("genre").agg(F.count("*").alias("overall_freq"))


def genre_cluster_counts(df: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Count all rows (``overall_freq``) and hub track rows (``cluster_freq``) per genre.

    Rows are pre-aggregated by track and genre so that heavily duplicated tracks do not skew the join.
    """
    listing_counts = with_genre(df).groupBy("track_id", "genre").count()
    hub_tracks = hub_edges.select(
        "track_id", F.lit(True).alias("in_cluster")
    ).distinct()
    return (
        listing_counts.join(hub_tracks, "track_id", "left")
        .groupBy("genre")
        .agg(
            F.sum("count").alias("overall_freq"),
            F.sum(F.when(F.col("in_cluster"), F.col("count")).otherwise(0)).alias(
                "cluster_freq"
            ),
        )
    )


def top_genres_overall(counts: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Return the top ``k`` genres by ``overall_freq`` as (rank, genre, freq)."""
    return _top_genres(counts, "overall_freq", k)


def top_genres_in_clusters(counts: DataFrame, k: int = TOP_GENRES) -> DataFrame:
    """Return the top ``k`` genres by ``cluster_freq`` as (rank, genre, freq), excluding zero counts."""
    return _top_genres(counts, "cluster_freq", k)


def _top_genres(counts: DataFrame, freq_col: str, k: int) -> DataFrame:
    nonzero_counts = counts.select("genre", F.col(freq_col).alias("freq")).filter(
        F.col("freq") > 0
    )
    return top_k(nonzero_counts, count_desc_order("freq", "genre"), k)


def compare_rankings(overall: DataFrame, clusters: DataFrame) -> DataFrame:
    """Full outer join two genre rankings on rank, padding the shorter one with nulls."""
    left = overall.toDF("rank", "overall_genre", "overall_freq")
    right = clusters.toDF("rank", "cluster_genre", "cluster_freq")
    return left.join(right, "rank", "full_outer").orderBy("rank")


def hub_genre_lift(cluster_counts: DataFrame) -> DataFrame:
    """Measure how overrepresented hubs are in each genre, given the output of ``genre_cluster_counts``.

    ``lift`` is the hubs' share of the genre's rows divided by their share of all rows. ``rank_gain`` is the
    number of positions the genre moves up when only hub tracks are counted.
    """
    hub_share = F.try_divide(F.sum("cluster_freq"), F.sum("overall_freq"))
    counts, metrics = materialize_with_metrics(cluster_counts, hub_share=hub_share)
    ranked = with_position(
        counts, count_desc_order("overall_freq", "genre"), "overall_rank"
    )
    ranked = with_position(
        ranked, count_desc_order("cluster_freq", "genre"), "cluster_rank"
    )
    lift = F.try_divide(
        F.col("cluster_freq") / F.col("overall_freq"), F.lit(metrics["hub_share"])
    )
    rank_gain = F.col("overall_rank") - F.col("cluster_rank")
    return ranked.select(
        *counts.columns, lift.alias("lift"), rank_gain.alias("rank_gain")
    )


def top_artists_per_genre(df: DataFrame, k: int = 10) -> DataFrame:
    """Return each genre's top ``k`` artists by distinct track count, with their share of the genre's tracks."""
    credits = extract_credit_edges(with_genre(df), keep=["genre"]).distinct()
    artist_counts = credits.groupBy("genre", "artist").agg(
        F.count("*").alias("num_tracks")
    )
    genre_totals = genre_tracks(df).groupBy("genre").count()
    return (
        top_k_per_group(
            artist_counts, ["genre"], count_desc_order("num_tracks", "artist"), k
        )
        .join(genre_totals, "genre")
        .select(
            "genre",
            "rank",
            "artist",
            "num_tracks",
            (F.col("num_tracks") / F.col("count")).alias("track_share"),
        )
    )
