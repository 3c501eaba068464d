"""Pairwise track overlap reports for artists and genres."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.operators.hubs import join_track_measures
from trackmill.operators.skew import HotKeys
from trackmill.sources.storage import materialize

# Self-join output is quadratic in members per track, so the salting threshold is far lower than for other keys.
MEMBERS_PER_SLICE = 64


def find_self_join_hot_tracks(memberships: DataFrame) -> HotKeys:
    """Find tracks with enough membership rows to skew a self-join on ``track_id``."""
    return HotKeys.of(
        memberships.groupBy("track_id").count(), "track_id", "count", MEMBERS_PER_SLICE
    )


def shared_tracks(
    memberships: DataFrame, member_col: str, *aggregates: Column
) -> DataFrame:
    """Compute individual and shared track counts and the Jaccard index for each pair of members sharing a track.

    ``memberships`` must be unique on ``member_col`` and ``track_id``; its other columns are track attributes
    available to ``aggregates``. Only pairs that share a track are generated. Tracks with many members are
    salted across tasks, and pair counts are partially aggregated before the shuffle.
    """
    left_col = f"{member_col}_a"
    right_col = f"{member_col}_b"
    joined = find_self_join_hot_tracks(memberships).join(
        memberships.withColumnRenamed(member_col, left_col),
        memberships.select("track_id", F.col(member_col).alias(right_col)),
        spread_by=left_col,
    )
    pairs = (
        joined.filter(F.col(left_col) < F.col(right_col))
        .groupBy(left_col, right_col)
        .agg(F.count("*").alias("shared_tracks"), *aggregates)
    )
    track_counts = memberships.groupBy(member_col).count()
    hot_members = HotKeys.of(track_counts, member_col, "count")
    pairs = hot_members.renamed(left_col).join(
        pairs, track_counts.toDF(left_col, "tracks_a"), spread_by=right_col
    )
    pairs = hot_members.renamed(right_col).join(
        pairs, track_counts.toDF(right_col, "tracks_b"), spread_by=left_col
    )
    union_size = F.col("tracks_a") + F.col("tracks_b") - F.col("shared_tracks")
    return pairs.withColumn("jaccard", F.col("shared_tracks") / union_size)


def artist_collaborations(edges: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return collaborating artist pairs with their Jaccard index and the count and mean popularity of shared tracks."""
    pairs = shared_tracks(
        materialize(join_track_measures(edges, popularity)),
        "artist",
        F.avg("popularity").alias("avg_popularity"),
    )
    return pairs.select(
        "artist_a", "artist_b", "shared_tracks", "jaccard", "avg_popularity"
    )


def genre_overlap(genre_tracks: DataFrame) -> DataFrame:
    """Return overlap metrics for genre pairs that share tracks, given distinct (genre, track_id) rows."""
    pairs = shared_tracks(materialize(genre_tracks), "genre")
    return pairs.select(
        "genre_a", "genre_b", "tracks_a", "tracks_b", "shared_tracks", "jaccard"
    )
