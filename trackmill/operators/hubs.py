"""Build the artist-track graph and analyse its hubs, the artists with many tracks.

A cluster is a hub together with its tracks. Edges can be heavily skewed towards one artist, so
degrees are partially aggregated before the shuffle and joins on artist are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import is_non_empty
from trackmill.operators.artists import explode_clean_artists
from trackmill.operators.cleaning import to_finite_double, unpivot_measures
from trackmill.operators.ranking import (
    exact_medians,
    count_desc_order,
    with_position,
    with_running_totals,
)
from trackmill.operators.skew import HotKeys

# Minimum number of distinct tracks for an artist to be a hub.
HUB_DEGREE = 50

EDGE = ("artist", "track_id")


def extract_credit_edges(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one (artist, track_id) row per credit with a non-empty name and track id, including duplicates."""
    return explode_clean_artists(df.filter(is_non_empty(F.col("track_id")))).select(
        *EDGE, *keep
    )


def build_edges(df: DataFrame) -> DataFrame:
    """Return the distinct (artist, track_id) edges. Names and ids are matched exactly."""
    return extract_credit_edges(df).distinct()


def entity_degrees(edges: DataFrame) -> DataFrame:
    """Compute each artist's ``degree``, the number of distinct tracks."""
    return edges.groupBy("artist").agg(F.count("*").alias("degree"))


def filter_hubs(degrees: DataFrame, min_degree: int = HUB_DEGREE) -> DataFrame:
    """Filter the output of ``entity_degrees`` to artists with at least ``min_degree`` tracks."""
    return degrees.filter(F.col("degree") >= min_degree)


def rank_degrees(degrees: DataFrame, min_degree: int = HUB_DEGREE) -> DataFrame:
    """Rank all artists by descending degree, adding ``is_hub`` and ``rank``."""
    flagged = degrees.withColumn("is_hub", F.col("degree") >= min_degree)
    return with_position(flagged, count_desc_order("degree", "artist"))


def filter_edges_by_hubs(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return the edges of the given artists, with each artist's degree as ``size``."""
    sizes = hubs.select("artist", F.col("degree").alias("size"))
    return HotKeys.of(hubs, "artist", "degree").join(edges, sizes, spread_by="track_id")


def hub_edges(edges: DataFrame, min_degree: int = HUB_DEGREE) -> DataFrame:
    """Find the graph's hubs and return their edges as (artist, track_id, size)."""
    return filter_edges_by_hubs(edges, filter_hubs(entity_degrees(edges), min_degree))


def cluster_sizes(edges: DataFrame) -> DataFrame:
    """Count tracks per hub from the hub edges, returning (artist, size) in descending order of size."""
    return (
        entity_degrees(edges)
        .withColumnRenamed("degree", "size")
        .orderBy(*count_desc_order("size", "artist"))
    )


def top_entity_ego_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Return all edges of the highest-degree hub, breaking ties by artist name in descending order."""
    top_hub = hubs.orderBy(*count_desc_order("degree", "artist")).limit(1)
    return edges.join(F.broadcast(top_hub), "artist", "left_semi").select(*EDGE)


def cluster_rows(df: DataFrame, edges: DataFrame, row_id: str = "row_idx") -> DataFrame:
    """Return the rows whose track appears in ``edges``, using a semi join so that no row is duplicated."""
    rows = df.filter(is_non_empty(F.col("track_id")))
    hot_keys = HotKeys.of(rows.groupBy("track_id").count(), "track_id", "count")
    return hot_keys.join(
        rows, edges.select("track_id").distinct(), row_id, "left_semi"
    ).select(*df.columns)


def max_measures_per_track(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the maximum finite value of each measure per track, since duplicate rows may conflict."""
    max_exprs = [F.max(to_finite_double(df, name)).alias(name) for name in measures]
    return (
        df.filter(is_non_empty(F.col("track_id"))).groupBy("track_id").agg(*max_exprs)
    )


def find_hot_tracks(edges: DataFrame) -> HotKeys:
    """Find the tracks with enough edges to skew a join."""
    return HotKeys.of(edges.groupBy("track_id").count(), "track_id", "count")


def join_track_measures(
    edges: DataFrame, track_measures: DataFrame, hot_tracks: HotKeys | None = None
) -> DataFrame:
    """Left join the edges to the output of ``max_measures_per_track``. Unmatched edges get null measures.

    The join is salted for ``hot_tracks``, which defaults to ``find_hot_tracks(edges)``.
    """
    measures = [name for name in track_measures.columns if name != "track_id"]
    return (
        (hot_tracks or find_hot_tracks(edges))
        .join(edges, track_measures, "artist", "left")
        .select(*edges.columns, *measures)
    )


def hub_track_measures(
    df: DataFrame, measures: Sequence[str], min_degree: int = HUB_DEGREE
) -> DataFrame:
    """Build the hub edges from catalogue rows and join each to its track's measures."""
    edges = build_edges(df)
    return join_track_measures(
        hub_edges(edges, min_degree),
        max_measures_per_track(df, measures),
        find_hot_tracks(edges),
    )


def summarize_hub_measure(
    hub_measures: DataFrame, measure: str = "energy"
) -> DataFrame:
    """Return each hub's size and the count, mean and exact median of one measure over its tracks."""
    summary = exact_medians(hub_measures, ["artist", "size"], measure)
    return summary.withColumnsRenamed(
        {
            "n": f"{measure}_count",
            "mean": f"mean_{measure}",
            "median": f"median_{measure}",
        }
    )


def summarize_hubs_by_measure(
    hub_measures: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute the count, mean and exact median per hub and measure."""
    return exact_medians(
        unpivot_measures(hub_measures, ["artist"], measures),
        ["artist", "measure"],
        "value",
    )


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Count artists per degree, plus the artists, edges and tracks retained with that degree as the hub threshold.

    A track is retained if its highest-degree artist is, so it is counted once, at that artist's degree.
    """
    degrees = entity_degrees(edges)
    track_max_degrees = (
        filter_edges_by_hubs(edges, degrees)
        .groupBy("track_id")
        .agg(F.max("size").alias("degree"))
    )
    track_counts = track_max_degrees.groupBy("degree").agg(F.count("*").alias("tracks"))
    artist_counts = degrees.groupBy("degree").agg(
        F.count("*").alias("artists"), F.sum("degree").alias("edges")
    )
    count_cols = ("artists", "edges", "tracks")
    histogram = artist_counts.join(track_counts, "degree", "left").fillna(0)
    return with_running_totals(histogram, [], [F.desc("degree")], count_cols).select(
        "degree",
        F.col("artists").alias("n_artists"),
        *(F.col(f"running_{name}").alias(f"{name}_kept") for name in count_cols),
    )
