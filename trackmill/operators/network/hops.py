"""Breadth-first search (BFS) distances in the artist network."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.network.casts import ArtistNetwork
from trackmill.operators.ranking import count_desc_order
from trackmill.sources.storage import (
    materialize_with_metrics,
    release_scratch_tables,
    create_scratch_folder,
)
from trackmill.sources.tables import parquet_sink


def hops_from_top_hub(network: ArtistNetwork) -> DataFrame:
    """Run ``hops_from`` starting at the artist with the most tracks, breaking ties by name descending."""
    return hops_from(
        network, network.artists.orderBy(*count_desc_order("degree", "artist")).limit(1)
    )


def hops_from(network: ArtistNetwork, sources: DataFrame) -> DataFrame:
    """Return each artist's shortest-path distance to the nearest source artist, as (artist, hops, via).

    ``via`` is the minimum name among its partners one hop closer. Both are null for unreachable artists.
    Each iteration traverses the current frontier's tracks and then drops them, so no artist is
    visited twice and the credits table shrinks as the search proceeds.
    """
    spark = sources.sparkSession
    frontiers_dir = create_scratch_folder(spark)
    frontier = parquet_sink(
        sources.selectExpr("artist", "string(NULL) AS via"), f"{frontiers_dir}/hops=0"
    )
    unvisited_credits = marked_credits = network.credits.select("artist", "track_id")
    for hops in count(1):
        frontier_credits = network.hot_artists.join(
            unvisited_credits, frontier.select("artist"), "track_id", "left_semi"
        )
        frontier_tracks = frontier_credits.groupBy("track_id").agg(
            F.min("artist").alias("via")
        )
        previous_credits = marked_credits
        marked_credits = network.hot_tracks.join(
            unvisited_credits, frontier_tracks, "artist", "left"
        )
        marked_credits, metrics = materialize_with_metrics(
            marked_credits, n_reached=F.count("via")
        )
        release_scratch_tables(previous_credits)
        if not metrics["n_reached"]:
            break
        reached = (
            marked_credits.filter("via IS NOT NULL")
            .groupBy("artist")
            .agg(F.min("via").alias("via"))
        )
        frontier = parquet_sink(
            reached.join(frontier, "artist", "left_anti"),
            f"{frontiers_dir}/hops={hops}",
        )
        unvisited_credits = marked_credits.filter("via IS NULL").drop("via")
    release_scratch_tables(marked_credits)
    distances = spark.read.schema("artist string, via string, hops int").parquet(
        frontiers_dir
    )
    return network.artists.join(distances, "artist", "left").select(
        "artist", "hops", "via"
    )
