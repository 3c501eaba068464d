"""Queries on the artist collaboration network."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import overlap
from trackmill.operators.hubs import build_edges, max_measures_per_track
from trackmill.operators.network import communities, components, core, hops, pagerank
from trackmill.operators.network.casts import ArtistNetwork
from trackmill.sources.tables import read_tracks


def _build_network(spark: SparkSession, data_dir: str) -> ArtistNetwork:
    return ArtistNetwork.of(build_edges(read_tracks(spark, data_dir)))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared track count, Jaccard similarity and mean popularity for each pair of collaborators."""
    tracks = read_tracks(spark, data_dir)
    return overlap.artist_collaborations(
        build_edges(tracks), max_measures_per_track(tracks, ["popularity"])
    )


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration network."""
    return components.artist_components(build_edges(read_tracks(spark, data_dir)))


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration network."""
    return pagerank.artist_pagerank(_build_network(spark, data_dir))


def hops_from_top_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance, in hops, from the artist with the most tracks."""
    return hops.hops_from_top_hub(_build_network(spark, data_dir))


def collaboration_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the network's k-core, in which every artist has at least five collaborators within the core."""
    return core.compute_k_core(_build_network(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the collaboration network and profile their genre and energy."""
    return communities.artist_communities(read_tracks(spark, data_dir))
