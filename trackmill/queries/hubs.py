"""Queries on the stored catalogue's artist-track graph and its hubs (artists with at least 50 tracks)."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.operators import hubs
from trackmill.operators.spellings import merge_spellings
from trackmill.plans import artist_graph
from trackmill.schema import FEATURES
from trackmill.sources.storage import materialize, resolve_output_folder
from trackmill.sources.tables import read_tracks


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return hubs.build_edges(read_tracks(spark, data_dir))


def artist_track_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the artist-track graph as a deduplicated edge list."""
    return artist_graph.write_edges(
        materialize(_edges(spark, data_dir)), resolve_output_folder(spark, output)
    )


def artist_degrees(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank all artists by degree (distinct track count) and flag the hubs."""
    return artist_graph.write_degrees(
        hubs.entity_degrees(_edges(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


def artist_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist degree distribution and how much of the graph each hub threshold would retain."""
    return hubs.degree_histogram(_edges(spark, data_dir))


def artist_spelling_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge artist names that differ only in case, whitespace or Unicode form, and write edges with canonical names."""
    merged = merge_spellings(_edges(spark, data_dir))
    artist_graph.write_edges(merged.edges, resolve_output_folder(spark, output))
    return merged.artists


def hub_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hub artists and their degrees."""
    return hubs.filter_hubs(hubs.entity_degrees(_edges(spark, data_dir)))


def hub_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Filter the graph to hub edges, and write those edges and each hub's size."""
    edges = materialize(hubs.hub_edges(_edges(spark, data_dir)))
    return artist_graph.write_hub_edges(edges, resolve_output_folder(spark, output))


def top_hub_ego_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all edges of the largest hub (its ego network) for visualization."""
    edges = _edges(spark, data_dir)
    artists = hub_artists(spark, data_dir)
    return artist_graph.write_top_hub_edges(
        edges, artists, resolve_output_folder(spark, output)
    )


def hub_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all catalogue rows for tracks credited to a hub artist."""
    return hubs.cluster_rows(
        read_tracks(spark, data_dir), hubs.hub_edges(_edges(spark, data_dir))
    )


def hub_edge_energy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each hub edge with a single energy value for its track."""
    track_energy = materialize(
        hubs.hub_track_measures(read_tracks(spark, data_dir), ["energy"])
    )
    return artist_graph.write_edge_energy(
        track_energy, resolve_output_folder(spark, output)
    )


def hub_energy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's size and the count, mean and exact median of its tracks' energy."""
    return hubs.summarize_hub_measure(
        hubs.hub_track_measures(read_tracks(spark, data_dir), ["energy"])
    )


def hub_feature_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and exact median of popularity and every audio feature for each hub."""
    measures = ["popularity", *FEATURES]
    return hubs.summarize_hubs_by_measure(
        hubs.hub_track_measures(read_tracks(spark, data_dir), measures), measures
    )
