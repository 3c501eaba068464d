"""Batch job that builds the artist graph from a raw export and reports on hub artists' genres and energy."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.concurrency import run_concurrently
from trackmill.functions.text import has_quoted_comma
from trackmill.operators import genres, hubs
from trackmill.operators.deliveries import extract_key_value
from trackmill.operators.lines import (
    data_lines,
    delimited_scan,
    drop_quoted_comma_lines,
    quoted_scan,
)
from trackmill.plans.stages import Stage, input_fingerprint, run_stages
from trackmill.sources.delimited import tsv_sink
from trackmill.sources.export import ExportSource, open_export
from trackmill.sources.storage import materialize

EDGE_COLUMNS = ("track_id", "artists")


def run(
    spark: SparkSession,
    source: ExportSource,
    output: str,
    min_degree: int = hubs.HUB_DEGREE,
) -> dict[str, DataFrame]:
    """Build the artist-track graph from an export and report on its hubs' genres and energy.

    Resolves ``source`` columns by header, overwrites the TSV tables under ``output`` and returns them by name.
    Nothing is written if a header lacks the ID, artists, genre or energy column, and the job fails on the first
    error. Energy is parsed with full CSV quoting, so lines excluded from the graph still contribute energy values.
    """
    export = open_export(spark, source, [*EDGE_COLUMNS, "track_genre", "energy"])
    quoted = quoted_scan(data_lines(export.lines), export.columns)
    combined = delimited_scan(
        quoted.selectExpr("line", "struct(well_formed, track_id, energy) AS quoted"),
        export.columns,
    )
    no_quoted_comma = ~has_quoted_comma(F.col("line"))
    parsed = materialize(
        combined.select(
            "quoted", no_quoted_comma.alias("is_plain"), *EDGE_COLUMNS, "track_genre"
        )
    )
    rows = parsed.filter("is_plain")
    edges, lookup = run_concurrently(
        spark,
        edges=partial(materialize, hubs.build_edges(rows)),
        lookup=partial(write_energy_lookup, parsed.select("quoted.*"), output),
    ).values()
    degrees = materialize(hubs.entity_degrees(edges))
    hub_artists = hubs.filter_hubs(degrees, min_degree)
    results = run_concurrently(
        spark,
        of_hubs=partial(_write_hub_reports, rows, edges, hub_artists, lookup, output),
        degrees=partial(write_degrees, degrees, output, min_degree),
        top_hub_edges=partial(write_top_hub_edges, edges, hub_artists, output),
        edges=partial(write_edges, edges, output),
    )
    return results.pop("of_hubs") | results


def _write_hub_reports(
    rows: DataFrame,
    edges: DataFrame,
    hub_artists: DataFrame,
    lookup: DataFrame,
    output: str,
) -> dict[str, DataFrame]:
    filtered = hubs.filter_edges_by_hubs(edges, hub_artists)
    energies = hubs.max_measures_per_track(lookup, ["energy"])
    edges_with_energy = materialize(
        hubs.join_track_measures(filtered, energies, hubs.find_hot_tracks(edges))
    )
    hub_edges = edges_with_energy.drop("energy")
    return run_concurrently(
        rows.sparkSession,
        hub_outcomes=partial(write_hub_outcomes, edges_with_energy, output),
        genre_rankings=partial(write_genre_rankings, rows, hub_edges, output),
        hub_edges=partial(write_hub_edges, hub_edges, output),
        hub_edge_energy=partial(write_edge_energy, edges_with_energy, output),
    )


def write_edges(edges: DataFrame, output: str) -> DataFrame:
    """Write all (artist, track_id) edges."""
    tsv_sink(edges, f"{output}/edges")
    return edges


def write_degrees(
    degrees: DataFrame, output: str, min_degree: int = hubs.HUB_DEGREE
) -> DataFrame:
    """Write all artists in rank order, with their degree and hub flag."""
    ranked = hubs.rank_degrees(degrees, min_degree)
    tsv_sink(ranked, f"{output}/degrees")
    return ranked


def write_hub_edges(hub_edges: DataFrame, output: str) -> DataFrame:
    """Write the hub edges, and the hub sizes in descending order."""
    tsv_sink(hub_edges.select(*hubs.EDGE), f"{output}/hub_edges")
    tsv_sink(hubs.cluster_sizes(hub_edges), f"{output}/hub_sizes")
    return hub_edges


def write_top_hub_edges(
    edges: DataFrame, hub_artists: DataFrame, output: str
) -> DataFrame:
    """Write the largest hub's edge list for graph visualisation."""
    ego_edges = materialize(hubs.top_entity_ego_edges(edges, hub_artists))
    tsv_sink(ego_edges, f"{output}/top_hub_edges")
    return ego_edges


def write_genre_rankings(
    rows: DataFrame, hub_edges: DataFrame, output: str
) -> DataFrame:
    """Write the top genres overall, the top genres among hub tracks, and a comparison of the two."""
    counts = materialize(genres.genre_cluster_counts(rows, hub_edges))
    overall_ranking = tsv_sink(
        genres.top_genres_overall(counts), f"{output}/top_genres_overall"
    )
    cluster_ranking = tsv_sink(
        genres.top_genres_in_clusters(counts), f"{output}/top_genres_in_clusters"
    )
    return tsv_sink(
        genres.compare_rankings(overall_ranking, cluster_ranking),
        f"{output}/top_genres_compared",
    )


def write_edge_energy(outcomes: DataFrame, output: str) -> DataFrame:
    """Write the hub edges with non-null energy, sorted by artist."""
    non_null_edges = outcomes.select(*hubs.EDGE, "energy").dropna()
    tsv_sink(non_null_edges.orderBy(*hubs.EDGE), f"{output}/hub_edge_energy")
    return non_null_edges


def write_energy_lookup(rows: DataFrame, output: str) -> DataFrame:
    """Write the distinct pairs of track ID and energy string from well-formed rows."""
    lookup = materialize(extract_key_value(rows))
    tsv_sink(lookup, f"{output}/energy_lookup")
    return lookup


def write_hub_outcomes(outcomes: DataFrame, output: str) -> DataFrame:
    """Write each hub's size and the count, mean and median of its energy values, with a header."""
    return tsv_sink(
        hubs.summarize_hub_measure(outcomes).orderBy("artist"),
        f"{output}/hub_outcomes",
        header=True,
    )


def graph_stages(
    spark: SparkSession, source: str, min_degree: int = hubs.HUB_DEGREE
) -> list[Stage]:
    """Define the pipeline from export to hub sizes as individually persisted stages."""

    def read_filtered_lines(upstream: dict[str, DataFrame]) -> DataFrame:
        export = open_export(spark, source, EDGE_COLUMNS)
        parsed = delimited_scan(
            drop_quoted_comma_lines(data_lines(export.lines)), export.columns
        )
        return parsed.select(*export.lines.columns, *EDGE_COLUMNS)

    def build_hub_edges(upstream: dict[str, DataFrame]) -> DataFrame:
        hub_artists = hubs.filter_hubs(upstream["entity_counts"], min_degree)
        return hubs.filter_edges_by_hubs(upstream["edges"], hub_artists).select(
            *hubs.EDGE
        )

    return [
        Stage(
            "dataset_clean",
            read_filtered_lines,
            depends_on=input_fingerprint(spark, source),
        ),
        Stage("edges", lambda upstream: hubs.build_edges(upstream["dataset_clean"])),
        Stage("entity_counts", lambda upstream: hubs.entity_degrees(upstream["edges"])),
        Stage(
            "edges_thresholded", build_hub_edges, depends_on=f"min_degree={min_degree}"
        ),
        Stage(
            "cluster_sizes",
            lambda upstream: hubs.cluster_sizes(upstream["edges_thresholded"]),
        ),
    ]


def run_staged(
    spark: SparkSession, source: str, output: str, min_degree: int = hubs.HUB_DEGREE
) -> DataFrame:
    """Build the graph in stages, reusing those completed by a previous run with the same input and threshold."""
    return run_stages(spark, graph_stages(spark, source, min_degree), output)
