"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.kernels import coalesce_batches, label_connected_components
from trackmill.operators.network.contraction import (
    ContractionLevel,
    symmetrize_links,
    resolve_final_labels,
    relabel,
)
from trackmill.operators.skew import HotKeys, materialize_sizes
from trackmill.sources.storage import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

# Approximate number of links that a task holds in memory at a time.
LINKS_PER_BLOCK = 500_000


def artist_components(edges: DataFrame) -> DataFrame:
    """Return each artist's ``component``, identified by its minimum artist name, with ``n_artists`` and ``n_tracks``.

    Linking every artist on a track to one representative, the ``anchor``, gives the same connectivity
    as linking all pairs. Attributing each track to its anchor also counts it exactly once.
    """
    tracks = edges.groupBy("track_id").agg(
        F.min("artist").alias("anchor"), F.count("*").alias("cast_size")
    )
    anchor_links = HotKeys.of(tracks, "track_id", "cast_size").join(
        edges, tracks, spread_by="artist"
    )
    anchor_links = materialize(anchor_links.groupBy("artist", "anchor").count())
    artists = anchor_links.groupBy("artist").agg(
        F.expr("sum(IF(artist = anchor, count, 0)) AS anchored")
    )
    labelled = with_component_labels(
        artists,
        "artist",
        anchor_links.selectExpr("artist AS node", "anchor AS neighbour"),
    )
    release_scratch_tables(anchor_links)
    components = labelled.groupBy("label").agg(
        F.min("artist").alias("component"),
        F.count("*").alias("n_artists"),
        F.sum("anchored").alias("n_tracks"),
    )
    enriched = HotKeys.of(components, "label", "n_artists").join(
        labelled, components, spread_by="artist"
    )
    return enriched.select("artist", "component", "n_artists", "n_tracks")


def with_component_labels(nodes: DataFrame, column: str, links: DataFrame) -> DataFrame:
    """Materialise ``nodes`` with a ``label`` that two nodes share if and only if ``links`` connect them.

    Links are rows of ``node`` and ``neighbour``, of the same type as ``column``.
    """
    levels = _contract_until_converged(links)
    labelled = materialize(resolve_final_labels(nodes, column, levels))
    release_scratch_tables(*(level.moves for level in levels))
    return labelled


def _contract_until_converged(links: DataFrame) -> list[ContractionLevel]:
    """Contract the graph until no links remain.

    Each node maps to the minimum of itself and its neighbours, in a pseudo-random order reseeded at each level.
    This is expected to remove at least a quarter of the nodes, so even a long chain takes few levels.
    Once the remaining links fit in one block, path compression on that block is the final level.
    """
    levels: list[ContractionLevel] = []
    stale_tables: list[DataFrame] = []
    while True:
        level = len(levels)
        compressed = _compress_paths(links.filter("node != neighbour"), level)
        links, metrics = materialize_with_metrics(compressed, n=F.count("*"))
        release_scratch_tables(*stale_tables)
        if metrics["n"] <= LINKS_PER_BLOCK:
            moves = materialize(
                _compress_paths(links.coalesce(1), level).toDF("node", "target")
            )
            release_scratch_tables(links)
            return [*levels, ContractionLevel(moves, HotKeys("node"))]
        node_key, neighbour_key = (
            F.struct(_draw(endpoint, level), F.col(endpoint).alias("name"))
            for endpoint in ("node", "neighbour")
        )
        target = F.least(node_key, F.min(neighbour_key))["name"]
        node_targets = (
            symmetrize_links(links)
            .groupBy("node")
            .agg(target.alias("target"), F.count("*").alias("n_links"))
        )
        moves = materialize_sizes(node_targets, "node", "n_links")
        levels.append(ContractionLevel(moves.table, moves.hot))
        stale_tables = [links]
        links = relabel(links, levels[-1]).distinct()


def _compress_paths(links: DataFrame, level: int) -> DataFrame:
    """Within each block of links, link every node directly to the lowest-hash node of its local component.

    Like a partial aggregation, this does not change the result, but it reduces the number of levels.
    """
    block_rows = LINKS_PER_BLOCK

    def build_star_graphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, block_rows):
            src, dst, *hashes = block.columns
            nodes = (
                pa.concat_arrays([src, dst])
                .take(pc.sort_indices(pa.concat_arrays(hashes)))
                .unique()
            )
            roots = label_connected_components(
                *(pc.index_in(endpoint, nodes).to_numpy() for endpoint in (src, dst)),
                len(nodes),
            )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {
                    "node": nodes.take(non_roots),
                    "neighbour": nodes.take(roots[non_roots]),
                }
            )

    node_type = links.schema["node"].dataType.simpleString()
    hashed_links = links.select(
        "node",
        "neighbour",
        _draw("node", level),
        _draw("neighbour", level).alias("their_draw"),
    )
    return hashed_links.mapInArrow(
        build_star_graphs, f"node {node_type}, neighbour {node_type}"
    )


def _draw(column: str, level: int) -> Column:
    return F.xxhash64(F.lit(level), column).alias("draw")
