"""Multi-level graph contraction, and resolving each original node to its final label.

Links are rows of ``node`` and ``neighbour``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.skew import HotKeys


class ContractionLevel(NamedTuple):
    """One contraction step, mapping every ``node`` that still has links to the ``target`` it merges into."""

    moves: DataFrame
    hot_nodes: HotKeys


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, keeping its other columns."""
    endpoints = F.array(
        F.struct("node", "neighbour"),
        F.struct(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")),
    )
    return links.select(F.inline(endpoints), *links.drop("node", "neighbour").columns)


def relabel(links: DataFrame, level: ContractionLevel) -> DataFrame:
    """Replace both endpoints of every link with their targets."""
    partially_mapped = _map_to_targets(links, "node", level, spread_by="neighbour")
    return _map_to_targets(
        partially_mapped, "neighbour", level, spread_by="node"
    ).select(
        F.col("new_node").alias("node"),
        F.col("new_neighbour").alias("neighbour"),
        *links.drop("node", "neighbour").columns,
    )


def resolve_final_labels(
    nodes: DataFrame,
    column: str,
    levels: Sequence[ContractionLevel],
    hint: str | None = None,
) -> DataFrame:
    """Add ``label``, the node that each original node maps to after all levels.

    The levels are composed in reverse order, so each join is only as large as its own level.
    ``hint`` is an optional strategy hint for these joins.
    """
    composed = None
    for level in reversed(levels):
        moves = level.moves.select("node", "target")
        if composed is not None:
            # Nodes only merge into their neighbours, so any skewed target is one of this level's hot nodes.
            resolved = _map_to_targets(
                moves,
                "target",
                ContractionLevel(composed, level.hot_nodes),
                spread_by="node",
                hint=hint,
            )
            moves = resolved.select("node", F.col("new_target").alias("target"))
        composed = moves
    if composed is None:
        return nodes.withColumn("label", F.col(column))
    labels = (composed.hint(hint) if hint else composed).toDF(column, "label")
    return nodes.join(labels, column, "left").withColumn(
        "label", F.coalesce("label", column)
    )


def _map_to_targets(
    df: DataFrame,
    column: str,
    level: ContractionLevel,
    spread_by: str,
    hint: str | None = None,
) -> DataFrame:
    """Add ``new_<column>``: the target of the node in that column, or the node itself if it has none."""
    new_column = f"new_{column}"
    moves = level.moves.select(
        F.col("node").alias(column), F.col("target").alias(new_column)
    )
    joined = level.hot_nodes.renamed(column).join(df, moves, spread_by, "left", hint)
    return joined.withColumn(new_column, F.coalesce(new_column, column))
